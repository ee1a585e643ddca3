"""Removal of lines whose template recurs across documents.

Lines are parsed like log messages, by a tree of fixed depth. Its first levels are the number of tokens
and the tokens themselves with names and numbers as fields that stand for any value; below are the same
tokens with only the numbers as fields, and then the line itself. A line belongs to one leaf: the highest
level at which it recurs. So "Page 3 of 12" and "Posted by Ann on Monday in our shop" are recognised
whatever the number or name, while sentences that differ in any other word have nothing in common.

How many documents make a leaf boilerplate depends on what may vary: an exact copy of a long line counts
from two on, numbers from three, names from four, and a short line, which may recur by chance, from more.
The document with the smallest id keeps all its lines of a leaf, so that every line that goes still has its
like in the result. Only hashes of templates are shuffled, never lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import let, split_words
from trendlens.session import ensure_checkpoint_dir, work_dir

#: Documents from which on an exact copy, a line with other numbers and one with other names are boilerplate.
MIN_DOCUMENTS = 2
MIN_DOCUMENTS_NUMBERS = 3
MIN_DOCUMENTS_NAMES = 4
#: Characters of a long line. A shorter one must recur in three documents, and one of few tokens in so many that it
#: fills `REPEATED_CHARS` characters.
LONG_CHARS = 30
REPEATED_CHARS = 60
FEW_TOKENS = 5
#: Tokens from which on names may vary, and how many tokens there must be to each of them.
MIN_TOKENS_NAMES = 8
TOKENS_PER_NAME = 4

_BLANKS = r" \t\r"
_NUMBER = r"(?<!\S)[^\s0-9]*+[0-9]\S*"
#: A word with a capital letter that starts no sentence.
_NAME = r"\p{Lu}(?<=[^\s.!?:][ \t]{1,3}\p{Lu})\S*"


def line_templates(line: Column) -> Column:
    """The tree's nodes that a line belongs to, from the top: `level`, `template` and the `documents` that make
    it boilerplate; none for a blank line."""

    def node(level: int, tokens: Column, documents: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), F.xxhash64(F.lit(level), F.size(tokens), tokens).alias("template"), documents.cast("int").alias("documents"))

    def fixed(tokens: Column) -> Column:
        return F.size(F.array_remove(tokens, "0"))

    def nodes(tokens: Column) -> Column:
        n = F.size(tokens)
        chars = F.length(F.trim(line))
        enough = F.when(chars >= LONG_CHARS, MIN_DOCUMENTS).when(n >= FEW_TOKENS, 3).otherwise(F.greatest(F.lit(3), F.ceil(REPEATED_CHARS / chars)))
        exact = node(2, tokens, enough)
        numbers = F.when(line.rlike("[0-9]"), F.regexp_replace(line, _NUMBER, "0")).otherwise(line)

        def general(numbered: Column) -> Column:
            other_numbers = F.when(2 * fixed(numbered) >= n, F.when(line.rlike("[0-9]"), node(1, numbered, F.greatest(enough, F.lit(MIN_DOCUMENTS_NUMBERS)))))

            def with_names(named: Column) -> Column:
                names = fixed(numbered) - fixed(named)
                usual = (names > 0) & (TOKENS_PER_NAME * names <= n) & (2 * fixed(named) >= n)
                return F.array_compact(F.array(F.when(usual, node(0, named, F.greatest(enough, F.lit(MIN_DOCUMENTS_NAMES)))), other_numbers, exact))

            named = split_words(F.regexp_replace(numbers, _NAME, "0"), _BLANKS)
            return F.when((n >= MIN_TOKENS_NAMES) & line.rlike(_NAME), let(named, with_names)).otherwise(F.array_compact(F.array(other_numbers, exact)))

        return F.when(n == 0, F.array().cast("array<struct<level:int,template:bigint,documents:int>>")).otherwise(let(split_words(numbers, _BLANKS), general))

    return let(split_words(line, _BLANKS), nodes)


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with boilerplate: `id_col` and `lines`, the sorted places (from 0) of lines to drop.

    Rows that share an id count as one document; rows without an id are left out.
    """
    spark = docs.sparkSession
    lines = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n")).alias("line", "content"))
    path = work_dir(spark, "line-templates")
    lines.select("id", "line", F.inline(line_templates(F.col("content")))).write.parquet(path)
    entries = spark.read.parquet(path)
    per_document = entries.groupBy("template", "id").agg(F.min("documents").alias("enough"))
    counted = per_document.groupBy("template").agg(F.count("id").alias("n"), F.min("enough").alias("enough"), F.min("id").alias("first"))
    ensure_checkpoint_dir(spark)
    # Spark splits a very common template's lines among tasks only if the other side of the join is stored
    recurring = counted.where(F.col("n") >= F.greatest("enough", F.lit(min_documents))).select("template", "first").checkpoint()
    leaves = entries.join(recurring, "template").groupBy("id", "line").agg(F.min_by("first", "level").alias("first"))
    found = leaves.where(F.col("id") != F.col("first"))
    return found.groupBy("id").agg(F.sort_array(F.collect_set("line")).alias("lines")).withColumnRenamed("id", id_col)


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, without lines that repeat another document's template.

    Null and empty texts stay as they are. A document that loses all its lines keeps an empty text.
    """
    drops = repeated_lines(docs, min_documents, id_col, text_col).select(F.col(id_col).alias("__dropped_id"), F.col("lines").alias("__dropped_lines"))
    kept = F.filter(F.split(docs[text_col], "\n"), lambda line, place: ~F.array_contains("__dropped_lines", place))
    text = F.when(F.col("__dropped_lines").isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(drops, docs[id_col] == drops["__dropped_id"], "left")
    return joined.select(*(text.alias(text_col) if column == text_col else docs[column] for column in docs.columns))
