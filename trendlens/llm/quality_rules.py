"""Quality rules whose thresholds adapt to each language and source.

Every document gets counts of its words, symbols, repeated lines and repeated phrases. A few rules hold
everywhere. For the others, quantile sketches of each measure are built per language and source and
merged per language; a document fails where a measure lies far above what is usual in its group. What
is usual is the median and upper quartile, so a group without outliers loses nothing. A small group says little
about what is usual, so its thresholds are drawn towards those of its language, the more the smaller it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import let, split_words
from trendlens.session import work_dir

MIN_WORDS = 50
#: A group of so many documents has as much say in its thresholds as its language; the say grows smoothly with it.
EVEN_GROUP = 200
#: A threshold lies this many times the upper half-spread above the upper quartile...
SPREADS = 4.0
#: ...and at least this far above it, per measure (all are shares from 0 to 1).
LEAST_DISTANCE = {"symbol_share": 0.03, "capital_share": 0.25, "dup_line_share": 0.5, "repeat_share": 0.3}

_BLANKS = r"\x20\x09-\x0D"


def _phrase_hashes(words: Column) -> Column:
    """A hash of each three-word window."""
    return let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda one, i: F.xxhash64(one, F.get(h, i + 1), F.get(h, i + 2))),
    )


def _repeated_words(phrases: Column) -> Column:
    """How many words lie in three-word windows that occur more than once.

    Hashes are sorted with their positions in the low bits, which brings equal windows side by side.
    """
    low = (F.pow(F.lit(2), F.length(F.bin(F.size(phrases)))) - 1).cast("long")

    def covered(low: Column, ordered: Column) -> Column:
        def phrase(packed: Column) -> Column:
            return F.get(phrases, packed.bitwiseAND(low).cast("int"))

        def same(packed: Column, other: Column) -> Column:
            near = packed.bitwiseXOR(other).bitwiseAND(F.bitwise_not(low)) == 0
            return F.coalesce(near & (phrase(packed) == phrase(other)), F.lit(False))

        repeated = F.filter(ordered, lambda p, i: same(p, F.get(ordered, i + 1)) | same(p, F.get(ordered, i - 1)))
        places = F.sort_array(F.transform(repeated, lambda p: p.bitwiseAND(low)))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            places,
            start,
            lambda total, place: F.struct(place.alias("last"), (total["n"] + F.least(F.lit(3), place - total["last"])).alias("n")),
            lambda total: total["n"],
        )

    return let(
        low,
        lambda low: let(
            F.sort_array(F.transform(phrases, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))),
            lambda ordered: covered(low, ordered),
        ),
    )


def measure_documents(docs: DataFrame, id_col: str, text_col: str, group_cols: tuple[str, str]) -> DataFrame:
    """Per document: `id`, `lang`, `source` and all counts."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_BLANKS}]"))
    words = let(
        split_words(text, _BLANKS),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(_phrase_hashes(w), _repeated_words).alias("n_repeat_words"),
        ),
    )
    return docs.select(
        F.col(id_col).alias("id"),
        *(F.col(column).cast("string").alias(name) for column, name in zip(group_cols, ("lang", "source"), strict=True)),
        words.alias("w"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        let(lines, lambda kept: F.struct(F.size(kept).cast("long").alias("n_lines"), (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"))).alias("l"),
    ).select("id", "lang", "source", "w.*", "n_symbols", "n_capitals", "l.*")


def _shares() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }


def adaptive_thresholds(measured: DataFrame) -> DataFrame:
    """Per language and source, the highest usual value of each share."""
    sketches = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(share.cast("double")).alias(name) for name, share in _shares().items()))
    by_language = sketches.groupBy(F.col("lang").alias("whole_lang")).agg(*(F.kll_merge_agg_double(name).alias(f"whole_{name}") for name in LEAST_DISTANCE))
    limits = []
    for name, least in LEAST_DISTANCE.items():
        own = F.col("n") / (F.col("n") + EVEN_GROUP)
        middle, upper = (
            own * F.kll_sketch_get_quantile_double(name, F.lit(rank)) + (1 - own) * F.kll_sketch_get_quantile_double(f"whole_{name}", F.lit(rank)) for rank in (0.5, 0.75)
        )
        limits.append((upper + F.greatest(SPREADS * (upper - middle), F.lit(least))).alias(f"max_{name}"))
    joined = sketches.join(by_language, F.col("lang").eqNullSafe(F.col("whole_lang")))
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Per document: `id_col`, all counts, `base_failed` (the fixed rules) and `kept`.

    A null text counts as empty and fails for its lack of words. Null languages and sources form groups
    of their own; repeated rows stay. The counts are written once to the session's work folder, as both
    the sketches and the filter read them.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "quality-measures")
    measure_documents(docs, id_col, text_col, group_cols).write.parquet(path)
    measured = spark.read.parquet(path)
    limits = adaptive_thresholds(measured)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = F.lit(True)
    for name, share in _shares().items():
        usual = usual & (share <= F.col(f"max_{name}"))
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return measured.join(limits, same_group).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), (~base_failed & usual).alias("kept")
    )
