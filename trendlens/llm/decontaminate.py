"""Benchmark decontamination: find test-set passages in training documents.

A passage is a window of ten consecutive words of a benchmark item, or a whole shorter item. Each
window of m words holds, wherever it lies in a document, one seed of ceil(m / 2) words that starts at
a multiple of m - ceil(m / 2) + 1. So only those seeds of a document are looked up in a hash table of
the benchmark's seeds, which is broadcast while it is small. A hit is verified word by word to both
sides: if the common stretch has m words or more, all its words are contaminated.

Everything is a single pass over the documents in built-in expressions; only counts and hits are
shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import let, split_words

WINDOW = 10
#: Most seeds that are broadcast (about 200 bytes each); beyond, Spark joins by shuffling.
MAX_BROADCAST_SEEDS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: All ASCII characters but digits and letters; every other character belongs to a word.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def normalised_words(text: Column) -> Column:
    """Words in lower case, where only A to Z have one."""
    only_ascii = F.octet_length(text) == F.length(text)
    return split_words(F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), _SEPARATORS)


def _seed_size(window: int) -> int:
    return -(-window // 2)


def _seed(words: Column, position: Column, window: int) -> Column:
    """A seed at a 1-based position: hash, window size, place in its surroundings, surroundings."""
    size = _seed_size(window)
    first = F.greatest(position - (window - size), F.lit(1))
    return F.struct(
        F.xxhash64(F.lit(window), F.slice(words, position, size)).alias("seed"),
        F.lit(window).alias("window"),
        position.alias("position"),
        (position - first).alias("place"),
        F.slice(words, first, position - first + window).alias("around"),
    )


def _seeds(words: Column, window: int, step: int) -> Column:
    """The seeds of a text at every `step`-th word."""
    last = F.size(words) - (_seed_size(window) - 1)
    positions = F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, lambda position: _seed(words, position, window))


def _benchmark_seeds(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """All seeds of all items, with the item they come from."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), normalised_words(F.col(text_col)).alias("words"))
    by_window = [
        F.when(F.least(F.size("words"), F.lit(WINDOW)) == window, _seeds(F.col("words"), window, step=1))
        for window in range(1, WINDOW + 1)
    ]
    return items.select("item", F.explode(F.coalesce(*by_window)).alias("s")).select("item", "s.*")


def _common_words(doc_at: Column, item_at: Column, step: int, most: int) -> Column:
    """How many words agree in a row from two places on, at most `most`."""
    counted = F.lit(most)
    for n in range(most, 0, -1):
        same = F.get("around", doc_at + step * n) == F.get("item_around", item_at + step * n)
        counted = F.when(F.coalesce(same, F.lit(False)), counted).otherwise(n - 1)
    return counted


def _covered(spans: Column) -> Column:
    """How many words lie in any of the spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda total, s: F.struct(
            F.greatest(total["end"], s["end"]).alias("end"),
            (total["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(total["end"], s["start"]))).alias("n"),
        ),
        lambda total: total["n"],
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Per document: `id_col`, `n_words`, `n_hit` (words in a passage) and `items` (sorted item ids).

    Null and empty texts have no words and no hits; null and empty items have no windows. Repeated rows
    stay, each with its own result.
    """
    seeds = _benchmark_seeds(benchmark, item_col, item_text_col)
    windows = sorted(row["window"] for row in seeds.select("window").distinct().collect())  # at most ten
    seeds = seeds.select(F.col("seed").alias("item_seed"), "item", F.col("place").alias("item_place"), F.col("around").alias("item_around"))
    if seeds.count() <= MAX_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)

    def probes(words: Column) -> Column:
        # one row stands for the document itself; its words' hash spreads such rows and finds nothing
        nothing = F.lit(None)
        own = F.struct(F.xxhash64(words).alias("seed"), nothing.cast("int").alias("window"), nothing.cast("int").alias("position"), nothing.cast("int").alias("place"), nothing.cast("array<string>").alias("around"))
        per_window = [_seeds(words, m, step=m - _seed_size(m) + 1) for m in windows]
        return F.struct(F.size(words).cast("long").alias("n_words"), F.concat(F.array(own), *per_window).alias("probes"))

    found = (
        docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), let(normalised_words(F.col(text_col)), probes).alias("d"))
        .select("id", "row", "d.n_words", F.explode("d.probes").alias("p"))
        .select("id", "row", "n_words", "p.*")
        .join(seeds, F.col("seed") == F.col("item_seed"), "left")
        .where(F.col("window").isNull() | F.col("item").isNotNull())
    )
    # from the first word of the seed to the right, and from the word before it to the left
    right = reduce(lambda other, m: F.when(F.col("window") == m, _common_words(F.col("place") - 1, F.col("item_place") - 1, 1, m)).otherwise(other), windows, F.lit(0))
    left = reduce(lambda other, m: F.when(F.col("window") == m, _common_words(F.col("place"), F.col("item_place"), -1, m - _seed_size(m))).otherwise(other), windows, F.lit(0))
    found = found.withColumns({"left": left, "right": right})
    is_hit = F.col("left") + F.col("right") >= F.col("window")
    span = F.struct((F.col("position") - F.col("left")).alias("start"), (F.col("position") + F.col("right")).alias("end"))
    return (
        found.groupBy("row")
        .agg(
            F.first("id").alias("id"),
            F.first("n_words").alias("n_words"),
            F.collect_set(F.when(is_hit, span)).alias("spans"),
            F.array_sort(F.collect_set(F.when(is_hit, F.col("item")))).alias("items"),
        )
        .select(F.col("id").alias(id_col), "n_words", _covered(F.col("spans")).alias("n_hit"), "items")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, without those that hold a benchmark passage.

    Documents that share an id go together.
    """
    hit = find_contamination(docs, benchmark, id_col, text_col).where("n_hit > 0").select(F.col(id_col).alias("hit_id")).distinct()
    return docs.join(hit, docs[id_col].eqNullSafe(hit["hit_id"]), "left_anti")
