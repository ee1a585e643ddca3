"""Near-duplicate documents by DartMinHash signatures.

A text is a weighted set of five-word shingles, the weight being how often one occurs. Each unit of
weight is a region at which darts are thrown, with hashes of the region as their random source: a dart
hits one coordinate of the signature at some rank, and the earliest dart per coordinate stays. Two
texts agree in a coordinate with the probability of their weighted Jaccard similarity. Only darts that
can win are thrown, so a signature costs one hash per word plus a number that doesn't depend on the
text.

Texts that agree in a whole band of coordinates meet in a bucket. A bucket links its members to two of
them, the one with most company in all its buckets and an arbitrary one, never all to all. Every link
is checked with exact similarities; connected documents form a class. Where a bucket then still holds
several classes, all members of different classes are compared too, so that a text which resembles only
some of a group finds them. That happens in blocks of limited size, which return similar pairs only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import let, split_words
from trendlens.llm.chunks import slices
from trendlens.operators.graph import connected_components
from trendlens.session import work_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Coordinates per band and bands. At a similarity of 0.8, one text pair in 9,000 meets in no band.
BAND_ROWS, BANDS = 6, 30
#: Members per block of a large bucket; two blocks are compared at a time.
BLOCK_MEMBERS = 512
#: Different shingles that a comparison looks at in one go.
_SHINGLES_AT_ONCE = 4096

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def weight_units(words: np.ndarray) -> np.ndarray:
    """One hash per unit of weight of a text's shingles, given the hashes of its words.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = words.astype(np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        shingles = _mixed(shingles + words[i : i + len(shingles)] + _MIX[0])
    shingles.sort()
    index = np.arange(len(shingles))
    first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    occurrence = index - np.maximum.accumulate(np.where(first, index, 0))
    return _mixed(shingles + occurrence.astype(np.uint64) * _MIX[0])


def signature(units: np.ndarray, coordinates: int = BAND_ROWS * BANDS) -> np.ndarray:
    """The earliest dart of each coordinate."""
    reach = (np.log(coordinates) + 4) / len(units)
    while True:
        # darts of a region follow each other at exponential distances
        per_unit = coordinates * reach
        darts = int(per_unit + 6 * np.sqrt(per_unit) + 8)
        ranks = -np.log((_mixed(units + _MIX[0]) >> np.uint64(11)) * 2.0**-53 + 2.0**-54) / coordinates
        near = ranks <= reach
        numbers = np.arange(2, darts + 2, dtype=np.uint64) * _MIX[0]
        later = _mixed(units[near][:, None] + numbers)
        steps = -np.log((later >> np.uint64(11)) * 2.0**-53 + 2.0**-54) / coordinates
        ranks = np.concatenate([ranks[near][:, None], steps], axis=1).cumsum(axis=1)
        thrown = ranks <= reach
        darts_at = np.concatenate([_mixed(units[near] + _MIX[0])[:, None], later], axis=1)[thrown]
        targets = _mixed(darts_at + _MIX[1])
        # rank first, then the dart's own bits
        packed = ranks[thrown].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | targets >> np.uint64(32)
        earliest = np.full(coordinates, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(earliest, (targets % np.uint64(coordinates)).astype(np.int64), packed)
        if earliest.max() < np.iinfo(np.uint64).max:
            return earliest
        reach *= 2


def band_hashes(units: np.ndarray) -> np.ndarray:
    """One hash per band of the signature; none for a text without words."""
    if not len(units):
        return np.zeros(0, np.int64)
    rows = signature(units).reshape(BANDS, BAND_ROWS)
    hashes = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        hashes = _mixed(hashes + column + _MIX[0])
    return hashes.view(np.int64)


def _words(text: Column) -> Column:
    return split_words(F.lower(text), r"^\p{L}\p{N}")


def _content(words: Column) -> Column:
    """A key that is equal for texts of the same words."""
    return F.unhex(F.md5(F.array_join(words, " ")))


def _hashed_words(text: Column) -> Column:
    """`content` and the words' hashes."""
    return let(_words(text), lambda words: F.struct(_content(words).alias("content"), F.transform(words, lambda w: F.xxhash64(w)).alias("words")))


def _with_units(docs: DataFrame, compute, column: str) -> DataFrame:
    """`id`, `content` and a list of numbers that `compute` makes of each text's weight units."""
    hashed = docs.select("id", _hashed_words(F.col("text")).alias("h")).select("id", "h.content", "h.words")

    def run(batches):
        for batch in slices(batches, sized=2):
            ends = batch.column(2).offsets.to_numpy()
            words = batch.column(2).values.to_numpy()
            lists = [compute(weight_units(words[a:b])).view(np.int64) for a, b in zip(ends, ends[1:], strict=False)]
            offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), column], ["id", "content", "numbers"])

    fields = hashed.schema
    id_type = fields["id"].dataType.simpleString()
    return hashed.mapInArrow(run, f"id {id_type}, content binary, numbers array<bigint>").withColumnRenamed("numbers", column)


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Each `bucket` of two or more contents with its members: `content` and `n`, the bucket's size."""
    spark = sketches.sparkSession
    contents = sketches.groupBy("content").agg(F.first("bands").alias("bands"))
    entries = contents.select("content", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    path = work_dir(spark, "near-duplicate-buckets")
    entries.join(shared, "bucket").write.parquet(path)
    return spark.read.parquet(path)


def _pairs(left: Column, right: Column) -> list[Column]:
    """Both contents of a link in order."""
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _first_links(members: DataFrame) -> DataFrame:
    """(a, b) pairs of different contents that share a bucket, two per member at most."""
    company = members.groupBy("content").agg(F.sum("n").alias("company"))
    hubs = members.join(company, "content").groupBy("bucket").agg(
        F.max_by("content", F.struct("company", "content")).alias("central"), F.min_by("content", F.xxhash64("bucket", "content")).alias("other")
    )
    links = members.join(hubs, "bucket").select("content", F.explode(F.array("central", "other")).alias("hub"))
    return links.where(F.col("content") != F.col("hub")).select(*_pairs(F.col("content"), F.col("hub"))).distinct()


def similar_across_groups(units: pa.ListArray, groups: np.ndarray, min_similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of texts that are similar but in different groups, given their weight units."""
    sizes = units.value_lengths().to_numpy()
    texts = np.repeat(np.arange(len(units)), sizes)
    _, shingles, often = np.unique(units.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # shingles of one text only are in no intersection
    shared = often > 1
    texts, shingles = texts[shared[shingles]], (np.cumsum(shared) - 1)[shingles[shared[shingles]]]
    order = np.argsort(shingles, kind="stable")
    texts, shingles = texts[order], shingles[order]
    # of two texts in different groups, one at least is outside the largest
    outside = np.flatnonzero(groups != np.bincount(groups).argmax())
    common = np.zeros((len(outside), len(units)), np.float32)
    for start in range(0, int(shared.sum()), _SHINGLES_AT_ONCE):
        a, b = np.searchsorted(shingles, [start, start + _SHINGLES_AT_ONCE])
        has = np.zeros((len(units), shingles[b - 1] - start + 1), np.float32)
        has[texts[a:b], shingles[a:b] - start] = 1
        common += has[outside] @ has.T
    alike = common >= min_similarity * (sizes[outside][:, None] + sizes - common)
    left, right = np.nonzero(alike & (groups[outside][:, None] != groups))
    return outside[left], right


def _links_between_groups(members: DataFrame, groups: DataFrame, units: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b) pairs of similar contents that share a bucket but no group."""
    # the two members of a smaller bucket are compared already
    placed = members.where(F.col("n") > 2).join(groups, "content", "left").withColumn("component", F.coalesce("component", "content"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(F.col("low") != F.col("high"))
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    dealt = placed.join(mixed.select("bucket"), "bucket").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("own")) | (F.col("blocks") == 1))
    met = dealt.select("bucket", "content", "component", "own", F.explode(others).alias("other"))
    cells = met.select("bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "content", "component")

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        contents, component, numbers = (cell.column(name).chunk(0) for name in ("content", "component", "units"))
        left, right = similar_across_groups(numbers, component.dictionary_encode().indices.to_numpy(), min_similarity)
        return pa.table({"left": contents.take(pa.array(left)), "right": contents.take(pa.array(right))})

    found = cells.join(units, "content").groupBy("bucket", "one", "two").applyInArrow(compare, "left binary, right binary")
    return found.select(*_pairs(F.col("left"), F.col("right"))).distinct()


def _grouped_contents(docs: DataFrame, min_similarity: float, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """`id` and `content` of every document, and per content its smallest `id`, documents `n` and `component`."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    path = work_dir(spark, "near-duplicate-sketches")
    _with_units(source, band_hashes, "bands").write.parquet(path)
    sketches = spark.read.parquet(path)

    members = _shared_buckets(sketches.select("content", "bands"))
    links = _first_links(members).checkpoint()
    linked = links.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    holders = sketches.groupBy("content").agg(F.min("id").alias("id")).join(linked, "content").select("id").distinct()
    units = _with_units(source.join(holders, "id", "left_semi"), lambda u: u, "units").groupBy("content").agg(F.first("units").alias("units"))
    common = F.size(F.array_intersect("units_a", "units_b"))

    similar = (
        links.join(units.select(F.col("content").alias("a"), F.col("units").alias("units_a")), "a")
        .join(units.select(F.col("content").alias("b"), F.col("units").alias("units_b")), "b")
        .where(common >= min_similarity * (F.size("units_a") + F.size("units_b") - common))
        .select("a", "b")
    )
    groups = connected_components(similar).withColumnRenamed("node", "content").checkpoint()
    further = _links_between_groups(members, groups, units, min_similarity)
    tree = groups.select(F.col("content").alias("a"), F.col("component").alias("b"))
    groups = connected_components(tree.union(further)).withColumnRenamed("node", "content")
    per_content = sketches.groupBy("content").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    return sketches.select("id", "content"), per_content.join(groups, "content", "left").withColumn("component", F.coalesce("component", "content"))


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: `id_col`, `class_id` (smallest id of its class) and `class_size` (documents).

    Texts of the same words are always in one class, those without words (null and empty ones) too.
    Repeated rows count as documents. A document with a null id only joins texts of the same words.
    """
    documents, grouped = _grouped_contents(docs, min_similarity, id_col, text_col)
    classes = grouped.groupBy("component").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size"))
    labels = grouped.join(classes, "component").select("content", "class_id", "class_size")
    return documents.join(labels, "content").select(F.col("id").alias(id_col), "class_id", "class_size")


def keep_one_per_class(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, with one of each near-duplicate class: that of the smallest id.

    Documents without an id come last, and so stay only if no other has their words. Different texts under one id,
    or without one, are documents of their own.
    """
    _, grouped = _grouped_contents(docs, min_similarity, id_col, text_col)
    first = grouped.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "content")).alias("first"))
    kept = first.select(F.col("first.id").alias("__kept_id"), F.col("first.content").alias("__kept_content"))
    keyed = docs.withColumn("__content", _content(_words(F.col(text_col).cast("string"))))
    same = keyed[id_col].eqNullSafe(kept["__kept_id"]) & (keyed["__content"] == kept["__kept_content"])
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, "__content"]).drop("__content")
