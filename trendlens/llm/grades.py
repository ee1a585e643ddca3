"""A quality classifier for graded ratings: ordinal cumulative-link regression on hashed text.

One set of weights scores a text; ordered thresholds cut the score into grades. The chance of a grade
above k is sigmoid(score - threshold k), which gives the expected grade and the tail probability that
selection uses. Features are the words of a text, the shapes of its tokens (letter case, digits and
symbols) and how much it repeats itself, each counted once.

A long text has thousands of features that say nothing. So each one counts by how much more often it occurs
above a threshold than below, and not at all where chance may explain the difference.

Ratings of different kinds, such as quality and toxicity, get a model each on the same features; a document is
kept if all of them put it in the best grade.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.llm.chunks import ChunkTable, slices, texts_of

#: Slots that features are hashed to.
SLOTS = 1 << 18
#: Most rated documents that a fit uses, chosen by a hash of their ids.
MAX_RATED = 20_000
#: Standard errors by which a feature's log-odds must differ from zero to count.
LEAST_ERRORS = 2.0

_EDGES = re.compile(r"^\W+|\W+$")
_RUNS = [(re.compile(r"[^\W\d_]+"), lambda run: "A" if run[0].isupper() and len(run[0]) > 1 else "a"), (re.compile(r"\d+"), "9")]


def _slot(kind: str, value: str) -> int:
    return zlib.crc32(f"{kind}{value}".encode()) % SLOTS


def _token_features(tokens: list[str]) -> Iterator[int]:
    """The slots of a token's word and shape, packed into one number."""
    for token in tokens:
        shape = token
        for run, letter in _RUNS:
            shape = run.sub(letter, shape)
        yield _slot("w", _EDGES.sub("", token).lower()) << 32 | _slot("s", shape[:20])


@lru_cache(maxsize=1)
def _features_by_token() -> ChunkTable:
    return ChunkTable(_token_features)


def features(texts: list[str]) -> Iterator[np.ndarray]:
    """The distinct feature slots of each whole text, in order."""
    words = [text.split() for text in texts]
    distinct = [list(set(own)) for own in words]
    for own, kinds, found in zip(words, distinct, _features_by_token().look_up_all(distinct), strict=True):
        packed = np.fromiter(found, np.int64, len(kinds))
        repeats = _slot("r", str(10 * len(kinds) // len(own)) if len(own) >= 20 else "short")
        yield np.unique(np.concatenate([packed >> 32, packed & 0xFFFFFFFF, [repeats]]))


@dataclass
class GradeModel:
    """Shared weights and ordered thresholds; grade g lies above the first g thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: float) -> np.ndarray:
        """The chances of a grade above 0, above 1 and so on."""
        return 1 / (1 + np.exp(self.thresholds - score))


def fit_grades(rated: DataFrame, text_col: str = "text", grade_cols: tuple[str, ...] = ("grade",), steps: int = 120) -> dict[str, GradeModel]:
    """One model per column of grades 0, 1, ...; a null grade doesn't count.

    What comes to the driver is a count per slot and grade, then for each text the slots that count. So bound the
    rows (see `sample_ratings`); the length of the texts doesn't matter.
    """
    source = rated.select(F.col(text_col).cast("string").alias("text"), *(F.col(c).cast("int").alias(c) for c in grade_cols))
    source = source.dropna("all", subset=list(grade_cols))

    def count(batches):
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in slices(batches, sized=0):
            columns = [batch.column(c).to_pylist() for c in grade_cols]
            for found, *grades in zip(features(texts_of(batch.column(0))), *columns, strict=True):
                for rating, grade in enumerate(grades):
                    if grade is not None:
                        total = totals.setdefault((rating, grade), np.zeros(SLOTS + 1, np.int64))
                        total[found] += 1
                        total[SLOTS] += 1
        for (rating, grade), total in totals.items():
            slots = np.flatnonzero(total)
            columns = [*(np.full(len(slots), value, np.int32) for value in (rating, grade)), slots.astype(np.int32), total[slots]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["rating", "grade", "slot", "n"])

    parts = source.mapInArrow(count, "rating int, grade int, slot int, n long")
    counted = parts.groupBy("rating", "grade", "slot").agg(F.sum("n").alias("n")).toArrow()
    ratings, grades, slots, n = (column.to_numpy() for column in counted.columns)
    scales = {}
    for rating, name in enumerate(grade_cols):
        own = ratings == rating
        counts = np.zeros((max(2, grades[own].max(initial=0) + 1), SLOTS + 1))
        counts[grades[own], slots[own]] = n[own]
        scales[name] = feature_scales(counts)
    useful = np.any([scale > 0 for scale in scales.values()], axis=0)

    def extract(batches):
        for batch in slices(batches, sized=0):
            slots = [f[useful[f]].astype(np.int32) for f in features(texts_of(batch.column(0)))]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.list_(pa.int32())), *batch.columns[1:]], ["slots", *grade_cols])

    table = source.mapInArrow(extract, T.StructType([T.StructField("slots", T.ArrayType(T.IntegerType())), *source.schema.fields[1:]])).toArrow()
    models = {}
    for name, scale in scales.items():
        known = table.filter(pc.is_valid(table[name]))
        lists = known["slots"].combine_chunks()
        models[name] = _fit(known[name].to_numpy(), lists.flatten().to_numpy(), lists.value_lengths().to_numpy(zero_copy_only=False), scale, steps)
    return models


def feature_scales(counts: np.ndarray) -> np.ndarray:
    """How much each slot counts, given the texts per grade that have it; the last column has all texts."""
    scales = np.zeros(SLOTS)
    for threshold in range(1, len(counts)):
        above, below = counts[threshold:].sum(0) + 1, counts[:threshold].sum(0) + 1
        odds = np.abs(np.log(above[:-1] / (above[-1] + 1)) - np.log(below[:-1] / (below[-1] + 1)))
        scales = np.maximum(scales, odds - LEAST_ERRORS * np.sqrt(1 / above[:-1] + 1 / below[:-1]))
    return scales


def _fit(grades: np.ndarray, slots: np.ndarray, lengths: np.ndarray, scales: np.ndarray, steps: int = 120, decay: float = 1e-4) -> GradeModel:
    """Minimise the mean log loss of all 'above grade k' questions with Adam."""
    n_thresholds = max(1, int(grades.max())) if len(grades) else 1
    weights, thresholds = np.zeros(SLOTS), np.linspace(-1, 1, n_thresholds) if n_thresholds > 1 else np.zeros(1)
    if not len(grades):
        return GradeModel(weights, thresholds)
    rows = np.repeat(np.arange(len(grades)), lengths)
    above = (grades[:, None] > np.arange(n_thresholds)).astype(float)
    # the rarer answer to each question counts as much as the other
    share = np.clip(above.mean(0), 0.01, 0.99)
    balance = np.where(above > 0, 0.5 / share, 0.5 / (1 - share))
    first = [np.zeros(SLOTS), np.zeros(n_thresholds)]
    second = [np.zeros(SLOTS), np.zeros(n_thresholds)]
    for step in range(1, steps + 1):
        score = np.bincount(rows, (weights * scales)[slots], len(grades))
        error = balance * (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))) - above) / len(grades)
        slopes = [scales * np.bincount(slots, error.sum(1)[rows], SLOTS) + decay * weights, -error.sum(0)]
        for values, slope, mean, square in zip((weights, thresholds), slopes, first, second, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        thresholds.sort()
    return GradeModel(weights * scales, thresholds)


def sample_ratings(ratings: DataFrame, id_col: str = "doc_id", max_rows: int = MAX_RATED) -> DataFrame:
    """At most `max_rows` ratings, the same ones each time."""
    return ratings.orderBy(F.xxhash64(id_col), *ratings.columns).limit(max_rows)


def grade_documents(docs: DataFrame, models: dict[str, GradeModel], min_tail: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: `id_col`, for each model `expected_<name>` (grade) and `top_<name>` (chance of the best one), and `kept`.

    Documents are kept if all these chances are at least `min_tail`. An empty or null text is graded by its lack
    of words, like any other; repeated rows stay.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def grade(batches):
        for batch in slices(batches):
            found = list(features(texts_of(batch.column(1))))
            columns, kept = [], np.ones(len(found), bool)
            for model in models.values():
                above = np.array([model.above(model.weights[f].sum()) for f in found])
                columns += [pa.array(above.sum(1)), pa.array(above[:, -1])]
                kept &= above[:, -1] >= min_tail
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(kept)], schema.names)

    schema = T.StructType([source.schema["id"]])
    for name in models:
        schema = schema.add(f"expected_{name}", T.DoubleType()).add(f"top_{name}", T.DoubleType())
    schema = schema.add("kept", T.BooleanType())
    return source.mapInArrow(grade, schema).withColumnRenamed("id", id_col)
