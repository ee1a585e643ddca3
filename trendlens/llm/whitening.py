"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance is gathered in two passes over the vectors, the mean first, so that a large common
offset costs no precision. Its pivoted Cholesky factor is a triangle whose columns a one-sided Jacobi
method rotates until they are orthogonal: their squared lengths are the variances of the components,
their directions the components. The covariance is never squared on the way, which keeps the small
components exact.

Only sums over all vectors reach the driver: one number per dimension, then one per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.llm.chunks import slices
from trendlens.llm.vectors import matrix
from trendlens.session import work_dir

COMPONENTS = 32
#: Two columns count as orthogonal below this cosine.
_ORTHOGONAL = 1e-15
_LONG = 2.0**63


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """Columns whose products with themselves add up to the covariance, as many as its rank.

    Rows stay in the given order, so the factor is a triangle but for the order of its rows.
    """
    size = len(covariance)
    factor = np.zeros((size, size))
    left = covariance.diagonal().astype(float)
    smallest = size * np.finfo(float).eps * left.max(initial=0.0)
    for column in range(size):
        pivot = int(left.argmax())
        if left[pivot] <= smallest:
            return factor[:, :column]
        factor[:, column] = (covariance[:, pivot] - factor[:, :column] @ factor[pivot, :column]) / np.sqrt(left[pivot])
        left -= factor[:, column] ** 2
        # earlier pivots are explained in full
        factor[left == -np.inf, column] = 0
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns rotated in pairs until all are orthogonal."""
    size = factor.shape[1]
    # an empty column makes the number of columns even
    columns = np.hstack([factor, np.zeros((len(factor), size % 2))]).T.copy()
    order = np.arange(len(columns))
    turned = True
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            one, two = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
            a, b = columns[one], columns[two]
            aa, bb, ab = ((x * y).sum(1) for x, y in ((a, a), (b, b), (a, b)))
            skew = np.abs(ab) > _ORTHOGONAL * len(factor) * np.sqrt(aa * bb)
            if not skew.any():
                continue
            turned = True
            slope = (bb - aa)[skew] / (2 * ab[skew])
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[one[skew]] = cosine * a[skew] - sine * b[skew]
            columns[two[skew]] = sine * a[skew] + cosine * b[skew]
    return columns[:size].T


@dataclass
class Whitening:
    """A fitted transformation; `rotation` has one column per component, largest variance first."""

    n: int
    sums: np.ndarray
    rotation: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less the mean. Whole numbers are subtracted first, so no digits are lost."""
        whole = self.sums // max(1, self.n)
        return (vectors - whole) - (self.sums - self.n * whole) / max(1, self.n)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.rotation / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """The squared distance from the mean times n squared, exact; null where it exceeds a long."""
        about = (self.n * self.centred(vectors) ** 2 * self.n).sum(1)
        exact = ((self.n * vectors - self.sums) ** 2).sum(1)
        return pa.array(exact, mask=about > _LONG * (1 - 1e-9))


def _totals(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the numbers that `compute` makes of a block of them."""

    def add(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + compute(matrix(batch.column(0)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "total"])

    parts = vectors.select("vector").mapInArrow(add, f"place int, total {kind}")
    return parts.groupBy("place").agg(F.sum("total").alias("total")).toPandas().sort_values("place")["total"].to_numpy()


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all vectors, which have one length (see `whiten`)."""
    n = vectors.count()
    nothing = np.zeros(0)
    if not n:
        return Whitening(0, nothing, np.zeros((0, 0)), nothing, nothing)
    fitted = Whitening(n, _totals(vectors, lambda x: x.sum(0), "long"), np.zeros((0, 0)), nothing, nothing)

    def products(x: np.ndarray) -> np.ndarray:
        centred = fitted.centred(x)
        return centred.T @ centred

    size = len(fitted.sums)
    covariance = _totals(vectors, products, "double").reshape(size, size) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(0)
    order = np.argsort(-variances, kind="stable")[:components]
    fitted.variances = variances[order]
    fitted.rotation = columns[:, order] / np.sqrt(fitted.variances)
    fitted.explained = fitted.variances / covariance.trace()
    return fitted


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    size = len(fitted.variances)
    if not size:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return np.vstack([white.sum(0), white.T @ white])

    totals = _totals(vectors, moments, "double").reshape(size + 1, size) / fitted.n
    return float(np.abs(totals[1:] - np.outer(totals[0], totals[0]) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per vector and component (from 1, by falling variance): `id`, `component`, `n` (vectors in all),
    `deviation` (see `Whitening.deviations`), `whitened`, `explained` (share of the variance) and
    `identity_error` (one value, see there).

    `vectors` has an `id` and a `vector` of whole numbers; other columns are ignored, repeated rows count
    as vectors. Only vectors of the most frequent length are used (of equally frequent ones, the longest).
    Directions without any variance are no components, so equal vectors, like an empty table, give no rows.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "whitening-vectors")
    vectors.select("id", "vector").write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = stored.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).where(F.col("size") > 0)
    usual = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    stored = stored.where(F.size("vector") == (usual["size"] if usual else 0))
    fitted = fit_whitening(stored, components)
    error = identity_error(stored, fitted)
    found = len(fitted.variances)

    def transform(batches):
        for batch in slices(batches):
            x = matrix(batch.column(1))
            rows = pa.array(np.repeat(np.arange(len(x)), found))
            columns = [
                batch.column(0).take(rows),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), fitted.n)),
                fitted.deviations(x).take(rows),
                pa.array(fitted.apply(x).ravel()),
                pa.array(np.tile(fitted.explained, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([stored.schema["id"]]).add("component", T.IntegerType()).add("n", T.LongType()).add("deviation", T.LongType())
    for name in ("whitened", "explained", "identity_error"):
        schema = schema.add(name, T.DoubleType())
    return stored.mapInArrow(transform, schema)
