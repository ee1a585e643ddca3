"""Exact k-means clustering of whole-number vectors that measures few distances.

Every vector keeps its nearest and second-nearest centroid, an upper bound of the distance to the first
and a lower bound of the distance to all others. When centroids move, the bounds widen; only where they
no longer tell the centroids apart is the vector compared again. The search starts from the closer of
the two remembered centroids and walks through that one's neighbours by distance. No centroid beyond the
sum of the distances to the start and to the second-nearest one can matter, and this ball shrinks with
every closer centroid found. Distances are compared as whole numbers, so ties are real ones.

Vectors and bounds are written once per round. The sums behind the centroids change only by the vectors
that moved. Centroids, sums and a table of distances between centroids are held on the driver and sent
to every task, which suits up to a few thousand clusters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.llm.vectors import matrix
from trendlens.session import delete_own_folder, work_dir

#: What bounds are widened by, far more than the rounding of their sums.
_SLACK = 1e-12
#: Entries have to be smaller than this for exact squared distances.
LARGEST = 1 << 27


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of every vector to the centroid in its row."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Centroids:
    """Centroids with what a search needs to know of them."""

    points: np.ndarray
    drift: np.ndarray  # how far each has moved since the round before
    order: np.ndarray  # per centroid, all of them by distance from it, itself first
    gaps: np.ndarray  # these distances

    @classmethod
    def of(cls, points: np.ndarray, before: np.ndarray) -> Centroids:
        gaps = np.sqrt([squared_distances(points, point) for point in points])
        np.fill_diagonal(gaps, -1)
        order = np.argsort(gaps, axis=1, kind="stable")
        return cls(points, np.sqrt(squared_distances(points, before)), order, np.take_along_axis(gaps, order, 1))

    def nearest(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the nearest and second-nearest centroids and the bounds up to date, in place."""
        if len(self.points) == 1:
            return
        farthest = np.argsort(self.drift)[:-3:-1]
        others = self.drift[np.where(first == farthest[0], farthest[1], farthest[0])]
        upper += self.drift[first] + _SLACK * (upper + self.drift[first])
        lower -= others + _SLACK * (np.abs(lower) + others)
        # a vector closer to its centroid than half the way to the next one can't be nearer to that
        clear = np.maximum(lower, self.gaps[first, 1] / 2 * (1 - _SLACK))
        rows = np.flatnonzero(~(upper < clear))
        own = squared_distances(vectors[rows], self.points[first[rows]])
        upper[rows] = np.sqrt(own) * (1 + _SLACK)
        open_ = ~(upper[rows] < clear[rows])
        rows, own = rows[open_], own[open_]
        self._search(vectors[rows], rows, own, first, second, upper, lower)

    def _search(self, vectors, rows, own, first, second, upper, lower) -> None:
        one, two = first[rows], second[rows]
        other = squared_distances(vectors, self.points[two])
        swap = (other < own) | ((other == own) & (two < one))
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        best, next_best = np.where(swap, other, own), np.where(swap, own, other)
        start, reach = one.copy(), np.sqrt(best)
        active = np.arange(len(rows))
        for place in range(1, len(self.points)):
            ball = (reach[active] + np.sqrt(next_best[active])) * (1 + _SLACK)
            active = active[self.gaps[start[active], place] <= ball]
            if not len(active):
                break
            candidate = self.order[start[active], place]
            new = candidate != two[active]
            at, candidate = active[new], candidate[new]
            distance = squared_distances(vectors[at], self.points[candidate])
            wins = (distance < best[at]) | ((distance == best[at]) & (candidate < one[at]))
            follows = ~wins & (distance < next_best[at])
            next_best[at] = np.where(wins, best[at], np.where(follows, distance, next_best[at]))
            two[at] = np.where(wins, one[at], np.where(follows, candidate, two[at]))
            best[at], one[at] = np.where(wins, distance, best[at]), np.where(wins, candidate, one[at])
        first[rows], second[rows] = one, two
        upper[rows], lower[rows] = np.sqrt(best) * (1 + _SLACK), np.sqrt(next_best) * (1 - _SLACK)


def _assign(state: DataFrame, centroids: Centroids) -> DataFrame:
    """The state after another look for the nearest centroids; `was` is the cluster before."""

    def step(batches):
        for batch in batches:
            vectors = matrix(batch.column(1))
            was, second, upper, lower = (batch.column(name).to_numpy().copy() for name in ("cluster", "second", "upper", "lower"))
            first = np.maximum(was, 0)
            centroids.nearest(vectors, first, second, upper, lower)
            columns = [*batch.columns[:2], *map(pa.array, (first, was, second, upper, lower))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType(state.schema.fields[:2])
    for name in ("cluster", "was", "second"):
        schema = schema.add(name, T.IntegerType())
    schema = schema.add("upper", T.DoubleType()).add("lower", T.DoubleType())
    return state.drop("was").mapInArrow(step, schema)


def _moves(state: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """What the moved vectors add to the count (first column) and sums of every cluster."""

    def add(batches):
        totals = np.zeros((shape[0], shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = np.hstack([np.ones((batch.num_rows, 1), np.int64), matrix(batch.column(0))])
                cluster, was = (batch.column(name).to_numpy() for name in ("cluster", "was"))
                np.add.at(totals, cluster, rows)
                np.subtract.at(totals, was[was >= 0], rows[was >= 0])
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places])], ["place", "total"])

    moved = state.where(F.col("cluster") != F.col("was")).select("vector", "cluster", "was")
    sums = moved.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros((shape[0], shape[1] + 1), np.int64)
    totals.ravel()[sums["place"].to_numpy(np.int64)] = sums["total"]
    return totals


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of `seed`:id, as rows in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.select("vector", drawn.alias("drawn")).orderBy("drawn", "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: str = "") -> DataFrame:
    """Per vector: `id`, `cluster` (from 0), `distance` (squared), `cluster_inertia` and `inertia` (the
    distances of its cluster and of all added up), and `centroid`.

    `vectors` has an `id` and a `vector` of whole numbers below `LARGEST`, all of one length; other columns are
    ignored and repeated rows stay. Each round assigns every vector to its nearest centroid (of equally near
    ones the first) and moves every centroid that has vectors to their mean, rounded down. Afterwards the
    vectors are assigned once more. Fewer vectors than `clusters` make as many clusters as there are vectors.
    """
    spark = vectors.sparkSession

    def stored(frame: DataFrame) -> tuple[str, DataFrame]:
        path = work_dir(spark, "cluster-round")
        frame.write.parquet(path)
        return path, spark.read.parquet(path)

    unknown = [F.lit(-1).alias("cluster"), F.lit(-1).alias("was"), F.lit(1).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(float("-inf")).alias("lower")]
    path, state = stored(vectors.select("id", "vector", *unknown))
    points = first_centroids(state, clusters, seed)
    before = points
    totals = np.zeros((len(points), points.shape[-1] + 1), np.int64)
    for step in range(rounds + 1 if len(points) else 0):
        old = path
        path, state = stored(_assign(state, Centroids.of(points, before)))
        delete_own_folder(spark, old)
        if step < rounds:
            totals += _moves(state, points.shape)
            counts = totals[:, :1]
            before, points = points, np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1), points)

    def measure(batches):
        for batch in batches:
            cluster = batch.column(2)
            distance = squared_distances(matrix(batch.column(1)), points[cluster.to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column(0), cluster, pa.array(distance)], schema.names)

    schema = T.StructType([state.schema["id"]]).add("cluster", T.IntegerType()).add("distance", T.LongType())
    measured = state.select("id", "vector", "cluster").mapInArrow(measure, schema)
    inertia = dict(measured.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(cluster, inertia.get(cluster, 0), sum(inertia.values()), point) for cluster, point in enumerate(points.tolist())]
    clusters_found = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return measured.join(F.broadcast(clusters_found), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
