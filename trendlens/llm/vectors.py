"""Vectors of whole numbers, for results that don't depend on the order of sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: float, offset: int = 0, largest: int = 1 << 30, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """`id` and `vector`, whose entries are floor(`scale` * entry) + `offset`.

    Rows whose vector is null or holds null, non-finite or huge entries are left out; an entry is huge if it
    reaches `largest` once scaled. Repeated rows stay.
    """
    scaled = F.transform(F.col(vector_col), lambda entry: F.floor(entry.cast("double") * scale) + offset)
    usable = F.forall(F.col(vector_col), lambda entry: F.coalesce(F.abs(entry.cast("double") * scale) < largest, F.lit(False)))
    return vectors.where(F.col(vector_col).isNotNull() & usable).select(F.col(id_col).alias("id"), scaled.cast("array<int>").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column, all of one length, as rows of 64-bit whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
