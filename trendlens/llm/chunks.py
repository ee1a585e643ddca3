"""Shared pieces of the operators that run a tokenizer inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most rows and bytes of text handled at once in a Python task; one longer text is taken alone.
ROWS_AT_ONCE = 256
BYTES_AT_ONCE = 8_000_000


class ChunkTable:
    """What a tokenizer makes of each distinct chunk, worked out once while the chunk is held.

    Natural text repeats its words, so most chunks are found here instead of being encoded again.
    The table is emptied when it holds `limit` characters, which bounds a worker's memory.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 8_000_000):
        self.encode, self.limit = encode, limit
        self.values: dict[str, object] = {}
        self.held = 0

    def look_up(self, chunks: list[str]) -> Iterator:
        """The value of every chunk, in order."""
        return next(self.look_up_all([chunks]))

    def look_up_all(self, texts: list[list[str]]) -> Iterator[Iterator]:
        """For each text, the value of every chunk; new chunks of all texts are encoded together."""
        new = list(set().union(*texts).difference(self.values))
        if new:
            size = sum(map(len, new))
            if self.values and self.held + size > self.limit:
                self.values, self.held = {}, 0
                new = list(set().union(*texts))
                size = sum(map(len, new))
            self.values.update(zip(new, self.encode(new), strict=True))
            self.held += size
        values = self.values
        return (map(values.__getitem__, chunks) for chunks in texts)


def slices(batches: Iterable[pa.RecordBatch], sized: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that results of long texts don't pile up.

    `sized` is the position of the text or list column that makes rows large.
    """
    for batch in batches:
        column = batch.column(sized)
        lengths = pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)
        ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            full = np.searchsorted(ends, (ends[start - 1] if start else 0) + BYTES_AT_ONCE, "right")
            end = min(batch.num_rows, start + ROWS_AT_ONCE, max(start + 1, int(full)))
            yield batch.slice(start, end - start)
            start = end


def texts_of(column: pa.Array) -> list[str]:
    """The texts of a column, null as empty."""
    return [text or "" for text in column.to_pylist()]
