"""A static range asymmetric numeral system (rANS) coder for blocks of token ids.

All blocks share one frequency table. A block deals its ids to interleaved lanes, each with a state
of its own, so that whole rows of lanes are coded at once. Every few rows the encoder notes the lane
states and the position in the word stream: a reader can start at any such checkpoint. A checksum
over the ids guards the block.

Block layout, little-endian: header (magic, ids, lanes, rows between checkpoints, checkpoints,
CRC-32), checkpoint positions (uint32), lane states (uint64 per checkpoint and lane), words (uint32).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"rans"
_HEADER = struct.Struct("<4sQIIII")
#: Lower bound of a lane's state; below it, a lane reads another 32-bit word.
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Token frequencies scaled to a sum of 2**bits; every token counted at least once keeps a share."""

    def __init__(self, counts: np.ndarray, bits: int = 20):
        counts = np.asarray(counts, np.float64)
        seen = np.flatnonzero(counts)
        room = (1 << bits) - len(seen)
        if room < 0:
            raise ValueError(f"{len(seen)} distinct tokens need more than {bits} bits")
        shares = np.zeros(len(counts), np.uint64)
        if len(seen):
            shares[seen] = 1 + np.floor(counts[seen] / counts[seen].sum() * room).astype(np.uint64)
            shares[seen[np.argmax(counts[seen])]] += np.uint64((1 << bits) - int(shares.sum()))
        self.bits = np.uint64(bits)
        self.shares = shares
        self.starts = np.concatenate([[0], np.cumsum(shares)[:-1]]).astype(np.uint64) if len(counts) else shares
        self.token_at = np.repeat(np.arange(len(counts), dtype=np.uint32), shares.astype(np.int64))


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int = 1024, rows_between: int = 256) -> bytes:
    """The block of an array of token ids, all of which the table has counted."""
    n = len(ids)
    lanes = max(1, min(lanes, n // 64))
    rows = -(-n // lanes)
    state = np.full(lanes, _LOW, np.uint64)
    words, written, positions, states = [], 0, [], []
    for row in range(rows - 1, -1, -1):
        row_ids = ids[row * lanes : (row + 1) * lanes]
        own, share = state[: len(row_ids)], table.shares[row_ids]
        full = own >= share << (np.uint64(63) - table.bits)
        if full.any():
            word = own[full].astype(np.uint32)  # the lower half
            words.append(word)
            written += len(word)
            own[full] >>= _WORD
        times, rest = np.divmod(own, share)
        own[:] = (times << table.bits) + rest + table.starts[row_ids]
        if row % rows_between == 0:
            positions.append(written)
            states.append(state.copy())
    starts = np.array([written - p for p in reversed(positions)], "<u4")
    checksum = zlib.crc32(np.ascontiguousarray(ids, "<u4"))
    header = _HEADER.pack(MAGIC, n, lanes, rows_between, len(starts), checksum)
    return b"".join([header, starts.tobytes(), *(s.tobytes() for s in reversed(states)), *(w.tobytes() for w in reversed(words))])


def decode_block(block: bytes, table: FrequencyTable, checkpoint: int | None = None) -> np.ndarray:
    """All ids of a block, checked; or only those from one checkpoint to the next."""
    magic, n, lanes, rows_between, checkpoints, checksum = _HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of coded tokens")
    at = _HEADER.size
    positions = np.frombuffer(block, "<u4", checkpoints, at)
    at += 4 * checkpoints
    states = np.frombuffer(block, "<u8", checkpoints * lanes, at).reshape(checkpoints, lanes)
    words = np.frombuffer(block, "<u4", offset=at + 8 * checkpoints * lanes)
    first = checkpoint or 0
    row, last = first * rows_between, n if checkpoint is None else min(n, (first + 1) * rows_between * lanes)
    ids = np.empty(last - row * lanes if n else 0, np.uint32)
    if len(ids):
        state, position = states[first].copy(), int(positions[first])
    mask = np.uint64((1 << int(table.bits)) - 1)
    for start in range(0, len(ids), lanes):
        out = ids[start : start + lanes]
        own = state[: len(out)]
        slot = own & mask
        out[:] = table.token_at[slot]
        own[:] = table.shares[out] * (own >> table.bits) + slot - table.starts[out]
        low = np.flatnonzero(own < _LOW)
        own[low] = (own[low] << _WORD) | words[position : position + len(low)]
        position += len(low)
    if checkpoint is None and zlib.crc32(ids) != checksum:
        raise ValueError("damaged block: its checksum differs")
    return ids
