"""Exact token counts of every prefix of a text, by dynamic programming over prefixes.

The encoding of a prefix ends in one token, and what stands before that token is itself the encoding
of a shorter prefix. So the count of a prefix is the count of a shorter one plus one, where the last
token is the piece that the tokenizer keeps apart from the last token of the shorter prefix. One pass
over a word gives the counts of all its prefixes; the counts of a text follow word by word.

`steps` stores them as one signed byte per character: by how much the count changes when the prefix
grows by that character. The sum of the first n bytes is the token count of the first n characters,
which answers truncation and budget questions without encoding anything again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.llm.chunks import ChunkTable, slices, texts_of
from trendlens.llm.pieces import MARKER, load_model, marked_words, splits_at_markers

#: A character that no piece contains, so that nothing before it merges with what follows.
_WALL = "\n"


class PrefixCounter:
    """Counts the tokens of every prefix of a marked word."""

    def __init__(self, model_path: str):
        if not splits_at_markers(model_path):
            raise ValueError(f"{model_path}: its pieces cross word boundaries or it rewrites texts")
        self.model = load_model(model_path)
        self.pieces = {
            self.model.id_to_piece(i)
            for i in range(self.model.get_piece_size())
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))
        }
        self.longest = max(map(len, self.pieces))
        self.apart: dict[tuple[str, str], bool] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the tokenizer keeps two neighbouring tokens as they are."""
        if len(self.apart) > 1_000_000:
            self.apart.clear()
        ids = self.model.encode(_WALL + left + right)[2:]  # without the added marker and the wall
        apart = self.model.id_to_piece(ids[-1]) == right and (len(ids) == (2 if left else 1) or left not in self.pieces)
        self.apart[left, right] = apart
        return apart

    def counts(self, word: str, last: list[str], count: list[int]) -> None:
        """Extend the last tokens and token counts of the word's prefixes to the whole word.

        Both lists start with the empty prefix and may already cover the first prefixes.
        """
        pieces, longest, apart = self.pieces, self.longest, self.apart
        for end in range(len(last), len(word) + 1):
            for start in range(end - longest if end > longest else 0, end):
                piece = word[start:end]
                if piece in pieces:
                    before = last[start]
                    known = apart.get((before, piece))
                    if known or known is None and self._stay_apart(before, piece):
                        last.append(piece)
                        count.append(count[start] + 1)
                        break
            else:  # a character without a piece is written as its bytes
                last.append(word[end - 1])
                count.append(count[end - 1] + len(word[end - 1].encode()))

    def steps(self, words: list[str]) -> list[bytes]:
        """Per word (without its first marker), the change of the count with each character.

        Taken in alphabetical order, a word goes on from the prefix that it shares with the last one.
        """
        found, previous, last, count = {}, "", [""], [0]
        for word in sorted(words):
            marked = MARKER + word.replace(" ", MARKER)
            shared = 0
            for one, other in zip(previous, marked, strict=False):
                if one != other:
                    break
                shared += 1
            del last[shared + 1 :], count[shared + 1 :]
            self.counts(marked, last, count)
            exact = count
            if word and count[-1] != len(self.model.encode(word)):
                # the model's merges don't follow its ranks here: count each prefix by itself
                exact = [0, 1, *(len(self.model.encode(word[:n])) for n in range(1, len(word) + 1))]
            found[word] = bytes([(after - before) & 255 for before, after in zip(exact, exact[1:], strict=False)])
            previous = marked
        return [found[word] for word in words]


@lru_cache(maxsize=2)
def _word_steps(model_path: str) -> ChunkTable:
    return ChunkTable(PrefixCounter(model_path).steps)


def prefix_steps(text: str, model_path: str) -> bytes:
    """The steps of a whole text, one byte per character."""
    return _joined(_word_steps(model_path).look_up(marked_words(text)))


def _joined(words: Iterable[bytes]) -> bytes:
    steps = b"".join(words)
    # the first marker stands for no character of the text; its step joins that of the first one
    return bytes([(steps[0] + steps[1]) & 255]) + steps[2:] if steps else steps


def prefix_token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: `id_col`, `n_bytes` (UTF-8), `n_tokens` and `steps` (see above).

    An empty or null text has no bytes, tokens or steps; repeated rows stay.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    source = source.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text")

    def count(batches):
        for batch in slices(batches, sized=2):
            words = [marked_words(text) for text in texts_of(batch.column(2))]
            steps = [_joined(found) for found in _word_steps(model_path).look_up_all(words)]
            totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
            columns = [batch.column(0), batch.column(1), pa.array(totals, pa.int64()), pa.array(steps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens", "steps"])

    own = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("steps", T.BinaryType())]
    return source.mapInArrow(count, T.StructType([source.schema["id"], *own])).withColumnRenamed("id", id_col)


def tokens_in_prefix(steps: Column, n_chars: Column) -> Column:
    """The token count of a text's first `n_chars` characters."""

    @F.pandas_udf("long")
    def count(steps: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, np.int8)[: max(0, n)].sum(dtype=np.int64)) for s, n in zip(steps, n_chars, strict=True)])

    return count(steps, n_chars)


def chars_within_budget(steps: Column, max_tokens: int) -> Column:
    """The length of the longest prefix of a text that has at most `max_tokens` tokens."""

    @F.pandas_udf("long")
    def fit(steps: pd.Series) -> pd.Series:
        def longest(s: bytes) -> int:
            fits = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= max_tokens)
            return int(fits[-1]) + 1 if len(fits) else 0

        return pd.Series([longest(s) for s in steps])

    return fit(steps)
