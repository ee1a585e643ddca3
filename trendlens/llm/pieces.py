"""SentencePiece encoding and decoding with a table of distinct marked words.

A SentencePiece model writes a space as the marker "▁". Where none of its pieces has a marker after
another character, no piece crosses the start of a marked word, so a text's ids are those of its
marked words in turn. Each distinct word is segmented once and its ids are joined back by position.
A model without that property gets whole texts instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.llm.chunks import ChunkTable, slices, texts_of

MARKER = "▁"
_MARKED_WORD = re.compile(" ( *[^ ]*)")


@lru_cache(maxsize=2)
def load_model(model_path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@lru_cache(maxsize=2)
def splits_at_markers(model_path: str) -> bool:
    """Whether marked words can be encoded one by one with the same result as the whole text."""
    model = load_model(model_path)
    inner = re.compile(f"[^{MARKER}]{MARKER}")
    probe = " A  ﬁ　é \t"
    return model.normalize(probe) == MARKER + probe.replace(" ", MARKER) and not any(
        inner.search(model.id_to_piece(i)) for i in range(model.get_piece_size())
    )


def marked_words(text: str) -> list[str]:
    """A text cut before each marked word, without the word's first marker.

    The text itself starts with a marker that the model adds. Joined by spaces, the words give the
    text again.
    """
    text = text.replace(MARKER, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return _MARKED_WORD.findall(" " + text)
    return text.split(" ") if text else []


@lru_cache(maxsize=2)
def _word_ids(model_path: str) -> ChunkTable:
    model = load_model(model_path)
    lone_marker = np.array([model.piece_to_id(MARKER)], "<i4").tobytes()

    def encode(words: list[str]) -> Iterator[bytes]:
        for word in words:
            yield np.array(model.encode(word), "<i4").tobytes() if word else lone_marker

    return ChunkTable(encode)


def _decoded(tokens: pa.ListArray, model_path: str) -> pa.Array:
    """The text of each list of ids."""
    model = load_model(model_path)
    ends, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy()
    return pa.array([model.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)], pa.string())


def encode_documents(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """The token ids of every whole text: `id_col` and `tokens` array<int>.

    No begin, end or sampled tokens. An empty or null text has no tokens; repeated rows stay.
    `model_path` must be readable on every worker. With `decode`, a column `decoded` has the text that
    the ids give again, worked out in the same Python workers.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        for batch in slices(batches):
            texts = texts_of(batch.column(1))
            if splits_at_markers(model_path):
                words = _word_ids(model_path).look_up_all([marked_words(text) for text in texts])
                parts = [b"".join(ids) for ids in words]
            else:
                parts = [np.array(load_model(model_path).encode(text), "<i4").tobytes() for text in texts]
            ends = np.cumsum([0, *(len(part) // 4 for part in parts)], dtype="<i4")
            ids = pa.array(np.frombuffer(b"".join(parts), "<i4"))
            tokens = pa.ListArray.from_arrays(pa.array(ends), ids)
            columns = [batch.column(0), tokens, *([_decoded(tokens, model_path)] if decode else [])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([source.schema["id"], T.StructField("tokens", T.ArrayType(T.IntegerType(), False), False)])
    if decode:
        schema = schema.add("decoded", T.StringType(), False)
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_documents(tokens: DataFrame, model_path: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """The text of every row's token ids: `id_col`, `tokens` and `decoded` string.

    Null tokens count as none and give an empty text.
    """
    no_tokens = F.array().cast("array<int>")
    source = tokens.select(F.col(id_col).alias("id"), F.coalesce(F.col(tokens_col), no_tokens).alias("tokens"))

    def decode(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(batch.column(1), model_path)], ["id", "tokens", "decoded"])

    schema = T.StructType([*source.schema.fields, T.StructField("decoded", T.StringType(), False)])
    return source.mapInArrow(decode, schema).withColumnRenamed("id", id_col)
