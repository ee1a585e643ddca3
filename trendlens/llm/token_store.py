"""Token ids of a corpus in compact binary blocks, written and read in parallel.

`write_tokens` tokenizes documents in order of their ids, counts the tokens of the whole corpus for
one shared frequency table, and writes entropy-coded blocks (see `range_coder`). The folder holds

* `blocks`: Parquet rows of a block each: `part` and `seq` (order), `part_start` (tokens of earlier
  blocks of the part), `ids` and `lengths` (documents of the block and their tokens) and `block`;
* `frequencies`: the shared table, one row per token that occurs;
* `parts`: one row per part with the tokens of all parts before it.

Blocks are ordinary table rows, so Spark's committer keeps a lost or repeated task from leaving
partial data, and any task can decode any block alone.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.llm.chunks import ChunkTable, slices, texts_of
from trendlens.llm.range_coder import FrequencyTable, decode_block, encode_block
from trendlens.session import delete_own_folder

#: A word of letters with any ASCII punctuation behind it.
_LETTERS_AND_MARKS = re.compile(r"([^\W\d_]+)([!-/:-@\[-^`{-~]*)")


@lru_cache(maxsize=2)
def _word_ids(tokenizer_path: str) -> ChunkTable:
    """Ids per space-separated word; the tokenizer must drop white space between words.

    Where it marks the end of each word, runs of letters are encoded many at a time and their ids told
    apart by the marks. Punctuation behind a word has ids of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids_of(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if ids_of("a b\nc  ,d") != [i for word in ("a", "b", "c", ",d") for i in ids_of(word)]:
        raise ValueError(f"{tokenizer_path}: white space changes the tokens of words beside it")
    suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix and ids_of("ab,") == ids_of("ab") + ids_of(","):
        ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    marked = bool(ends_word.any())

    def encode_parts(parts: list[str]) -> list[bytes]:
        if marked and all(map(str.isalpha, parts)):
            ids = np.array(ids_of(" ".join(parts)), "<u4")
            ends = np.flatnonzero(ends_word[ids]) + 1
            if len(ends) == len(parts):
                return [ids[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False)]
        return [np.array(ids_of(part), "<u4").tobytes() for part in parts]

    letters, others = ChunkTable(encode_parts), ChunkTable(encode_parts)

    def encode(words: list[str]) -> Iterator[bytes]:
        matches = [_LETTERS_AND_MARKS.fullmatch(word) if marked else None for word in words]
        runs = letters.look_up([m[1].lower() if m[1].isascii() else m[1] for m in matches if m])
        rest = others.look_up([m[2] if m else word for m, word in zip(matches, words, strict=True)])
        for m, last in zip(matches, rest, strict=True):
            yield next(runs) + last if m else last

    return ChunkTable(encode)


def _plain_blocks(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Runs of neighbouring documents with their ids as plain integers."""

    def tokenize(batches):
        part, start = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for seq, batch in enumerate(slices(batches)):
            words = [text.replace("\n", " ").split(" ") for text in texts_of(batch.column(1))]
            tokens = [b"".join(found) + end for found in _word_ids(tokenizer_path).look_up_all(words)]
            ids = np.frombuffer(b"".join(tokens), "<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([seq], pa.int32()),
                    pa.array([start], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0)),
                    pa.array([[len(t) // 4 for t in tokens]], pa.list_(pa.int32())),
                    pa.array([_narrow(ids)], pa.binary()),
                ],
                ["part", "seq", "part_start", "ids", "lengths", "block"],
            )
            start += len(ids)

    return docs.mapInArrow(tokenize, _block_schema(docs.schema["id"].dataType))


def _block_schema(id_type: T.DataType) -> T.StructType:
    return (
        T.StructType()
        .add("part", T.IntegerType())
        .add("seq", T.IntegerType())
        .add("part_start", T.LongType())
        .add("ids", T.ArrayType(id_type))
        .add("lengths", T.ArrayType(T.IntegerType()))
        .add("block", T.BinaryType())
    )


def _narrow(ids: np.ndarray) -> bytes:
    """A byte that says how wide the integers are, then the integers."""
    return b"\2" + ids.astype("<u2").tobytes() if not len(ids) or ids.max() < 1 << 16 else b"\4" + ids.tobytes()


def _widen(block: bytes) -> np.ndarray:
    return np.frombuffer(block, f"<u{block[0]}", offset=1)


def _count_tokens(plain: DataFrame) -> np.ndarray:
    """How often each token occurs in the corpus; as many numbers as the vocabulary has tokens."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for block in batch.column(0).to_pylist():
                found = np.bincount(_widen(block))
                if len(found) > len(total):
                    total = np.concatenate([total, np.zeros(len(found) - len(total), np.int64)])
                total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["token", "n"])

    counted = plain.select("block").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 0, np.int64)
    counts[counted["token"]] = counted["n"]
    return counts


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every whole text, each with `end_id` behind it, to the new folder `path`.

    Documents are stored in ascending order of their ids, null first; repeated rows stay. An empty or
    null text has only its end token. `tokenizer_path` must be readable on every worker. Ids are first
    written plainly to `path`_plain, which is removed at the end.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    plain_path = f"{path.rstrip('/')}_plain"
    _plain_blocks(source.repartitionByRange("id").sortWithinPartitions("id"), tokenizer_path, end_id).write.parquet(plain_path)
    plain = spark.read.parquet(plain_path)
    counts = _count_tokens(plain)

    def encode(batches):
        table = FrequencyTable(counts)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                block = encode_block(_widen(one.column(5)[0].as_py()), table)
                yield pa.RecordBatch.from_arrays([*one.columns[:5], pa.array([block], pa.binary())], one.schema.names)

    plain.mapInArrow(encode, plain.schema).write.option("compression", "none").parquet(f"{path}/blocks")
    seen = np.flatnonzero(counts)
    frequencies = spark.createDataFrame(list(zip(seen.tolist(), counts[seen].tolist(), strict=True)), "token long, n long")
    frequencies.coalesce(1).write.parquet(f"{path}/frequencies")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.max(F.col("part_start") + size).alias("n")).orderBy("part").collect()
    starts = accumulate((row["n"] for row in sizes), initial=0)
    parts = spark.createDataFrame([(row["part"], start) for row, start in zip(sizes, starts, strict=False)], "part int, start long")
    parts.coalesce(1).write.parquet(f"{path}/parts")
    delete_own_folder(spark, plain_path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per stored document: `id_col`, `start` (tokens of all documents before it) and `tokens`.

    `tokens` holds the ids, the end token included, as little-endian unsigned 32-bit integers. A block
    whose checksum differs raises an error.
    """
    frequencies = spark.read.parquet(f"{path}/frequencies").toPandas()  # a row per token of the vocabulary
    counts = np.zeros(int(frequencies["token"].max()) + 1 if len(frequencies) else 0, np.int64)
    counts[frequencies["token"]] = frequencies["n"]
    parts = {row["part"]: row["start"] for row in spark.read.parquet(f"{path}/parts").collect()}
    blocks = spark.read.parquet(f"{path}/blocks")

    def decode(batches):
        table = FrequencyTable(counts)
        for batch in batches:
            for row in range(batch.num_rows):
                part, _, part_start, _, lengths, block = (column[row].as_py() for column in batch.columns)
                ends = np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                ids = decode_block(block, table)
                tokens = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                columns = [batch.column(3)[row].values, pa.array(starts + parts[part] + part_start), pa.array(tokens, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "tokens"])

    schema = T.StructType().add("id", blocks.schema["ids"].dataType.elementType).add("start", T.LongType()).add("tokens", T.BinaryType())
    return blocks.mapInArrow(decode, schema).withColumnRenamed("id", id_col)
