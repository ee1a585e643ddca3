"""Token operators against the tokenizer libraries themselves."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import pieces, prefix_counts, range_coder, token_store

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TEXTS = [
    None, "", " ", "   ", "a", " a  b ", "one two two three.", "one two two three.", "▁x▁▁y", "\t\n\r", "a\x00b", "ﬁ ①", "日本語 テキスト",
    "It's Σας ΟΔΟΣ, don't!", "<s> </s> <|endoftext|> <|ENDOFTEXT|>", "é, a_b x__ y'", "x" * 5000, "word, " * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra", i) for i, text in enumerate(TEXTS)] + [(None, "no id", "extra", 1), (3, "an id again", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string, n_tokens long")


def _by_row(df, column):
    return sorted((str(row["doc_id"]), row[column]) for row in df.collect())


def test_pieces_round_trip(docs):
    model = pieces.load_model(PIECES)
    encoded = pieces.encode_documents(docs, PIECES)
    texts = [(str(row["doc_id"]), row["text"] or "") for row in docs.collect()]
    assert _by_row(encoded, "tokens") == sorted((i, model.encode(text)) for i, text in texts)
    at_once = pieces.encode_documents(docs, PIECES, decode=True)
    assert _by_row(at_once, "decoded") == _by_row(pieces.decode_documents(encoded, PIECES), "decoded") == sorted((i, model.decode(model.encode(text))) for i, text in texts)


def test_prefix_counts(docs):
    model = pieces.load_model(PIECES)
    counts = prefix_counts.prefix_token_counts(docs, PIECES)
    asked = counts.select("*", prefix_counts.tokens_in_prefix(F.col("steps"), F.lit(7)).alias("first_7"), prefix_counts.chars_within_budget(F.col("steps"), 3).alias("fit"))
    texts = {row["doc_id"]: row["text"] or "" for row in docs.where("doc_id <> 3").collect()}
    for row in asked.where("doc_id <> 3").collect():
        text = texts[row["doc_id"]]
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
        assert row["first_7"] == len(model.encode(text[:7]))
        if len(text) < 100:
            assert row["fit"] == max(n for n in range(len(text) + 1) if len(model.encode(text[:n])) <= 3)


def test_token_store_reads_back_what_the_library_gives(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORDS)
    token_store.write_tokens(docs, WORDS, str(tmp_path / "store"), end_id=2)
    found = token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [row["doc_id"] for row in found] == sorted((row["doc_id"] for row in docs.collect()), key=lambda i: (i is not None, i))
    texts = {row["doc_id"]: row["text"] or "" for row in docs.where("doc_id <> 3 OR doc_id IS NULL").collect()}
    start = 0
    for row in found:
        ids = np.frombuffer(row["tokens"], "<u4").tolist()
        assert row["start"] == start
        assert row["doc_id"] == 3 or ids == tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [2]
        start += len(ids)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["store"]


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert pieces.decode_documents(pieces.encode_documents(none, PIECES), PIECES).count() == 0
    assert prefix_counts.prefix_token_counts(none, PIECES).count() == 0
    token_store.write_tokens(none, WORDS, str(tmp_path / "store"), end_id=2)
    assert token_store.read_tokens(spark, str(tmp_path / "store")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5_000, 700_000])
def test_coded_blocks(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 40_000).astype("<u4")
    table = range_coder.FrequencyTable(np.bincount(ids, minlength=2))
    block = range_coder.encode_block(ids, table)
    assert (range_coder.decode_block(block, table) == ids).all()
    if n == 700_000:
        assert (range_coder.decode_block(block, table, checkpoint=1) == ids[256 * 1024 : 512 * 1024]).all()
        middle = len(block) // 2
        damaged = block[:middle] + bytes([block[middle] ^ 1]) + block[middle + 1 :]
        with pytest.raises((ValueError, IndexError)):
            range_coder.decode_block(damaged, table)
