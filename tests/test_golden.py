"""Hand-worked expectations on ten invented posts that reach the edge cases.

The posts, accounts and texts below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlens.operators import audience, duplicates, hashtags
from trendlens.operators.clean import clean_posts, missing_profile
from trendlens.schema import RAW_SCHEMA

D = "2019-02-10 "
ROWS = [
    (1, "a", "ann", "U1", D + "10:00:00", "Vote  NOW ", "['a', 'Go']", 1, 0, 0, 4),
    (2, "a", "bob", "U2", D + "10:01:00", "vote now", "['a', 'go']", 5, 1, 2, 2),
    (3, "a", "ann", "U1", D + "10:10:00", " vote now", "['a', 'a']", None, None, None, 2),
    (4, "a", "cat", "U3", D + "10:20:00", "", None, 0, 0, 0, None),
    (5, "a", "dan", "U4", D + "10:30:00", None, "[]", 3, 0, 1, 3),
    (6, "a", "bob", "U2b", D + "10:31:00", "vote\tnow", "['a']", 3, 0, 0, 0),
    (7, "b", "ann", "U1", D + "11:10:00+05:30", "vote now", "['b']", 4, 1, 0, 1),
    (8, "b", "eve", "U5", D + "11:15:00", "spam", "['b']", 0, 0, 0, 0),
    (9, "b", "eve", "U5", D + "11:15:30", "spam", "['b']", 1, 0, 1, 1),
    (10, "c", "fay", "U6", "junk", "   ", "['c']", 0, 0, 0, 1),
]
COLS = ["id", "sourcehashtag", "username", "user", "date", "content", "hashtags",
        "likeCount", "quoteCount", "replyCount", "retweetCount"]


@pytest.fixture(scope="module")
def raw(spark):
    small = spark.createDataFrame(ROWS, ", ".join(f"{c} {RAW_SCHEMA[c].dataType.simpleString()}" for c in COLS))
    return small.select(*[
        F.col(f.name) if f.name in COLS else F.lit(None).cast(f.dataType).alias(f.name)
        for f in RAW_SCHEMA.fields
    ])


@pytest.fixture(scope="module")
def posts(raw):
    return clean_posts(raw)


def as_map(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


def test_hashtags(posts):
    counts = {(r[0], r[1]): r[2] for r in hashtags.hashtag_counts(posts).collect()}
    assert counts == {("a", "a"): 5, ("a", ""): 1, ("a", "Go"): 1, ("a", "go"): 1, ("b", "b"): 3, ("c", "c"): 1}
    top = {r[0]: [(s[0], s[1]) for s in r[1]] for r in hashtags.top_hashtags(hashtags.hashtag_counts(posts), k=3).collect()}
    assert top["a"] == [("a", 5), ("", 1), ("Go", 1)]


def test_duplicates(posts):
    texts = {(r[0], r[1]): r[2] for r in duplicates.duplicate_texts(posts).collect()}
    assert texts == {("a", "vote now"): 2, ("a", None): 2}
    posters = {(r[0], r[1]): r[2] for r in duplicates.duplicate_posters(posts).collect()}
    assert posters == {("ann", "a"): 2, ("bob", "a"): 1}


def test_audience(spark, posts):
    pairs = spark.createDataFrame([("a", "b", "t"), ("a", "c", "t"), ("x", "y", "t")], "trend_a string, trend_b string, topic string")
    rep = {(r[0], r[1]): tuple(r[2:]) for r in audience.overlap_report(posts, pairs).collect()}
    assert rep[("a", "b")][:2] == (1, 6) and rep[("a", "b")][2] == pytest.approx(100 / 6)
    assert rep[("a", "b")][3] == 5 and rep[("a", "b")][4] == pytest.approx(20)
    assert rep[("a", "c")] == (0, 5, 0.0, 5, 0.0)
    assert rep[("x", "y")] == (0, 0, None, 0, None)
    sizes = {r[0]: r[1] for r in audience.distinct_usernames(posts).collect()}
    assert sizes == {"a": 4, "b": 2, "c": 1}


def test_clean_keeps_every_row_and_edge_values(posts):
    rows = {r["id"]: r for r in posts.collect()}
    assert len(rows) == 10
    assert rows[1]["content"] == "vote now" and rows[4]["content"] is None
    assert rows[10]["content"] == "" and rows[10]["tokens"] == [""] and rows[10]["date"] is None
    assert rows[6]["tokens"] == ["vote", "now"]
    assert rows[7]["date"] == dt.datetime(2019, 2, 10, 11, 10, 0)
    assert rows[3]["likeCount"] == 0


def test_missing_profile(raw):
    prof = {r["sourcehashtag"]: r for r in missing_profile(raw).collect()}
    a = prof["a"]
    assert (a["content"], a["hashtags"], a["likeCount"], a["retweetCount"], a["id"]) == (1, 1, 1, 1, 0)
    assert a["card"] == 6
