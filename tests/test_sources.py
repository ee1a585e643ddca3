"""Readers, writers and jobs checked by round trips and by recomputation."""

import csv
import json
import os
import tempfile

import pytest
from trendlens.operators.duplicates import duplicate_posters, duplicate_texts
from trendlens.plans.reports import run_results_from_dumps, stacked_results
from trendlens.schema import RAW_NAMES
from trendlens.sources.posts import load_trends

# Made-up posts for the test, once in the analysis dialect (all text) and once as the
# collector writes them (epoch milliseconds, arrays, nested user object).
ANALYSIS = [
    {"Unnamed: 0": 0, "id": 1, "date": "2019-02-10 10:00:00+00:00", "hashtags": "['a', 'Go']",
     "content": "Vote  NOW ", "user": "11", "username": "ann", "likeCount": 1, "retweetCount": 4},
    {"Unnamed: 0": 1, "id": 2, "date": "2019-02-10 10:05:00", "hashtags": "['a']",
     "content": "vote now", "user": "12", "username": "bob", "likeCount": 5, "retweetCount": 2},
]
COLLECTOR = [
    {"id": 1, "date": 1549792800000, "hashtags": ["a", "Go"], "content": "Vote  NOW ",
     "user": "11", "username": "ann", "likeCount": 1, "retweetCount": 4},
    {"id": 2, "date": 1549793100000, "hashtags": ["a"], "content": "vote now",
     "user": "12", "username": "bob", "likeCount": 5, "retweetCount": 2},
]


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_empty_manifest_gives_typed_empty_table(spark):
    df = load_trends(spark, [])
    assert df.columns == RAW_NAMES and df.count() == 0


def test_csv_keeps_texts_whole(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    texts = ["a\r\nb\rc\nd", ' "quoted", \\', "nan", "null", "\ttab ", "\\", '"', "👍"]
    path = os.path.join(folder, "a.csv")
    with open(path, "w", newline="") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerow(["content", "", "id", "likeCount"])
        writer.writerows([text, i, i, "3.0"] for i, text in enumerate(texts))
        writer.writerow(["", "x", "99", ""])
    got = sorted(load_trends(spark, [(path, "007")], csv=True).select("id", "unnamed_0", "content", "likeCount", "sourcehashtag").collect())
    assert [tuple(r) for r in got] == [(i, i, text, 3, "007") for i, text in enumerate(texts)] + [(99, None, None, None, "007")]
