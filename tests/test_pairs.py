"""Pair jobs form few candidates and lose no pair. All posts here are made up for the tests."""

from fractions import Fraction

import pytest
from trendlens.operators.duplicates import coordinated_pairs

T = Fraction(4, 5)


def similar(a, b):
    a, b = set(a.split()), set(b.split())
    return len(a & b) * 5 >= 4 * len(a | b)


@pytest.fixture(scope="module")
def posts(spark):
    """Texts that share a word or two, and variants of one of them."""
    base = [f"w{i}" for i in range(20)]
    texts = [" ".join(["common", "shared", *(f"t{n}x{i}" for i in range(8))]) for n in range(60)]
    texts += [" ".join(base[:n] + base[n + 1:] + extra) for n in range(6) for extra in ([], ["new"])] + [" \t ", "one"]
    return texts, spark.createDataFrame([("A", t) for t in texts], "sourcehashtag string, content string")


@pytest.fixture(scope="module")
def members(spark):
    rows = [(i, f"a{w:02}") for i in range(12) for w in range(40) if w % (i + 1) < 3]
    return rows, spark.createDataFrame(rows, "item int, who string")


def shuffles_pairs(frame):
    """Whether a shuffle stands above the step that forms pairs."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return "holders_b" not in plan or "Exchange" in plan[:plan.index("Generate explode(holders_b")]


def test_pairs_of_accounts_are_never_shuffled(spark):
    posts = spark.createDataFrame([("A", f"text {t}", f"u{u}") for t in range(4) for u in range(5)], "sourcehashtag string, content string, username string")
    assert not shuffles_pairs(coordinated_pairs(posts))
