"""Sliced computations agree with their plain definitions on rows built to cross slice
boundaries (invented accounts and texts, made up for the test)."""

import datetime as dt
import random

from trendlens.operators import duplicates

BASE = dt.datetime(2020, 1, 1, 0, 58, 0)


def _posts(spark, rows):
    return spark.createDataFrame(
        rows, "sourcehashtag string, user string, username string, id long, date timestamp, content string")


def _rows():
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        acct = rnd.choice(["hot", "hot", "hot", "b", "c", None])
        second = rnd.choice([0, 1, 59, 60, 61, 119, 120, 3599, 3600, 3601, 7200]) + rnd.randint(0, 400)
        rows.append((rnd.choice(["t1", "t2"]), acct, acct, rnd.choice([None, i, i % 7]),
                     BASE + dt.timedelta(seconds=second, microseconds=rnd.choice([0, 500000])),
                     rnd.choice(["copy", "copy", "other", None])))
    rows.append(("t1", "hot", "hot", None, None, "copy"))
    return rows


def test_synchronized_copies_match_brute_force(spark):
    rows = _rows()
    posts = _posts(spark, rows)
    got = {(r[0], r[1]): (r[2], r[4]) for r in duplicates.synchronized_copies(posts, min_accounts=1).collect()}
    groups = {}
    for trend, _, user, _, date, content in rows:
        if content is not None and user is not None and date is not None:
            groups.setdefault((trend, content), []).append((date, user))
    want = {}
    for key, posts_ in groups.items():
        best = 0
        for start, _ in posts_:
            end = start + dt.timedelta(seconds=60)
            best = max(best, len({u for d, u in posts_ if start <= d <= end}))
        want[key] = (best, len({u for _, u in posts_}))
    assert got == want
