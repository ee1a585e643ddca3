"""Networks, cascades and turning points against plain computations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from oracle import duck
from trendlens.operators import activity, graph
from trendlens.plans import warehouse as pw
from trendlens.plans.common import clean, raw_posts
from trendlens.sources import tables


def plain_cores(edges):
    partners = defaultdict(set)
    for a, b in edges:
        partners[a].add(b)
        partners[b].add(a)
    triangles = {n: sum(b in partners[a] for a, b in combinations(partners[n], 2)) for n in partners}
    left, core, k = {n: set(p) for n, p in partners.items()}, {}, 0
    while left:
        weakest = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[weakest]))
        core[weakest] = k
        for other in left.pop(weakest):
            left[other].discard(weakest)
    return {(n, len(partners[n]), triangles[n], core[n]) for n in partners}


def tail(least, expected):
    if least <= expected:
        return 1.0
    term = math.exp(least * math.log(expected) - expected - math.lgamma(least + 1))
    total, i = 0.0, least
    while term > total * 1e-17:
        total, i = total + term, i + 1
        term *= expected / i
    return total


def plain_turns(counts):
    """Runs of one trend's hourly counts, by the definition."""
    hours, found = range(min(counts), max(counts) + 1), []
    for direction, sign in (("up", 1), ("down", -1)):
        value, start, peak = 0.0, None, 0.0
        for h in [*hours[24:], None]:
            if h is not None:
                step = math.sqrt(2 * counts.get(h, 0)) - math.sqrt(2 * counts.get(h - 24, 0))
                value = max(0.0, value + sign * step - 0.5)
            if h is None or value < 1e-6:
                if start is not None and peak >= 10:
                    found.append((start, direction, round(peak, 6)))
                value, start, peak = 0.0, None, 0.0
            else:
                start, peak = h if start is None else start, max(peak, value)
    return found


def test_turning_points_of_a_planted_change(spark):
    # made up: a daily rhythm for six days; in one trend the volume doubles from the fourth day at noon
    start = datetime(2020, 1, 1)
    posts = []
    for trend in ("steady", "pushed"):
        for h in range(144):
            n = 30 + 20 * (h % 24 > 12)
            posts += [(trend, start + timedelta(hours=h, seconds=i))for i in range(n * (1 + (trend == "pushed" and h >= 84)))]
    found = activity.turning_points(spark.createDataFrame(posts, "sourcehashtag string, date timestamp")).collect()
    assert {r.sourcehashtag for r in found} == {"pushed"}
    first = min(found, key=lambda r: r.hour)
    assert first.direction == "up" and abs(first.hour - (start + timedelta(hours=84))) <= timedelta(hours=1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_turning_points_match_the_definition(spark, folder):
    posts = clean(spark, sf_dir(folder)).where("date IS NOT NULL")
    counts = defaultdict(Counter)
    for trend, hour, n in posts.groupBy("sourcehashtag", F.floor(F.unix_seconds("date") / 3600)).count().collect():
        counts[trend][hour] = n
    want = {(trend, *turn) for trend, hours in counts.items() for turn in plain_turns(hours)}
    found = activity.turning_points(posts).select("sourcehashtag", F.unix_seconds("hour") / 3600, "direction", "strength").collect()
    assert {(r[0], int(r[1]), r[2], round(r[3], 6)) for r in found} == want


def test_cascade_of_made_up_posts(spark):
    # made up: 1 is answered by 2 and quoted by 3, 4 answers 3; 5 and 6 answer each other; 8 answers an unknown post
    rows = [(1, None, None, "a", "00"), (2, "1", None, "b", "01"), (3, None, "https://x.example/u/status/1", "b", "04"), (4, "3", "https://x.example/u/status/2", "c", None),
            (5, "6", None, "d", "00"), (6, "5", None, "d", "00"), (8, "7", None, None, "00"), (2, "1", None, "B", "09")]
    raw = spark.createDataFrame(rows, "id long, inReplyToTweetId string, quotedTweet string, username string, m string").withColumn(
        "date", F.concat(F.lit("2020-01-01 10:"), "m", F.lit(":00")))
    found = {tuple(r) for r in graph.post_cascades(raw).collect()}
    assert found == {(1, True, 2, 1, 2, 2, 3, 1.0), (7, False, 1, 0, 1, 1, 0, None)}


def test_star_keys_stay_across_loads(spark, tmp_path):
    raw = raw_posts(spark, sf_dir("sf0.001"))
    first = pw.load_star(spark, raw.where("hash(id) % 2 = 0"), str(tmp_path)).count()
    before = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/accounts").collect()}
    assert pw.load_star(spark, raw, str(tmp_path)).count() > first > 0
    after = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/accounts").collect()]
    assert before < set(after) and len({k for k, _ in after}) == len({v for _, v in after}) == len(after)


def test_profile_history_does_not_depend_on_the_order_of_batches(spark, tmp_path):
    batches = tables.scrape_batches(spark, sf_dir("sf0.001"))
    want = {tuple(r) for r in pw.merge_profiles(pw.profile_store(spark, f"{tmp_path}/once"), batches).collect()}
    store = pw.profile_store(spark, f"{tmp_path}/parts")
    for part in (2, 0, 1, 0):
        found = pw.merge_profiles(store, batches.where(F.abs(F.xxhash64("batch_file")) % 3 == part))
    assert {tuple(r) for r in found.collect()} == want
