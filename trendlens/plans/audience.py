"""Audience jobs over an archive folder: distinct accounts and overlap between trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import audience as a
from trendlens.operators import metrics as m
from trendlens.plans.common import clean, raw_posts
from trendlens.sources import tables


def distinct_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, the exact number of distinct usernames."""
    return a.distinct_usernames(raw_posts(spark, tables_dir))


def repeat_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed pair: shared usernames ÷ the two audience sizes added together."""
    return a.repeat_participation(raw_posts(spark, tables_dir), tables.trend_pairs(spark, tables_dir))


def audience_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed pair: shared usernames ÷ usernames in either trend."""
    return a.audience_jaccard(raw_posts(spark, tables_dir), tables.trend_pairs(spark, tables_dir))


def audience_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed pair: common usernames under both overlap formulas."""
    return a.overlap_report(raw_posts(spark, tables_dir), tables.trend_pairs(spark, tables_dir))


def all_pairs_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard audience overlap of every pair of trends."""
    return a.all_pairs_overlap(raw_posts(spark, tables_dir))


def trend_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed pair's metrics side by side, plus the pair's audience overlap.

    Metrics come from the whole metrics table (the posting gap is never recomputed on the
    two trends alone), which is worked out once and joined to both sides of the pairs.
    """
    posts = clean(spark, tables_dir)
    pairs = tables.trend_pairs(spark, tables_dir).select("trend_a", "trend_b").distinct()
    sides = pairs.select("trend_a", "trend_b", F.explode(F.array(
        F.struct(F.col("trend_a").alias("sourcehashtag"), F.lit("a").alias("side")),
        F.struct(F.col("trend_b").alias("sourcehashtag"), F.lit("b").alias("side")))).alias("s")).select("trend_a", "trend_b", "s.*")
    value = F.col("value").cast("double")
    rows = m.trend_metrics(posts).join(sides, "sourcehashtag").groupBy("trend_a", "trend_b", "metric").agg(
        F.max(F.when(F.col("side") == "a", value)).alias("value_a"), F.max(F.when(F.col("side") == "b", value)).alias("value_b"))
    overlap = a.overlap_report(posts, pairs).select(
        "trend_a", "trend_b", F.lit("common_users_percentage").alias("metric"),
        F.col("union_percentage").alias("value_a"), F.col("union_percentage").alias("value_b"))
    return rows.unionByName(overlap)


_SQL_AUDIENCE = """WITH m AS (SELECT DISTINCT sourcehashtag, username FROM post_dumps WHERE username IS NOT NULL),
p AS (SELECT DISTINCT trend_a, trend_b FROM trend_pairs),
o AS (
  SELECT p.trend_a, p.trend_b,
    (SELECT count(*) FROM m WHERE sourcehashtag = p.trend_a) AS size_a,
    (SELECT count(*) FROM m WHERE sourcehashtag = p.trend_b) AS size_b,
    (SELECT count(*) FROM m x JOIN m y ON x.username = y.username
      WHERE x.sourcehashtag = p.trend_a AND y.sourcehashtag = p.trend_b) AS common
  FROM p)"""

REPEAT_PARTICIPATION_SQL = f"""{_SQL_AUDIENCE}
SELECT trend_a, trend_b, common::BIGINT AS common_users, (size_a + size_b)::BIGINT AS users_sum,
  common * 100.0 / nullif(size_a + size_b, 0) AS percentage FROM o"""

AUDIENCE_JACCARD_SQL = f"""{_SQL_AUDIENCE}
SELECT trend_a, trend_b, common::BIGINT AS common_users, (size_a + size_b - common)::BIGINT AS users_union,
  common * 100.0 / nullif(size_a + size_b - common, 0) AS percentage FROM o"""

AUDIENCE_OVERLAP_REPORT_SQL = f"""{_SQL_AUDIENCE}
SELECT trend_a, trend_b, common::BIGINT AS common_users, (size_a + size_b)::BIGINT AS users_sum,
  common * 100.0 / nullif(size_a + size_b, 0) AS sum_percentage,
  (size_a + size_b - common)::BIGINT AS users_union,
  common * 100.0 / nullif(size_a + size_b - common, 0) AS union_percentage FROM o"""

DISTINCT_USERNAMES_SQL = """SELECT sourcehashtag, count(DISTINCT username)::BIGINT AS total_distinct_users
FROM post_dumps GROUP BY sourcehashtag"""

ALL_PAIRS_AUDIENCE_OVERLAP_SQL = """WITH m AS (SELECT DISTINCT sourcehashtag, username FROM post_dumps WHERE username IS NOT NULL),
t AS (SELECT sourcehashtag, count(DISTINCT username) AS n FROM post_dumps GROUP BY sourcehashtag),
c AS (SELECT x.sourcehashtag AS a, y.sourcehashtag AS b, count(*) AS common
      FROM m x JOIN m y ON x.username = y.username AND x.sourcehashtag < y.sourcehashtag GROUP BY 1, 2)
SELECT ta.sourcehashtag AS trend_a, tb.sourcehashtag AS trend_b,
  coalesce(c.common, 0)::BIGINT AS common_users,
  (ta.n + tb.n - coalesce(c.common, 0))::BIGINT AS users_union,
  coalesce(c.common, 0) * 100.0 / nullif(ta.n + tb.n - coalesce(c.common, 0), 0) AS jaccard_percentage
FROM t ta JOIN t tb ON ta.sourcehashtag < tb.sourcehashtag
LEFT JOIN c ON c.a = ta.sourcehashtag AND c.b = tb.sourcehashtag"""
