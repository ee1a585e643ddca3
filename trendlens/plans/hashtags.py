"""Hashtag jobs over an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import hashtags as h
from trendlens.plans.common import SQL_HASHTAG_LIST, raw_posts


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag occurrence of every raw post."""
    return h.explode_hashtags(raw_posts(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each hashtag within each trend (case-sensitive)."""
    return h.hashtag_counts(raw_posts(spark, tables_dir))


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, the ten most frequent hashtags as one ranked list."""
    return h.top_hashtags(h.hashtag_counts(raw_posts(spark, tables_dir)), k=10)


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per pair of (lower-cased) hashtags used together within a trend."""
    return h.hashtag_cooccurrence(raw_posts(spark, tables_dir))


EXPLODE_HASHTAGS_SQL = f"""SELECT sourcehashtag, id, unnest({SQL_HASHTAG_LIST}) AS hashtag
FROM post_dumps WHERE hashtags IS NOT NULL"""

HASHTAG_COUNTS_SQL = f"""SELECT sourcehashtag, hashtag, count(*)::BIGINT AS count
FROM ({EXPLODE_HASHTAGS_SQL}) GROUP BY sourcehashtag, hashtag"""

TOP_HASHTAGS_SQL = f"""SELECT sourcehashtag,
  list(struct_pack(hashtag := hashtag, count := count) ORDER BY count DESC, hashtag) AS top_hashtags
FROM (
  SELECT *, row_number() OVER (PARTITION BY sourcehashtag ORDER BY count DESC, hashtag) AS rk
  FROM ({HASHTAG_COUNTS_SQL}))
WHERE rk <= 10 GROUP BY sourcehashtag"""

HASHTAG_COOCCURRENCE_SQL = f"""WITH t AS (
  SELECT row_number() OVER () AS rid, sourcehashtag,
    list_distinct(list_filter(list_transform({SQL_HASHTAG_LIST}, lambda x: lower(x)), lambda x: x <> '')) AS tags
  FROM post_dumps WHERE hashtags IS NOT NULL),
e AS (SELECT rid, sourcehashtag, unnest(tags) AS tag FROM t)
SELECT a.sourcehashtag, a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS posts
FROM e a JOIN e b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY a.sourcehashtag, a.tag, b.tag"""
