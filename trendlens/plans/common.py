"""Helpers shared by the table-level jobs: loading clean posts and choosing work folders.

Each job function takes `(spark, tables_dir)`, reads the archive tables it needs from that
folder and returns a lazy DataFrame. Jobs that must persist output write it under a fresh
folder inside the session's checkpoint directory (`spark.checkpoint.dir`), which on a
cluster is shared storage; the warehouse directory is the fallback when it is unset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators.clean import clean_posts
from trendlens.session import ensure_checkpoint_dir, work_dir, work_root
from trendlens.sources import tables

__all__ = ["clean", "ensure_checkpoint_dir", "raw_posts", "work_dir", "work_root"]


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.post_dumps(spark, tables_dir)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean posts of the archive in `tables_dir`."""
    return clean_posts(tables.post_dumps(spark, tables_dir))


# DuckDB expressions and common table expressions for the SQL statements that restate the jobs.
# They state the cleaning rules in plain SQL over the `post_dumps` table.
SQL_PARSE_DATE = r"""CASE
    WHEN regexp_matches(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)')
      AND TRY_CAST(regexp_extract(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)', 4) AS BIGINT) < 24
      AND TRY_CAST(regexp_extract(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)', 5) AS BIGINT) < 60
      AND TRY_CAST(regexp_extract(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)', 6) AS BIGINT) < 60
      THEN try(make_timestamp(
      TRY_CAST(regexp_extract(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)', 1) AS BIGINT),
      TRY_CAST(regexp_extract(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)', 2) AS BIGINT),
      TRY_CAST(regexp_extract(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)', 3) AS BIGINT),
      TRY_CAST(regexp_extract(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)', 4) AS BIGINT),
      TRY_CAST(regexp_extract(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)', 5) AS BIGINT),
      TRY_CAST(regexp_extract(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)', 6) AS BIGINT)))
    WHEN regexp_matches(date, '^(\d+)-(\d+)-(\d+) (\d+):(\d+):(\d+)') THEN NULL
    WHEN regexp_matches(date, '^\d+$') THEN try(epoch_ms(TRY_CAST(date AS BIGINT)))
  END"""

SQL_NORMALIZE_CONTENT = r"trim(regexp_replace(lower(nullif(content, '')), ' +', ' ', 'g'), ' ')"

SQL_CLEAN_POSTS_CTE = f"""clean AS (
  SELECT
    {SQL_NORMALIZE_CONTENT} AS content,
    conversationId,
    {SQL_PARSE_DATE} AS date,
    hashtags, id, lang,
    coalesce(likeCount, 0) AS likeCount,
    coalesce(quoteCount, 0) AS quoteCount,
    coalesce(replyCount, 0) AS replyCount,
    coalesce(retweetCount, 0) AS retweetCount,
    "user", username, sourcehashtag
  FROM post_dumps
)"""

SQL_HASHTAG_LIST = r"""string_split_regex(regexp_replace(hashtags, '[\[\]''"]', '', 'g'), ',\s*')"""
