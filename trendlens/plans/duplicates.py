"""Copy-paste jobs over an archive folder: shared texts and the accounts behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions import normalize_text
from trendlens.operators import duplicates as d
from trendlens.plans.common import SQL_CLEAN_POSTS_CTE, SQL_NORMALIZE_CONTENT, clean, raw_posts, work_dir
from trendlens.sources.sinks import write_results


def duplicate_texts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts posted by two or more usernames within one trend, written and read back."""
    out = work_dir(spark, "duplicate_texts")
    posts = clean(spark, tables_dir)
    paths = write_results({"duplicate_texts": d.duplicate_texts(posts).orderBy(F.desc("count"))}, out)
    return spark.read.parquet(paths["duplicate_texts"])


def duplicate_posters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (username, trend), posts carrying a shared text, written and read back."""
    out = work_dir(spark, "duplicate_posters")
    paths = write_results({"duplicate_posters": d.duplicate_posters(clean(spark, tables_dir))}, out)
    return spark.read.parquet(paths["duplicate_posters"])


def top_duplicate_posters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, the twenty accounts posting the most copy-pasted texts."""
    return d.top_duplicate_posters(d.duplicate_posters(clean(spark, tables_dir)), k=20)


def text_variant_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised texts reached from several raw spellings within a trend."""
    raw = raw_posts(spark, tables_dir).select(
        "sourcehashtag", "content", "username", normalize_text("content").alias("norm"))
    return d.text_variant_families(raw)


def coordinated_account_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts that posted three or more of the same texts within a trend."""
    return d.coordinated_pairs(clean(spark, tables_dir), min_shared=3)


def copy_text_starters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, the accounts that first posted the texts others then copied."""
    return d.copy_text_starters(clean(spark, tables_dir))


_SQL_SHARED = f"""WITH {SQL_CLEAN_POSTS_CTE},
shared AS (
  SELECT sourcehashtag, content, count(DISTINCT username)::BIGINT AS count
  FROM clean GROUP BY sourcehashtag, content HAVING count(DISTINCT username) >= 2)"""

DUPLICATE_TEXTS_REPORT_SQL = f"""{_SQL_SHARED}
SELECT sourcehashtag, content, count FROM shared"""

DUPLICATE_POSTERS_REPORT_SQL = f"""{_SQL_SHARED}
SELECT c.username, c.sourcehashtag, count(*)::BIGINT AS count
FROM clean c JOIN shared s ON c.content = s.content AND c.sourcehashtag = s.sourcehashtag
GROUP BY c.username, c.sourcehashtag"""

TOP_DUPLICATE_POSTERS_SQL = f"""SELECT sourcehashtag, rank::INTEGER AS rank, username, count FROM (
  SELECT *, row_number() OVER (PARTITION BY sourcehashtag ORDER BY count DESC, username ASC NULLS LAST) AS rank
  FROM ({DUPLICATE_POSTERS_REPORT_SQL}))
WHERE rank <= 20"""

TEXT_VARIANT_FAMILIES_SQL = f"""SELECT sourcehashtag, norm AS content,
  count(DISTINCT content)::BIGINT AS variants, count(*)::BIGINT AS posts,
  count(DISTINCT username)::BIGINT AS accounts
FROM (SELECT sourcehashtag, content, username, {SQL_NORMALIZE_CONTENT} AS norm FROM post_dumps)
WHERE norm IS NOT NULL
GROUP BY sourcehashtag, norm HAVING count(DISTINCT content) >= 2"""

COORDINATED_ACCOUNT_PAIRS_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE},
m AS (SELECT DISTINCT sourcehashtag, content, username FROM clean
      WHERE content IS NOT NULL AND username IS NOT NULL)
SELECT a.sourcehashtag, a.username AS u1, b.username AS u2, count(*)::BIGINT AS shared_texts
FROM m a JOIN m b ON a.sourcehashtag = b.sourcehashtag AND a.content = b.content AND a.username < b.username
GROUP BY a.sourcehashtag, a.username, b.username HAVING count(*) >= 3"""

COPY_TEXT_STARTERS_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE},
a AS (SELECT sourcehashtag, content, username, min(date) AS first FROM clean
      WHERE content IS NOT NULL AND username IS NOT NULL GROUP BY ALL),
r AS (SELECT *, count(*) OVER (PARTITION BY sourcehashtag, content) AS n,
        row_number() OVER (PARTITION BY sourcehashtag, content ORDER BY first NULLS LAST, username) AS place FROM a)
SELECT sourcehashtag, username, count(*)::BIGINT AS texts_started, sum(n - 1)::BIGINT AS copiers
FROM r WHERE place = 1 AND n >= 2 AND first IS NOT NULL GROUP BY sourcehashtag, username"""
