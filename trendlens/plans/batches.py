"""Jobs on the collector's batches: normalisation, current-posts upserts, incremental
ingest, freshness and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from trendlens.operators import batches as b
from trendlens.plans.common import work_dir
from trendlens.schema import COUNT_COLUMNS, RAW_SCHEMA
from trendlens.sources import tables
from trendlens.sources.keyed_store import KeyedStore, read_written
from trendlens.sources.sinks import write_results


def collector_batch_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector rows converted to the 30 raw archive columns."""
    return b.normalize_batches(tables.scrape_batches(spark, tables_dir), tables.trend_manifest(spark, tables_dir))


def engagement_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like and retweet growth between the first and last fetch of re-fetched posts."""
    return b.engagement_growth(tables.scrape_batches(spark, tables_dir))


def batch_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch file: rows, posts, and how late posts reached the collector."""
    return b.batch_freshness(tables.scrape_batches(spark, tables_dir))


def account_profile_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest profile per account id, with its posting span."""
    return b.account_profile_snapshot(tables.scrape_batches(spark, tables_dir))


def new_account_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, the share of posts by accounts younger than thirty days."""
    return b.new_account_share(tables.scrape_batches(spark, tables_dir))


# --- current-posts table: upsert by id, idempotent per batch file --------------------------

_LATEST = ["fetched_at", "likeCount", "retweetCount", "username"]


def current_posts_store(spark: SparkSession, table_path: str, parts: int = 32) -> KeyedStore:
    """Per post id, its latest fetch (ties: greatest likes, then retweets, NULL lowest) and how many were merged."""
    schema = "id long, latest struct<fetched_at:timestamp,likeCount:long,retweetCount:long,username:string>, fetch_count long"
    return KeyedStore(spark, table_path, schema, {"latest": F.max, "fetch_count": F.sum}, parts=parts)


def upsert_current_posts(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge batch rows into the current-posts table at `table_path` and return it.

    Only the parts of the table that hold a fetched id are written anew. The names of the merged batch files are
    kept with them, so merging a file again changes nothing, and a merge that was stopped leaves no trace.
    """
    store = current_posts_store(spark, table_path)
    fresh = batch.join(store.sources("batch_file string"), "batch_file", "left_anti")
    fetches = fresh.select("id", F.struct(*_LATEST).alias("latest"), F.lit(1).cast("long").alias("fetch_count"))
    store.merge(fetches, sources=fresh.select("batch_file").distinct())
    return store.read().select("id", "latest.*", "fetch_count")


def posts_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fetched batches merged into a fresh current-posts table keyed by id."""
    batches = tables.scrape_batches(spark, tables_dir)
    return upsert_current_posts(spark, work_dir(spark, "current_posts"), batches)


# --- incremental ingest of batch files into the raw posts table -----------------------------

_INTENT = "batch_file string, arrived_at timestamp, run int"


def _max_run(df: DataFrame) -> int:
    return int(df.agg(F.max("run")).first()[0] or 0)


def ingest_batch_files(
    spark: SparkSession,
    arrived: DataFrame,
    manifest: DataFrame,
    table_path: str,
    max_files: int | None = None,
) -> int:
    """One ingest run: append the rows of not-yet-applied batch files to the raw posts table.

    Files are taken in arrival order (their earliest fetch), at most `max_files` per run.
    A run first records its file list in `_intents`, then writes its rows to its own
    folder `posts/run=<n>` (overwriting), then records `<n>` in `_commits`. A run stopped
    before its commit is redone by the next call with the same file list, overwriting its
    folder, so every file is applied exactly once. Returns the number of files applied.
    """
    intents = read_written(spark, f"{table_path}/_intents", _INTENT)
    last_intent = _max_run(intents)
    last_commit = _max_run(read_written(spark, f"{table_path}/_commits", "run int"))
    if last_intent > last_commit:
        run = last_intent
    else:
        run = last_commit + 1
        pending = arrived.groupBy("batch_file").agg(F.min("fetched_at").alias("arrived_at"))
        pending = pending.join(intents.select("batch_file"), "batch_file", "left_anti")
        if max_files is not None:
            pending = pending.orderBy("arrived_at", "batch_file").limit(max_files)
        pending.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{table_path}/_intents")
    chosen = read_written(spark, f"{table_path}/_intents", _INTENT).where(F.col("run") == run).select("batch_file")
    files = arrived.join(chosen, "batch_file", "left_semi")
    count = chosen.count()
    if count:
        rows = b.normalize_batches(files, manifest, extra=["batch_file"])
        rows.write.mode("overwrite").parquet(f"{table_path}/posts/run={run}")
    spark.createDataFrame([(run,)], "run int").write.mode("append").parquet(f"{table_path}/_commits")
    return count


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw posts table written by `ingest_batch_files`: committed runs only, with the
    batch_file column."""
    schema = StructType(RAW_SCHEMA.fields + [StructField("batch_file", StringType()), StructField("run", IntegerType())])
    posts = read_written(spark, f"{table_path}/posts", schema)
    commits = read_written(spark, f"{table_path}/_commits", "run int")
    return posts.join(commits, "run", "left_semi").drop("run")


def restartable_batch_ingest(spark: SparkSession, tables_dir: str, files_per_run: int | None = None) -> DataFrame:
    """Ingest every batch file into a fresh raw posts table, all pending files in one run unless
    `files_per_run` is given; returns the rows ingested per file."""
    table = work_dir(spark, "raw_posts_ingest")
    arrived = tables.scrape_batches(spark, tables_dir)
    manifest = tables.trend_manifest(spark, tables_dir)
    while ingest_batch_files(spark, arrived, manifest, table, files_per_run) and files_per_run is not None:
        pass
    return read_ingested(spark, table).groupBy("batch_file").agg(F.count(F.lit(1)).alias("rows_ingested"))


def unified_post_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the dumps and the collector's batches into one stored post table, ready for cleaning;
    returns where each post was found and its highest counts."""
    merged = b.merge_archives(
        tables.post_dumps(spark, tables_dir), tables.scrape_batches(spark, tables_dir), tables.trend_manifest(spark, tables_dir))
    path = write_results({"posts": merged}, work_dir(spark, "unified_archive"))["posts"]
    return spark.read.parquet(path).select("sourcehashtag", "id", "dump_rows", "batch_rows", *COUNT_COLUMNS, "last_fetched_at")


ENGAGEMENT_GROWTH_SQL = """WITH f AS (
  SELECT id, fetched_at AS t, max(likeCount) AS l, max(retweetCount) AS r
  FROM scrape_batches GROUP BY id, fetched_at),
g AS (SELECT id, min(t) AS first_t, max(t) AS last_t FROM f GROUP BY id HAVING count(*) >= 2)
SELECT g.id, g.first_t AS first_fetched_at, g.last_t AS last_fetched_at,
  lf.l - ff.l AS like_growth, lf.r - ff.r AS retweet_growth
FROM g JOIN f ff ON ff.id = g.id AND ff.t = g.first_t
JOIN f lf ON lf.id = g.id AND lf.t = g.last_t"""

BATCH_FRESHNESS_SQL = """SELECT batch_file, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_posts,
  min(fetched_at) AS first_fetched_at, avg(lag) AS avg_lag_minutes, max(lag) AS max_lag_minutes,
  count(*) FILTER (WHERE lag > 360)::BIGINT AS late_rows
FROM (SELECT *, (epoch_us(fetched_at) / 1000.0 - date) / 60000.0 AS lag FROM scrape_batches)
GROUP BY batch_file"""

ACCOUNT_PROFILE_SNAPSHOT_SQL = """WITH u AS (SELECT * FROM scrape_batches WHERE "user" IS NOT NULL),
r AS (SELECT "user".id AS user_id, "user".username AS username, "user".displayname AS displayname,
        "user".created AS created, "user".followersCount AS followersCount,
        "user".friendsCount AS friendsCount, "user".verified AS verified,
        row_number() OVER (PARTITION BY "user".id
          ORDER BY fetched_at DESC, "user".followersCount DESC NULLS LAST) AS rn
      FROM u),
s AS (SELECT "user".id AS user_id, epoch_ms(min(date)) AS first_post, epoch_ms(max(date)) AS last_post,
        count(DISTINCT id)::BIGINT AS posts FROM u GROUP BY "user".id)
SELECT r.user_id, username, displayname, created, followersCount, friendsCount, verified,
  first_post, last_post, posts
FROM r JOIN s ON r.user_id IS NOT DISTINCT FROM s.user_id WHERE rn = 1"""

NEW_ACCOUNT_SHARE_SQL = """WITH u AS (
  SELECT split_part(batch_file, '/', 2) AS trend, id, fetched_at, date, "user".created AS created
  FROM scrape_batches WHERE "user" IS NOT NULL),
p AS (SELECT trend, id, arg_max(date - epoch_ms(created), fetched_at) AS age FROM u GROUP BY trend, id)
SELECT trend, count(*)::BIGINT AS posts,
  count(*) FILTER (WHERE age < 2592000000)::BIGINT AS new_account_posts,
  count(*) FILTER (WHERE age < 2592000000) * 100.0 / count(*) AS percentage
FROM p GROUP BY trend"""

POSTS_UPSERT_MERGE_SQL = """SELECT id, fetched_at, likeCount, retweetCount, username, fetch_count FROM (
  SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY fetched_at DESC, likeCount DESC NULLS LAST, retweetCount DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY id) AS fetch_count
  FROM scrape_batches)
WHERE rn = 1"""

RESTARTABLE_BATCH_INGEST_SQL = """SELECT batch_file, count(*)::BIGINT AS rows_ingested
FROM scrape_batches GROUP BY batch_file"""

UNIFIED_POST_ARCHIVE_SQL = """WITH r AS (
  SELECT sourcehashtag, id, likeCount, quoteCount, replyCount, retweetCount, NULL::TIMESTAMP AS fetched_at, 1 AS dumped FROM post_dumps
  UNION ALL
  SELECT m.label, id, likeCount, quoteCount, replyCount, retweetCount, fetched_at, 0
  FROM scrape_batches LEFT JOIN (SELECT lower(sourcehashtag) AS key, min(sourcehashtag) AS label FROM trend_manifest GROUP BY 1) m
    ON m.key = lower(string_split(batch_file, '/')[2]))
SELECT sourcehashtag, id, sum(dumped)::BIGINT AS dump_rows, sum(1 - dumped)::BIGINT AS batch_rows, max(likeCount) AS likeCount,
  max(quoteCount) AS quoteCount, max(replyCount) AS replyCount, max(retweetCount) AS retweetCount, max(fetched_at) AS last_fetched_at
FROM r WHERE id IS NOT NULL GROUP BY sourcehashtag, id"""
