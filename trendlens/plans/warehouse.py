"""Jobs that keep lasting tables: a star of facts and lookups for a warehouse, and dated account profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions import client_name, parse_post_date
from trendlens.operators.activity import utc_day
from trendlens.plans.common import SQL_PARSE_DATE, raw_posts, work_dir
from trendlens.schema import COUNT_COLUMNS
from trendlens.sources import tables
from trendlens.sources.keyed_store import KeyedStore, read_written

TREND = "sourcehashtag"


def _lookup(spark: SparkSession, path: str, values: DataFrame) -> DataFrame:
    """The lookup table at `path` (key, value) with all of `values`, of which new ones get keys above all earlier ones."""
    schema = "key long, value string"
    known = read_written(spark, path, schema)
    last = known.agg(F.max("key")).first()[0]
    new = values.toDF("value").where(F.col("value").isNotNull()).distinct().join(known, "value", "left_anti")
    numbered = new.select((F.monotonically_increasing_id() + (0 if last is None else last + 1)).alias("key"), "value")
    numbered.write.mode("append").parquet(path)
    return read_written(spark, path, schema)


def load_star(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Overwrite the fact table `posts` under `root`, extend its lookup tables `accounts` and `clients`, and return the
    facts with the names looked up.

    There is one fact per trend and post: the highest counts, the UTC day, and the keys of its username and
    client app. Keys given in an earlier load stay.
    """
    posts = raw.where(F.col("id").isNotNull()).groupBy(TREND, "id").agg(
        F.min("username").alias("username"), F.min(client_name("source")).alias("client"), F.min(parse_post_date("date")).alias("date"),
        *(F.coalesce(F.max(c), F.lit(0).cast("long")).alias(c) for c in COUNT_COLUMNS))
    accounts = _lookup(spark, f"{root}/accounts", raw.select("username")).toDF("account_key", "username")
    clients = _lookup(spark, f"{root}/clients", raw.select(client_name("source"))).toDF("client_key", "client")
    facts = posts.join(accounts, "username", "left").join(clients, "client", "left")
    facts.select(TREND, "id", "account_key", "client_key", utc_day("date").alias("day"), *COUNT_COLUMNS).write.mode("overwrite").parquet(f"{root}/posts")
    stored = spark.read.parquet(f"{root}/posts")
    return stored.join(accounts, "account_key", "left").join(clients, "client_key", "left").select(TREND, "id", "username", "client", "day", *COUNT_COLUMNS)


def warehouse_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive as one fact table of posts with lookup tables of accounts and client apps."""
    return load_star(spark, raw_posts(spark, tables_dir), work_dir(spark, "warehouse"))


_PROFILE = ["username", "displayname", "verified", "followersCount"]


def profile_store(spark: SparkSession, path: str) -> KeyedStore:
    """Per account and fetch time, the profile seen; the smallest of several."""
    schema = "user_id long, fetched_at timestamp, profile struct<username:string,displayname:string,verified:boolean,followersCount:long>"
    return KeyedStore(spark, path, schema, {"profile": F.min})


def merge_profiles(store: KeyedStore, batches: DataFrame) -> DataFrame:
    """Merge batches, in any order and however often, and return the history of all profiles.

    Neighbouring fetches with the same profile form a period, which ends where the account's next one starts.
    """
    profile: list[Column] = [F.col(f"user.{name}").alias(name) for name in _PROFILE]
    store.merge(batches.where(F.col("user.id").isNotNull()).select(F.col("user.id").alias("user_id"), "fetched_at", F.struct(*profile).alias("profile")))
    by_time = Window.partitionBy("user_id").orderBy("fetched_at")
    changed = ~F.col("profile").eqNullSafe(F.lag("profile").over(by_time))
    periods = store.read().withColumn("changed", changed).where("changed")
    return periods.select("user_id", "profile.*", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"))


def account_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's handle, display name, verified mark and followers, with the time they were valid."""
    return merge_profiles(profile_store(spark, work_dir(spark, "account_profiles")), tables.scrape_batches(spark, tables_dir))


WAREHOUSE_STAR_LOAD_SQL = f"""SELECT sourcehashtag, id, min(username) AS username,
  min(CASE WHEN regexp_matches(source, '(?s)>.*?</a>') THEN regexp_extract(source, '(?s)>(.*?)</a>', 1) ELSE source END) AS client, min({SQL_PARSE_DATE})::DATE AS day,
  coalesce(max(likeCount), 0)::BIGINT AS likeCount, coalesce(max(quoteCount), 0)::BIGINT AS quoteCount,
  coalesce(max(replyCount), 0)::BIGINT AS replyCount, coalesce(max(retweetCount), 0)::BIGINT AS retweetCount
FROM post_dumps WHERE id IS NOT NULL GROUP BY sourcehashtag, id"""

ACCOUNT_PROFILE_HISTORY_SQL = """WITH u AS (
  SELECT "user".id AS user_id, fetched_at, "user".username AS username, "user".displayname AS displayname, "user".verified AS verified, "user".followersCount AS followersCount
  FROM scrape_batches WHERE "user".id IS NOT NULL),
o AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY user_id, fetched_at
  ORDER BY username NULLS FIRST, displayname NULLS FIRST, verified NULLS FIRST, followersCount NULLS FIRST) = 1),
c AS (SELECT *, row(username, displayname, verified, followersCount)::VARCHAR AS profile FROM o),
p AS (SELECT * FROM c QUALIFY lag(profile) OVER (PARTITION BY user_id ORDER BY fetched_at) IS DISTINCT FROM profile)
SELECT user_id, username, displayname, verified, followersCount, fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY user_id ORDER BY fetched_at) AS valid_to
FROM p"""
