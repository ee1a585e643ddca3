"""Operators on the collector's batches: one row per post per fetch.

A post is fetched again hours later with higher counts, so most questions here pick, per
post, the row of one fetch. Picking is done with `max`/`min` over a struct whose first field
is the fetch time and whose next fields break ties, a single aggregation with map-side
combining instead of a window over each post's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions import list_text, millis_to_text, millis_to_timestamp
from trendlens.schema import COUNT_COLUMNS, RAW_NAMES

_LONG_MAX = 9223372036854775807


def batch_trend(c: str | Column = "batch_file") -> Column:
    """The trend of a batch: second segment of `batches/<trend>/<time>Z-<collector>.json`."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, "/").getItem(1)


def _digits(c: str) -> Column:
    return F.col(c).cast("string")


def normalize_batches(batches: DataFrame, manifest: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Convert collector rows to the 30 raw archive columns, so both dialects clean alike.

    The trend label is the manifest label equal, ignoring case, to the batch's trend
    segment (NULL if none). Dates become UTC wall-clock text, hashtag arrays list text,
    ids decimal text; nested values are kept as JSON text. Columns named in `extra` are kept
    at the end.
    """
    labels = manifest.groupBy(F.lower("sourcehashtag").alias("_key")).agg(
        F.min("sourcehashtag").alias("_label"))
    rows = batches.withColumn("_key", F.lower(batch_trend()))
    joined = rows.join(labels, "_key", "left")
    exprs = {
        "unnamed_0": F.lit(None).cast("bigint"),
        "cashtags": F.to_json("cashtags"),
        "coordinates": F.to_json("coordinates"),
        "date": millis_to_text("date"),
        "hashtags": list_text("hashtags"),
        "inReplyToTweetId": _digits("inReplyToTweetId"),
        "links": F.to_json("links"),
        "mentionedUsers": F.to_json("mentionedUsers"),
        "place": F.to_json("place"),
        "quotedTweet": _digits("quotedTweet"),
        "retweetedTweet": _digits("retweetedTweet"),
        "user": F.col("user.id").cast("string"),
        "viewCount": _digits("viewCount"),
        "sourcehashtag": F.col("_label"),
    }
    return joined.select(*[exprs.get(n, F.col(n)).alias(n) for n in RAW_NAMES], *extra)


def engagement_growth(batches: DataFrame) -> DataFrame:
    """Posts fetched at two or more distinct times: like and retweet growth from the first
    fetch to the last (largest value among rows sharing a fetch time; NULL gives NULL)."""

    def at_first(c: str) -> Column:
        # Smallest fetch time first, then the largest value, NULL only when all are NULL.
        key = F.when(F.col(c).isNull(), F.lit(_LONG_MAX)).otherwise(-F.col(c))
        return F.min(F.struct(F.col("fetched_at"), key.alias("k")))

    def first_value(c: str) -> Column:
        k = F.col(f"f_{c}.k")
        return F.when(k == F.lit(_LONG_MAX), F.lit(None)).otherwise(-k)

    agg = batches.groupBy("id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("fetched_at").alias("fetches"),
        F.max(F.struct("fetched_at", "likeCount")).alias("l_like"),
        F.max(F.struct("fetched_at", "retweetCount")).alias("l_rt"),
        at_first("likeCount").alias("f_likeCount"),
        at_first("retweetCount").alias("f_retweetCount"),
    ).where(F.col("fetches") >= 2)
    return agg.select(
        "id", "first_fetched_at", "last_fetched_at",
        (F.col("l_like.likeCount") - first_value("likeCount")).alias("like_growth"),
        (F.col("l_rt.retweetCount") - first_value("retweetCount")).alias("retweet_growth"),
    )


def batch_freshness(batches: DataFrame, late_minutes: float = 360.0) -> DataFrame:
    """Per batch file: rows, distinct posts, first fetch, and lag from creation to fetch."""
    lag = (F.unix_micros("fetched_at") / 1000.0 - F.col("date")) / 60000.0
    return batches.withColumn("lag", lag).groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_posts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.avg("lag").alias("avg_lag_minutes"),
        F.max("lag").alias("max_lag_minutes"),
        F.count_if(F.col("lag") > late_minutes).alias("late_rows"),
    )


def account_profile_snapshot(batches: DataFrame) -> DataFrame:
    """Latest profile per account id (ties: greatest followers) with its posting span."""
    users = batches.where(F.col("user").isNotNull())
    latest = F.max(F.struct(
        F.col("fetched_at"), F.col("user.followersCount").alias("followersCount"),
        F.col("user.username").alias("username"), F.col("user.displayname").alias("displayname"),
        F.col("user.created").alias("created"), F.col("user.friendsCount").alias("friendsCount"),
        F.col("user.verified").alias("verified"),
    ))
    return users.groupBy(F.col("user.id").alias("user_id")).agg(
        latest.alias("p"),
        F.min("date").alias("first_ms"),
        F.max("date").alias("last_ms"),
        F.count_distinct("id").alias("posts"),
    ).select(
        "user_id", "p.username", "p.displayname", "p.created", "p.followersCount", "p.friendsCount",
        "p.verified", millis_to_timestamp("first_ms").alias("first_post"),
        millis_to_timestamp("last_ms").alias("last_post"), "posts",
    )


def new_account_share(batches: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Per trend: posts (each id once, from its latest fetch) written by accounts created
    less than `max_age_days` before the post."""
    users = batches.where(F.col("user").isNotNull())
    per_post = users.groupBy(batch_trend().alias("trend"), "id").agg(
        F.max(F.struct("fetched_at", "date", F.col("user.created").alias("created"))).alias("p"))
    age_ms = F.col("p.date") - F.unix_millis("p.created")
    flagged = per_post.select("trend", (age_ms < F.lit(max_age_days * 86400 * 1000)).alias("new"))
    out = flagged.groupBy("trend").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("new").alias("new_account_posts"))
    return out.withColumn("percentage", F.col("new_account_posts") * 100.0 / F.col("posts"))


def merge_archives(raw: DataFrame, batches: DataFrame, manifest: DataFrame) -> DataFrame:
    """Dumped and collected posts in one table, one row per trend and post id.

    The 30 raw columns come from a dumped row where there is one, else from the latest fetch; the
    engagement counts are the highest seen. dump_rows, batch_rows and last_fetched_at tell where a post
    was found. Posts without an id are left out.
    """
    dumped = raw.select(*RAW_NAMES, F.lit(None).cast("timestamp").alias("fetched_at"))
    collected = normalize_batches(batches, manifest, extra=("fetched_at",))
    rows = dumped.withColumn("dumped", F.lit(True)).union(collected.withColumn("dumped", F.lit(False))).where(F.col("id").isNotNull())
    others = [n for n in RAW_NAMES if n not in ("sourcehashtag", "id", *COUNT_COLUMNS)]
    merged = rows.groupBy("sourcehashtag", "id").agg(
        F.max_by(F.struct(*others), F.struct("dumped", "fetched_at", F.xxhash64(*others))).alias("post"),
        *[F.max(c).alias(c) for c in COUNT_COLUMNS],
        F.count_if("dumped").alias("dump_rows"),
        F.count_if(~F.col("dumped")).alias("batch_rows"),
        F.max("fetched_at").alias("last_fetched_at"))
    return merged.select("*", "post.*").select(*RAW_NAMES, "dump_rows", "batch_rows", "last_fetched_at")
