"""Account activity, timelines and engagement mixes per trend.

Time buckets are computed from epoch seconds, so an hour or a day is a UTC hour or day
whatever the session time zone. Shares are computed on the aggregated table (one row per
group), never by a second pass over the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import client_name, link_domains, mentioned_handles, normalize_text, tokenize

TREND = "sourcehashtag"


def utc_floor(c: str | Column, seconds: int) -> Column:
    """A timestamp truncated to a whole multiple of `seconds` since the epoch (UTC)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / seconds) * seconds)


def utc_day(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def with_share(counts: DataFrame, count_col: str = "posts", by: str = TREND) -> DataFrame:
    """Add `share` = 100 × count ÷ the group's total, over the aggregated rows."""
    total = F.sum(count_col).over(Window.partitionBy(by))
    return counts.withColumn("share", F.col(count_col) * 100.0 / total)


def mix(raw: DataFrame, key: Column, name: str, accounts: bool = False) -> DataFrame:
    """Posts (and optionally distinct usernames) per (trend, key), with each key's share."""
    aggs = [F.count(F.lit(1)).alias("posts")]
    if accounts:
        aggs.append(F.count_distinct("username").alias("accounts"))
    return with_share(raw.groupBy(TREND, key.alias(name)).agg(*aggs))


def client_source_mix(raw: DataFrame) -> DataFrame:
    return mix(raw, client_name("source"), "client")


def language_mix(raw: DataFrame) -> DataFrame:
    return mix(raw, F.col("lang"), "lang", accounts=True).select(TREND, "lang", "posts", "accounts", "share")


def retweet_like_balance(posts: DataFrame) -> DataFrame:
    """Posts per trend by whether retweets exceed, equal or trail likes ('none': both 0)."""
    likes, rts = F.col("likeCount"), F.col("retweetCount")
    bucket = (
        F.when((likes == 0) & (rts == 0), F.lit("none"))
        .when(rts > likes, F.lit("more_retweets"))
        .when(rts == likes, F.lit("equal"))
        .otherwise(F.lit("more_likes"))
    )
    return mix(posts, bucket, "bucket")


def reply_quote_share(raw: DataFrame) -> DataFrame:
    out = raw.groupBy(TREND).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("inReplyToTweetId").alias("replies"),
        F.count("quotedTweet").alias("quotes"),
    )
    return out.select(
        TREND, "posts", "replies", "quotes",
        (F.col("replies") * 100.0 / F.col("posts")).alias("reply_percentage"),
        (F.col("quotes") * 100.0 / F.col("posts")).alias("quote_percentage"),
    )


def timeline(posts: DataFrame, bucket: Column, name: str) -> DataFrame:
    dated = posts.where(F.col("date").isNotNull())
    return dated.groupBy(TREND, bucket.alias(name)).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("username").alias("accounts"),
        F.sum("likeCount").alias("likes"),
        F.sum("retweetCount").alias("retweets"),
    )


def hourly_trend_volume(posts: DataFrame) -> DataFrame:
    return timeline(posts, utc_floor("date", 3600), "hour")


def daily_trend_activity(posts: DataFrame) -> DataFrame:
    dated = posts.where(F.col("date").isNotNull())
    return dated.groupBy(TREND, utc_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("username").alias("usernames"),
        F.count_distinct("user").alias("user_ids"),
        F.sum("likeCount").alias("likes"),
        F.sum("retweetCount").alias("retweets"),
        F.count_if(F.col("likeCount") < F.col("retweetCount")).alias("retweet_heavy_posts"),
    )


def posting_burst_minutes(posts: DataFrame, factor: float = 10.0, min_posts: int = 20) -> DataFrame:
    """Minutes whose post count is at least `factor` × the trend's median minute count and
    at least `min_posts`. The median is over minutes with at least one post."""
    per_minute = timeline(posts, utc_floor("date", 60), "minute").select(TREND, "minute", "posts", "accounts")
    medians = per_minute.groupBy(TREND).agg(F.percentile("posts", 0.5).alias("median_posts"))
    return (
        per_minute.join(medians, TREND)
        .where((F.col("posts") >= F.col("median_posts") * factor) & (F.col("posts") >= min_posts))
        .select(TREND, "minute", "posts", "median_posts", "accounts")
    )


def nearest_rank_percentiles(posts: DataFrame, col: str, percents: list[int]) -> DataFrame:
    """Per trend, the smallest value v with at least p% of rows <= v, for each p.

    Works on the (trend, value) frequency table, so memory grows with distinct values,
    not rows; the comparison is in integers, free of rounding.
    """
    freq = posts.groupBy(TREND, F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(TREND).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.select(
        TREND, "v",
        F.sum("n").over(w).alias("cum"),
        F.sum("n").over(Window.partitionBy(TREND)).alias("total"),
    )
    return cum.groupBy(TREND).agg(*[
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * p, F.col("v"))).alias(f"p{p}")
        for p in percents
    ], F.max("v").alias("max"))


def engagement_percentiles(posts: DataFrame) -> DataFrame:
    likes = nearest_rank_percentiles(posts, "likeCount", [50, 90])
    rts = nearest_rank_percentiles(posts, "retweetCount", [50, 90])
    return likes.join(rts, TREND).select(
        TREND,
        likes["p50"].alias("likes_p50"), likes["p90"].alias("likes_p90"),
        rts["p50"].alias("retweets_p50"), rts["p90"].alias("retweets_p90"),
        likes["max"].alias("likes_max"),
    )


def top_k(df: DataFrame, order: list[Column], k: int, by: str = TREND) -> DataFrame:
    """Rows ranked 1..k per group; planned as a per-partition group limit before the shuffle."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(
        F.col("rank") <= k)


def most_quoted_posts(raw: DataFrame, k: int = 10) -> DataFrame:
    target = F.regexp_extract("quotedTweet", r"/status/(\d+)\z", 1)
    quoted = raw.where(F.col("quotedTweet").rlike(r"/status/\d+\z")).select(
        TREND, "username", target.try_cast("bigint").alias("target"))
    per = quoted.groupBy(TREND, "target").agg(
        F.count(F.lit(1)).alias("quotes"), F.count_distinct("username").alias("quoting_accounts"))
    return top_k(per, [F.desc("quotes"), F.asc("target")], k).select(
        TREND, "rank", "target", "quotes", "quoting_accounts")


def first_movers(posts: DataFrame, k: int = 10) -> DataFrame:
    firsts = (
        posts.where(F.col("username").isNotNull() & F.col("date").isNotNull())
        .groupBy(TREND, "username").agg(F.min("date").alias("first_post"))
    )
    return top_k(firsts, [F.asc("first_post"), F.asc("username")], k).select(
        TREND, "rank", "username", "first_post")


def mention_counts(raw: DataFrame) -> DataFrame:
    m = raw.select(TREND, "username", F.explode(mentioned_handles("content")).alias("handle"))
    return m.groupBy(TREND, "handle").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("username").alias("accounts"))


def link_domain_counts(raw: DataFrame) -> DataFrame:
    """Links, posts and accounts per linked domain. A post counts once per distinct domain;
    its links to that domain are counted from its own list, so no row id is needed."""
    per_row = raw.select(TREND, "username", link_domains("content").alias("domains"))
    exploded = per_row.select(
        TREND, "username", "domains", F.explode(F.array_distinct("domains")).alias("domain"))
    counted = exploded.select(
        TREND, "username", "domain",
        F.size(F.filter("domains", lambda d: d == F.col("domain"))).alias("n"))
    return counted.groupBy(TREND, "domain").agg(
        F.sum("n").cast("bigint").alias("links"),
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("username").alias("accounts"),
    )


def cross_trend_accounts(raw: DataFrame, min_trends: int = 3) -> DataFrame:
    """Usernames found under at least `min_trends` trends; the trend list per username is
    bounded by the number of trends."""
    per = raw.where(F.col("username").isNotNull()).groupBy("username").agg(
        F.sort_array(F.collect_set(TREND)).alias("trends"),
        F.count(F.lit(1)).alias("posts"),
    )
    return per.select(
        "username", F.size("trends").alias("n_trends"), "trends", "posts"
    ).where(F.col("n_trends") >= min_trends)


def account_activity_profile(posts: DataFrame, posters: DataFrame) -> DataFrame:
    """One row of coordination signals per username across all trends.

    `posters` is the duplicate-posters table (username, sourcehashtag, count).
    """
    named = posts.where(F.col("username").isNotNull())
    per = named.groupBy("username").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct(TREND).alias("trends"),
        F.count_if(F.col("likeCount") < F.col("retweetCount")).alias("retweet_heavy_posts"),
        F.min("date").alias("first_post"),
        F.max("date").alias("last_post"),
        F.sum("likeCount").alias("likes"),
        F.sum("retweetCount").alias("retweets"),
    )
    shared = posters.where(F.col("username").isNotNull()).groupBy("username").agg(
        F.sum("count").alias("shared_text_posts"))
    return per.join(shared, "username", "left").select(
        "username", "posts", "trends",
        F.coalesce("shared_text_posts", F.lit(0)).cast("bigint").alias("shared_text_posts"),
        "retweet_heavy_posts", "first_post", "last_post", "likes", "retweets",
    )


def distinctive_words(raw: DataFrame, k: int = 20) -> DataFrame:
    """Per trend, the words whose share of posts exceeds that in all other trends the most.

    A word counts once per post; tags, mentions and links are no words. Columns: sourcehashtag, rank,
    word, posts, share, other_share.
    """
    posts = raw.select(TREND, tokenize(normalize_text("content")).alias("tokens")).where(F.col("tokens").isNotNull())
    totals = posts.groupBy(TREND).agg(F.count(F.lit(1)).alias("in_trend"))
    words = posts.select(TREND, F.explode(F.array_distinct("tokens")).alias("word")).where(~F.col("word").rlike("^($|#|@|https?://)"))
    counts = words.groupBy(TREND, "word").agg(F.count(F.lit(1)).alias("posts"))
    # one row per trend in each of these windows
    everywhere = counts.withColumn("everywhere", F.sum("posts").over(Window.partitionBy("word"))).join(totals, TREND)
    others = totals.agg(F.sum("in_trend")).scalar() - F.col("in_trend")
    shares = everywhere.select(
        TREND, "word", "posts", (F.col("posts") / F.col("in_trend")).alias("share"),
        F.coalesce(F.try_divide(F.col("everywhere") - F.col("posts"), others), F.lit(0.0)).alias("other_share"))
    return top_k(shares, [F.desc(F.col("share") - F.col("other_share")), F.asc("word")], k).select(
        TREND, "rank", "word", "posts", "share", "other_share")


def turning_points(posts: DataFrame, least: float = 10.0, drift: float = 0.5) -> DataFrame:
    """Hours from which a trend's posting rate is lastingly above or below that of the day before.

    Every hour is compared with the same hour a day earlier, so a daily rhythm doesn't show, and on the scale of
    square roots, where random counts vary alike at any volume. Differences beyond `drift` add up for as long as they
    point one way; a run whose sum reaches `least` is a turning point. Columns: sourcehashtag, hour (its
    first), direction (up or down), strength (its greatest sum).
    """
    hour = F.floor(F.unix_seconds("date") / 3600)
    counts = posts.where(F.col("date").isNotNull()).groupBy(TREND, hour.alias("h")).agg(F.count(F.lit(1)).alias("n"))
    hours = counts.groupBy(TREND).agg(F.explode(F.sequence(F.min("h"), F.max("h"))).alias("h"))
    # from here on there is one row per trend and hour
    by_hour = Window.partitionBy(TREND).orderBy("h")
    series = hours.join(counts, [TREND, "h"], "left").withColumn("root", F.sqrt(2 * F.coalesce("n", F.lit(0))))
    steps = series.withColumn("step", F.col("root") - F.lag("root", 24).over(by_hour)).where(F.col("step").isNotNull())
    both = steps.select(TREND, "h", F.explode(F.create_map(F.lit("up"), F.col("step"), F.lit("down"), -F.col("step"))).alias("direction", "step"))
    in_order = Window.partitionBy(TREND, "direction").orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a sum that restarts at zero is the plain sum less its lowest value so far
    summed = both.withColumn("total", F.sum(F.col("step") - drift).over(in_order))
    level = summed.withColumn("value", F.col("total") - F.least(F.lit(0.0), F.min("total").over(in_order)))
    runs = level.withColumn("run", F.count_if(F.col("value") < 1e-6).over(in_order)).where(F.col("value") >= 1e-6)
    found = runs.groupBy(TREND, "direction", "run").agg(F.min("h").alias("h"), F.max("value").alias("strength")).where(F.col("strength") >= least)
    return found.select(TREND, F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "direction", "strength")
