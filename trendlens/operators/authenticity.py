"""Is a trend organic or inflated? Its signals against what chance would give.

Raw shares say little: how much copying or haste is normal depends on the archive. So the days of all trends
are dealt out anew, again and again, to trends of the same lengths. These made-up trends show which shares
come about by chance, day-to-day swings included. A trend is inflated if hardly any of them looks as artificial
as it does, over all signals together, and if it also surpasses what is normal by a fair part.

Resampling works on one row per trend and day, however many posts there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.activity import utc_day
from trendlens.operators.batches import batch_trend
from trendlens.session import ensure_checkpoint_dir

TREND = "sourcehashtag"
#: Shares of a trend's posts: texts that several accounts posted, more retweets than likes, posts of an account's
#: minute after its first one, accounts that post in other trends too, and accounts younger than thirty days.
SIGNALS = ("copied", "retweet_heavy", "hasty", "shared_audience", "new_accounts")
ROUNDS = 500
#: An inflated trend looks more artificial than this share of the resampled ones, some of which hold its own days...
UNUSUAL = 0.95
#: ...and its signals are this many times the normal ones on average.
LEAST_LIFT = 1.2
NEW_ACCOUNT_DAYS = 30


def _row(signal: str, hits: Column, of: Column) -> list[Column]:
    return [TREND, "day", F.lit(signal).alias("signal"), hits.cast("long").alias("hits"), of.cast("long").alias("of")]


def daily_signals(posts: DataFrame, batches: DataFrame) -> DataFrame:
    """Per trend, day and signal, the posts that show it (`hits`) and all that could (`of`).

    Takes clean posts and collector batches. Undated posts form a day of their own. Every part first folds an
    account's or text's posts of a day, so that a prolific one stays one row.
    """
    rows = posts.select(
        TREND, utc_day("date").alias("day"), "username", F.unhex(F.md5("content")).alias("text"), F.floor(F.unix_seconds("date") / 60).alias("minute"),
        (F.col("likeCount") < F.col("retweetCount")).cast("long").alias("heavy"))
    n = F.count(F.lit(1)).alias("n")
    heavy = rows.groupBy(TREND, "day").agg(F.sum("heavy").alias("heavy"), n).select(*_row("retweet_heavy", F.col("heavy"), F.col("n")))

    texts = rows.where(F.col("text").isNotNull()).groupBy(TREND, "text", "day").agg(n, F.min("username").alias("low"), F.max("username").alias("high"))
    shared = texts.groupBy(F.col(TREND).alias("of_trend"), F.col("text").alias("of_text")).agg((F.min("low") != F.max("high")).alias("shared"))
    same = texts[TREND].eqNullSafe(shared["of_trend"]) & (texts["text"] == shared["of_text"])
    copied = texts.join(shared, same).select(*_row("copied", F.when(F.col("shared"), F.col("n")).otherwise(0), F.col("n")))

    by_minute = rows.where(F.col("username").isNotNull()).groupBy(TREND, "day", "username", "minute").agg(n)
    hasty = by_minute.where(F.col("minute").isNotNull()).select(*_row("hasty", F.col("n") - 1, F.col("n")))
    by_account = by_minute.groupBy(TREND, "day", "username").agg(F.sum("n").alias("n"))
    active = by_account.groupBy("username").agg((F.min(TREND) != F.max(TREND)).alias("elsewhere"))
    audience = by_account.join(active, "username").select(*_row("shared_audience", F.when(F.col("elsewhere"), F.col("n")).otherwise(0), F.col("n")))

    created = F.timestamp_millis("date")
    young = created < F.col("user.created") + F.make_dt_interval(F.lit(NEW_ACCOUNT_DAYS))
    fetched = batches.where(F.col("user.created").isNotNull()).select(F.lower(batch_trend()).alias("key"), "id", utc_day(created).alias("day"), young.cast("long").alias("young"))
    fetched = fetched.groupBy("key", "day", "id").agg(F.max("young").alias("young")).groupBy("key", "day").agg(F.sum("young").alias("young"), n)
    names = posts.select(TREND, F.lower(TREND).alias("key")).distinct()
    new = fetched.join(names, "key").select(*_row("new_accounts", F.col("young"), F.col("n")))

    parts = [heavy, copied, hasty, audience, new]
    return reduce(DataFrame.union, parts).groupBy(TREND, "day", "signal").agg(F.sum("hits").alias("hits"), F.sum("of").alias("of"))


def _resampled(days: DataFrame, rounds: int) -> DataFrame:
    """In every `round` from 1 on, the days in another order under the trends they are dealt to; in round 0 as they are."""
    order = Window.partitionBy("round")
    dealt = days.withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(rounds))))
    slots = dealt.select("round", TREND, F.row_number().over(order.orderBy(TREND, "day")).alias("slot"))
    drawn = dealt.select("*", F.row_number().over(order.orderBy(F.xxhash64("round", TREND, "day"), TREND, "day")).alias("slot")).drop(TREND, "day")
    return slots.join(drawn, ["round", "slot"]).drop("slot").unionByName(days.drop("day").withColumn("round", F.lit(0)))


def trend_authenticity(posts: DataFrame, batches: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """One verdict per trend, organic or inflated.

    Columns: sourcehashtag; per signal its share and `normal_` share (NULL where the trend has no such posts);
    `lift` (shares over normal shares, on average); `score` (share of resampled trends that look less artificial);
    `verdict`. An archive of one trend has nothing to compare it with, so it counts as organic.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    sums = [F.sum(F.when(F.col("signal") == s, F.col(c))).alias(f"{s}_{c}") for s in SIGNALS for c in ("hits", "of")]
    days = daily_signals(posts, batches).groupBy(TREND, "day").agg(*sums).checkpoint()
    shares = _resampled(days, rounds).groupBy("round", TREND).agg(*((F.sum(f"{s}_hits") / F.nullif(F.sum(f"{s}_of"), F.lit(0))).alias(s) for s in SIGNALS))
    chance = F.when(F.col("round") > 0, F.struct(*SIGNALS))
    normal = shares.groupBy(F.col(TREND).alias("of_trend")).agg(
        *(F.avg(chance[s]).alias(f"normal_{s}") for s in SIGNALS), *(F.stddev(chance[s]).alias(f"spread_{s}") for s in SIGNALS))
    compared = shares.join(normal, F.col(TREND).eqNullSafe(F.col("of_trend")))

    def mean(values: list[Column]) -> Column:
        known = F.array_compact(F.array(*values))
        return F.aggregate(known, F.lit(0.0), lambda total, v: total + v) / F.greatest(F.size(known), F.lit(1))

    above = mean([F.when(F.col(f"spread_{s}") > 0, (F.col(s) - F.col(f"normal_{s}")) / F.col(f"spread_{s}")) for s in SIGNALS])
    lift = mean([F.when(F.col(f"normal_{s}") > 0, F.col(s) / F.col(f"normal_{s}")) for s in SIGNALS])
    rated = compared.select("round", TREND, *SIGNALS, *(f"normal_{s}" for s in SIGNALS), above.alias("above"), lift.alias("lift"))
    own = rated.where(F.col("round") == 0).drop("round")
    others = rated.where(F.col("round") > 0).select(F.col(TREND).alias("of_trend"), F.col("above").alias("by_chance"))
    columns = [TREND, *(c for s in SIGNALS for c in (s, f"normal_{s}")), "lift"]
    scored = own.join(others, F.col(TREND).eqNullSafe(F.col("of_trend"))).groupBy(*columns).agg(
        (F.count_if(F.col("by_chance") < F.col("above") - 1e-9) / F.count(F.lit(1))).alias("score"))
    inflated = (F.col("score") >= UNUSUAL) & (F.col("lift") >= LEAST_LIFT)
    return scored.withColumn("verdict", F.when(inflated, F.lit("inflated")).otherwise(F.lit("organic")))
