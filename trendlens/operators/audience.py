"""Audiences of trends and their overlap.

The audience of a trend is its set of distinct non-NULL usernames (exact text). Overlap is
computed from one membership table, (trend, username) distinct, so the per-username work is
done once for every pair asked about. Nothing about an audience travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREND = "sourcehashtag"


def membership(posts: DataFrame, account_col: str = "username") -> DataFrame:
    """Distinct (sourcehashtag, username) with non-NULL username."""
    return (
        posts.where(F.col(account_col).isNotNull())
        .select(TREND, F.col(account_col).alias("username"))
        .distinct()
    )


def distinct_usernames(posts: DataFrame) -> DataFrame:
    """(sourcehashtag, total_distinct_users) for every trend with rows."""
    return posts.groupBy(TREND).agg(F.count_distinct("username").alias("total_distinct_users"))


def pair_overlap(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per listed pair: |A|, |B|, |A ∩ B| and |A ∪ B| of the two audiences.

    Each membership row is matched to the pairs naming its trend on either side (two
    equi-joins, no OR-condition), then flags are folded per (pair, username). A pair naming
    a trend without posts still gets its row, with zero counts.
    """
    keys = pairs.select("trend_a", "trend_b").distinct()
    side_a = members.join(keys, members[TREND] == keys["trend_a"]).select(
        "trend_a", "trend_b", "username", F.lit(1).alias("in_a"), F.lit(0).alias("in_b"))
    side_b = members.join(keys, members[TREND] == keys["trend_b"]).select(
        "trend_a", "trend_b", "username", F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))
    per_user = side_a.unionByName(side_b).groupBy("trend_a", "trend_b", "username").agg(
        F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    counts = per_user.groupBy("trend_a", "trend_b").agg(
        F.sum("in_a").alias("size_a"),
        F.sum("in_b").alias("size_b"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 1)).alias("common_users"),
        F.count(F.lit(1)).alias("users_union"),
    )
    zero = F.lit(0).cast("bigint")
    return keys.join(counts, ["trend_a", "trend_b"], "left").select(
        "trend_a", "trend_b",
        F.coalesce("size_a", zero).alias("size_a"),
        F.coalesce("size_b", zero).alias("size_b"),
        F.coalesce("common_users", zero).alias("common_users"),
        F.coalesce("users_union", zero).alias("users_union"),
    )


def _pct(num: str, den: str):
    return F.try_divide(F.col(num) * 100.0, F.nullif(F.col(den), F.lit(0)))


def overlap_report(posts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both overlap formulas per listed pair.

    sum_percentage = 100 × common ÷ (|A| + |B|), at most 50; union_percentage =
    100 × common ÷ |A ∪ B|. NULL when the denominator is 0.
    """
    o = pair_overlap(membership(posts), pairs).withColumn(
        "users_sum", F.col("size_a") + F.col("size_b"))
    return o.select(
        "trend_a", "trend_b", "common_users", "users_sum",
        _pct("common_users", "users_sum").alias("sum_percentage"),
        "users_union",
        _pct("common_users", "users_union").alias("union_percentage"),
    )


def repeat_participation(posts: DataFrame, pairs: DataFrame) -> DataFrame:
    """100 × shared usernames ÷ (|A| + |B|) per listed pair."""
    r = overlap_report(posts, pairs)
    return r.select("trend_a", "trend_b", "common_users", "users_sum",
                    F.col("sum_percentage").alias("percentage"))


def audience_jaccard(posts: DataFrame, pairs: DataFrame) -> DataFrame:
    """100 × shared usernames ÷ |A ∪ B| per listed pair."""
    r = overlap_report(posts, pairs)
    return r.select("trend_a", "trend_b", "common_users", "users_union",
                    F.col("union_percentage").alias("percentage"))


def all_pairs_overlap(posts: DataFrame) -> DataFrame:
    """Jaccard overlap for every unordered pair of trends, trend_a < trend_b.

    Common users come from a self-join of the membership table on username: a username
    yields one row per pair of trends it joined, bounded by the number of trends, never by
    the size of an audience. The pair list itself is built from the per-trend sizes (one
    row per trend), so pairs without shared users are present too.
    """
    members = membership(posts)
    sizes = posts.groupBy(TREND).agg(F.count_distinct("username").alias("size"))
    a = members.select(F.col(TREND).alias("trend_a"), "username")
    b = members.select(F.col(TREND).alias("trend_b"), "username")
    common = (
        a.join(b, "username").where(F.col("trend_a") < F.col("trend_b"))
        .groupBy("trend_a", "trend_b").agg(F.count(F.lit(1)).alias("common_users"))
    )
    sa = sizes.select(F.col(TREND).alias("trend_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col(TREND).alias("trend_b"), F.col("size").alias("size_b"))
    pairs = sa.join(sb, F.col("trend_a") < F.col("trend_b"))
    out = pairs.join(common, ["trend_a", "trend_b"], "left").select(
        "trend_a", "trend_b",
        F.coalesce("common_users", F.lit(0).cast("bigint")).alias("common_users"),
        "size_a", "size_b",
    )
    out = out.withColumn("users_union", F.col("size_a") + F.col("size_b") - F.col("common_users"))
    return out.select(
        "trend_a", "trend_b", "common_users", "users_union",
        _pct("common_users", "users_union").alias("jaccard_percentage"),
    )
