"""Hashtag occurrences, rankings and co-occurrence per trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import hashtag_list

TREND = "sourcehashtag"


def explode_hashtags(posts: DataFrame, drop_empty: bool = False) -> DataFrame:
    """One row per tag occurrence: (sourcehashtag, id, hashtag).

    NULL lists give no rows, '[]' one empty tag (unless `drop_empty`). Case is kept and a
    tag repeated within a post gives two rows.
    """
    out = posts.select(TREND, "id", F.explode(hashtag_list("hashtags")).alias("hashtag"))
    if drop_empty:
        out = out.where(F.col("hashtag") != F.lit(""))
    return out


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """(sourcehashtag, hashtag, count) of tag occurrences."""
    return explode_hashtags(posts).groupBy(TREND, "hashtag").agg(F.count(F.lit(1)).alias("count"))


def top_hashtags(counts: DataFrame, k: int | None = 10) -> DataFrame:
    """Per trend, an array of up to `k` (hashtag, count) structs, most frequent first.

    Ties are broken by hashtag ascending, both for the order and for the cut. The rank
    filter is planned as a per-partition group limit, so at most `k` rows per trend and
    partition reach the final shuffle; `k=None` keeps every tag.
    """
    w = Window.partitionBy(TREND).orderBy(F.desc("count"), F.asc("hashtag"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    collected = ranked.groupBy(TREND).agg(
        F.sort_array(F.collect_list(F.struct("rank", "hashtag", "count"))).alias("ranked"))
    return collected.select(
        TREND,
        F.transform("ranked", lambda s: F.struct(s["hashtag"].alias("hashtag"), s["count"].alias("count")))
        .alias("top_hashtags"),
    )


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts per (trend, tag_a, tag_b) holding both tags, tag_a < tag_b.

    Tags are lower-cased, non-empty and counted once per post. Pairs are formed inside a
    post's own tag set, whose size is bounded by the length of a post.
    """
    tags = F.array_sort(F.array_distinct(F.filter(
        F.transform(hashtag_list("hashtags"), F.lower), lambda t: t != F.lit(""))))
    per_post = posts.select(TREND, tags.alias("tags")).where(F.size("tags") >= 2)
    pairs = per_post.select(
        TREND,
        F.explode(F.flatten(F.transform(
            "tags",
            lambda a, i: F.transform(
                F.slice("tags", i + 2, F.size("tags")),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        ))).alias("p"),
    )
    return pairs.groupBy(TREND, "p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("posts"))
