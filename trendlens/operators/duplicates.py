"""Copy-paste detection: texts posted by several accounts within one trend.

The unit of work is the (trend, text, account) table: one row per account that posted a
normalised text in a trend, with its number of such posts. Building it is one shuffle with
map-side combining, so an account repeating its own text thousands of times costs one row.
Everything else (shared texts, the accounts behind them, per-account counts) aggregates or
joins that table, never the raw posts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from trendlens.operators.pairs import shared_counts

TREND = "sourcehashtag"


def text_authors(posts: DataFrame, account_col: str = "username") -> DataFrame:
    """(sourcehashtag, content, account, n_posts); NULL content and NULL account are groups."""
    return posts.groupBy(TREND, "content", account_col).agg(F.count(F.lit(1)).alias("n_posts"))


def duplicate_texts(
    posts: DataFrame,
    min_authors: int = 2,
    account_col: str = "username",
    ignore_blank: bool = False,
) -> DataFrame:
    """Texts of a trend posted by at least `min_authors` distinct non-NULL accounts.

    NULL content forms one group and counts like any text; '' is an ordinary text. With
    `ignore_blank`, NULL and '' texts are left out. Columns: sourcehashtag, content,
    count (distinct accounts).
    """
    if ignore_blank:
        posts = posts.where(F.col("content").isNotNull() & (F.col("content") != F.lit("")))
    authors = text_authors(posts, account_col)
    return (
        authors.groupBy(TREND, "content")
        .agg(F.count(account_col).alias("count"))
        .where(F.col("count") >= min_authors)
    )


def duplicate_posters(posts: DataFrame, min_authors: int = 2, account_col: str = "username") -> DataFrame:
    """Per (account, trend), the posts carrying a shared text, repeats included.

    A post matches when its text is non-NULL and is a shared text of its trend. All NULL
    accounts form one account. Columns: username, sourcehashtag, count.
    """
    authors = text_authors(posts, account_col).where(F.col("content").isNotNull())
    shared = (
        authors.groupBy(TREND, "content")
        .agg(F.count(account_col).alias("authors"))
        .where(F.col("authors") >= min_authors)
        .select(TREND, "content")
    )
    return (
        authors.join(shared, [TREND, "content"], "left_semi")
        .groupBy(account_col, TREND)
        .agg(F.sum("n_posts").alias("count"))
    )


def top_duplicate_posters(posters: DataFrame, k: int = 20) -> DataFrame:
    """Per trend, the `k` accounts with the most shared-text posts.

    Ordered by count descending, then username ascending with NULL last. Spark plans the
    rank filter as a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(TREND).orderBy(F.desc("count"), F.asc_nulls_last("username"))
    return (
        posters.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(TREND, "rank", "username", "count")
    )


def text_variant_families(raw: DataFrame) -> DataFrame:
    """Normalised texts reached from two or more distinct raw texts within a trend.

    Input has the raw `content` and the normalised `norm`. Columns: sourcehashtag, content
    (normalised), variants, posts, accounts.
    """
    per_variant = raw.where(F.col("norm").isNotNull()).groupBy(TREND, "norm", "content").agg(
        F.count(F.lit(1)).alias("posts"),
    )
    accounts = (
        raw.where(F.col("norm").isNotNull() & F.col("username").isNotNull())
        .select(TREND, "norm", "username").distinct()
        .groupBy(TREND, "norm").agg(F.count(F.lit(1)).alias("accounts"))
    )
    fam = per_variant.groupBy(TREND, "norm").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("posts").alias("posts"),
    ).where(F.col("variants") >= 2)
    return (
        fam.join(accounts, [TREND, "norm"], "left")
        .select(
            TREND, F.col("norm").alias("content"), "variants", "posts",
            F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        )
    )


def synchronized_copies(
    posts: DataFrame,
    span_seconds: int = 60,
    min_accounts: int = 3,
    account_col: str = "username",
    slice_seconds: int = 3600,
) -> DataFrame:
    """Texts that at least `min_accounts` accounts posted within one `span_seconds` span.

    For each (trend, text): max_accounts_60s = the most distinct accounts having a post
    dated inside one closed span [s, s + span], over every start s; first_post = earliest
    date; accounts = distinct accounts overall. Only dated rows with a text and an account
    take part.

    An account covers the starts s in [t - span, t] for each of its posts at t; its
    overlapping intervals are merged first so it counts once. A sweep over the interval
    ends then counts covering accounts. Both steps work per hour slice: neighbouring posts
    and the sweep's running sum are computed inside slices, with slice boundaries settled
    from small per-slice summaries, so neither a viral text nor an account repeating one
    text thousands of times is processed by one task alone.
    """
    span_us = span_seconds * 1_000_000
    slice_us = slice_seconds * 1_000_000
    base = posts.where(
        F.col("content").isNotNull() & F.col(account_col).isNotNull() & F.col("date").isNotNull()
    ).select(TREND, "content", F.col(account_col).alias("acct"), "date")
    # most texts have one author and need no sweep
    authors = base.select(TREND, "content", "acct").distinct().groupBy(TREND, "content").agg(F.count(F.lit(1)).alias("accounts"))
    base = base.join(authors.where(F.col("accounts") >= min_accounts), [TREND, "content"])
    key = [TREND, "content", "acct"]
    stamps = base.select(*key, F.unix_micros("date").alias("us")).distinct().withColumn(
        "slice", F.floor(F.col("us") / slice_us))

    # Neighbouring posts of the same account and text: inside a slice from a window over
    # (account, text, slice); across slices from a per-slice summary ordered per account.
    in_slice = Window.partitionBy(*key, "slice").orderBy("us")
    marked = stamps.select(
        *key, "slice", "us",
        F.lag("us").over(in_slice).alias("prev_in"), F.lead("us").over(in_slice).alias("next_in"))
    per_slice = stamps.groupBy(*key, "slice").agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"))
    by_slice = Window.partitionBy(*key).orderBy("slice")
    neighbours = per_slice.select(
        *key, "slice",
        F.lag("last_us").over(by_slice).alias("prev_slice_last"),
        F.lead("first_us").over(by_slice).alias("next_slice_first"))
    linked = marked.join(neighbours, [*key, "slice"]).select(
        TREND, "content", "us",
        F.coalesce("prev_in", "prev_slice_last").alias("prev"),
        F.coalesce("next_in", "next_slice_first").alias("next"))

    # An account covers the starts s in [t - span, t] of each post t; its overlapping
    # intervals form islands: one opens where the previous post is more than a span
    # earlier, and closes where the next post is more than a span later.
    opens = F.col("prev").isNull() | (F.col("us") - F.col("prev") > span_us)
    closes = F.col("next").isNull() | (F.col("next") - F.col("us") > span_us)
    events = linked.select(TREND, "content", F.explode(F.array(
        F.when(opens, F.struct((F.col("us") - span_us).alias("x"), F.lit(1).alias("delta"))),
        F.when(closes, F.struct((F.col("us") + 1).alias("x"), F.lit(-1).alias("delta"))),
    )).alias("e")).where(F.col("e").isNotNull()).select(
        TREND, "content", "e.x", "e.delta").withColumn("slice", F.floor(F.col("x") / slice_us))

    # Running count of covering accounts: per slice, plus the net count of earlier slices.
    totals = events.groupBy(TREND, "content", "slice").agg(F.sum("delta").alias("s"))
    before = Window.partitionBy(TREND, "content").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(TREND, "content", "slice", F.coalesce(F.sum("s").over(before), F.lit(0)).alias("offset"))
    running = Window.partitionBy(TREND, "content", "slice").orderBy("x", "delta").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    peak = (
        events.join(offsets, [TREND, "content", "slice"])
        .select(TREND, "content", (F.col("offset") + F.sum("delta").over(running)).alias("active"))
        .groupBy(TREND, "content").agg(F.max("active").alias("max_accounts_60s"))
        .where(F.col("max_accounts_60s") >= min_accounts)
    )
    summary = base.groupBy(TREND, "content", "accounts").agg(F.min("date").alias("first_post"))
    return peak.join(summary, [TREND, "content"]).select(
        TREND, "content", F.col("max_accounts_60s").cast("bigint").alias("max_accounts_60s"),
        "first_post", "accounts")


def coordinated_pairs(posts: DataFrame, min_shared: int = 3, account_col: str = "username") -> DataFrame:
    """Pairs of accounts of a trend that posted at least `min_shared` of the same texts.

    Exact. Only texts of several authors and accounts with `min_shared` such texts count; the pairs are
    counted where they are formed (see `shared_counts`). Columns: sourcehashtag, u1, u2 (u1 < u2), shared_texts.
    """
    members = (
        posts.where(F.col(TREND).isNotNull() & F.col("content").isNotNull() & F.col(account_col).isNotNull())
        .select(TREND, F.unhex(F.md5(F.concat(F.md5(TREND), "content"))).alias("item"), F.col(account_col).alias("acct")).distinct()
    )
    shared = members.groupBy("item").agg(F.count(F.lit(1)).alias("authors")).where(F.col("authors") >= 2)
    members = members.join(shared, "item", "left_semi")
    sizes = members.groupBy(TREND, "acct").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    able = members.join(sizes, [TREND, "acct"], "left_semi").select("item", F.struct(TREND, "acct").alias("who"))
    return shared_counts(able, min_shared).select(
        F.col(f"one.{TREND}").alias(TREND), F.col("one.acct").alias("u1"), F.col("two.acct").alias("u2"), F.col("shared").alias("shared_texts"))


def copy_text_starters(posts: DataFrame) -> DataFrame:
    """Per trend, the accounts that first posted a text which others posted too.

    The starter has the earliest dated post, the smallest username among equal dates; a text without a
    dated post has none. Columns: sourcehashtag, username, texts_started, copiers (other accounts,
    summed over these texts).
    """
    named = posts.where(F.col("content").isNotNull() & F.col("username").isNotNull())
    authors = named.groupBy(TREND, "content", "username").agg(F.min("date").alias("date"))
    texts = authors.groupBy(TREND, "content").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("date").isNotNull(), F.struct("date", "username"))).alias("first"))
    started = texts.where((F.col("n") >= 2) & F.col("first").isNotNull())
    return started.groupBy(TREND, F.col("first.username").alias("username")).agg(
        F.count(F.lit(1)).alias("texts_started"), F.sum(F.col("n") - 1).alias("copiers"))
