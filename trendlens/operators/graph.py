"""Graph analyses of accounts and threads, as iterated DataFrame joins.

Each iteration is a join plus an aggregation; aggregations combine map-side, so a viral
text or a much-mentioned handle does not gather its neighbours in one task. Lineage is cut
with reliable `checkpoint()` (to the session's checkpoint folder) every iteration, so a
lost executor recomputes one step, not the whole loop. The only values that reach the
driver are per-iteration counts or sums used to decide whether to stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions import last_path_segment, mentioned_handles, normalize_text, parse_post_date
from trendlens.session import ensure_checkpoint_dir

TREND = "sourcehashtag"


def _text_key(trend: str, content: str):
    """A 128-bit key of a (trend, text) pair: two independent 64-bit hashes."""
    return F.struct(F.xxhash64(trend, content).alias("h1"), F.xxhash64(F.lit(7), trend, content).alias("h2"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (a, b) edges of any orderable type.

    Alternates large-star steps (link every larger neighbour to the smallest one) and small-star
    steps (link every smaller neighbour to the smallest one) until each node hangs on the smallest
    node of its component. The rounds grow with the logarithm of the graph, not with its longest
    chain. Columns: node, component (its smallest node). Nodes with self-loops only are included.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).checkpoint()
    loops = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("node")).distinct()
    links = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = lowest.select("a", F.col("m").alias("b")).union(moved).distinct().checkpoint()
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    alone = loops.union(roots).distinct().join(links.select(F.col("a").alias("node")), "node", "left_anti")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(alone.select("node", F.col("node").alias("component")))


def coposting_edges(raw: DataFrame) -> DataFrame:
    """(a, b) links of every username with the smallest one that posted the same text in a trend."""
    posts = raw.select(TREND, normalize_text("content").alias("content"), "username").where(
        F.col("content").isNotNull() & F.col("username").isNotNull())
    members = posts.select(_text_key(TREND, "content").alias("text"), "username").distinct()
    first = members.groupBy("text").agg(F.min("username").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return members.join(first, "text").select(F.col("username").alias("a"), F.col("first").alias("b")).distinct()


def coposting_components(raw: DataFrame) -> DataFrame:
    """Connected components of usernames linked by posting the same text in a trend.

    Columns: username, component (smallest username), component_size.
    """
    labels = connected_components(coposting_edges(raw))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("username"), "component", "component_size")


def reply_parent() -> Column:
    """The id of the post that a raw row answers, NULL for none."""
    return F.when(F.col("inReplyToTweetId").rlike(r"^[0-9]+$"), F.col("inReplyToTweetId").try_cast("bigint"))


def positions_in_trees(posts: DataFrame) -> DataFrame:
    """Depth and root of every post, given its `id` and `parent`, by pointer jumping.

    A post without parent has depth 0 and is its own root; a post whose parent is not among the posts has depth 1
    and that parent as root (root_known false); otherwise depth is the parent's plus one. Each round, an
    unresolved post adds its pointer's distance and jumps to its pointer's pointer, so depth d resolves in about
    log2(d) rounds, and only unresolved posts are written again. Posts whose parent chain ends in a cycle never
    resolve and get NULLs.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    ids = posts.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    start = posts.join(ids, "parent", "left").select(
        "id",
        F.when(F.col("parent").isNull(), F.col("id")).when(F.col("known").isNull(), F.col("parent")).alias("root"),
        F.when(F.col("parent").isNull(), F.lit(0)).when(F.col("known").isNull(), F.lit(1)).alias("depth"),
        F.when(F.col("parent").isNull(), F.lit(True)).when(F.col("known").isNull(), F.lit(False)).alias("root_known"),
        F.when(F.col("known").isNotNull(), F.col("parent")).alias("ptr"),
        F.lit(1).alias("dist"),
    ).checkpoint()
    settled, open_ = [start.where(F.col("depth").isNotNull())], start.where(F.col("depth").isNull())
    while True:
        target = reduce(DataFrame.union, [*settled, open_]).toDF("ptr", "t_root", "t_depth", "t_known", "t_ptr", "t_dist")
        stepped = open_.join(target, "ptr").select(
            "id",
            F.col("t_root").alias("root"),
            (F.col("dist") + F.col("t_depth")).alias("depth"),
            F.col("t_known").alias("root_known"),
            F.when(F.col("t_depth").isNull(), F.col("t_ptr")).alias("ptr"),
            F.when(F.col("t_depth").isNull(), F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias("dist"),
        ).checkpoint()
        newly = stepped.where(F.col("depth").isNotNull())
        if newly.isEmpty():
            break
        settled.append(newly)
        open_ = stepped.where(F.col("depth").isNull())
    return reduce(DataFrame.union, [*settled, open_]).select("id", F.col("depth").cast("int").alias("depth"), F.col("root").alias("root_id"), "root_known")


def reply_thread_depth(raw: DataFrame) -> DataFrame:
    """Depth and root of every post in its reply thread (see `positions_in_trees`)."""
    return positions_in_trees(raw.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(reply_parent()).alias("parent")))


def post_cascades(raw: DataFrame) -> DataFrame:
    """How far every starting post spread through replies and quotes.

    A post hangs on the one it answers, else on the one it quotes; posts on or below a cycle are left out. Columns,
    per root with answers: root_id, root_known, replies, quotes, max_depth, max_width (most answers at one
    depth), accounts, half_minutes (from the root to the answer in the middle of the dated ones).
    """
    quoted = F.nullif(F.regexp_extract("quotedTweet", r"/status/([0-9]+)\z", 1), F.lit("")).try_cast("bigint")
    rows = raw.where(F.col("id").isNotNull()).select("id", "username", reply_parent().alias("answered"), quoted.alias("quoted"), F.unix_micros(parse_post_date("date")).alias("at"))
    posts = rows.groupBy("id").agg(F.min("answered").alias("answered"), F.min("quoted").alias("quoted"), F.min("at").alias("at")).checkpoint()
    places = positions_in_trees(posts.select("id", F.coalesce("answered", "quoted").alias("parent"))).where(F.col("depth") > 0)
    answers = places.join(posts, "id").checkpoint()
    count = F.count(F.lit(1))
    # a viral post's answers are folded by depth, account and date before they meet
    levels = answers.groupBy("root_id", "root_known", "depth").agg(count.alias("n"), F.count("answered").alias("replies"))
    shape = levels.groupBy("root_id", "root_known").agg(
        F.sum("replies").alias("replies"), (F.sum("n") - F.sum("replies")).alias("quotes"), F.max("depth").alias("max_depth"), F.max("n").alias("max_width"))
    named = answers.select("id", "root_id").join(rows.where(F.col("username").isNotNull()).select("id", "username"), "id")
    accounts = named.select("root_id", "username").distinct().groupBy("root_id").agg(count.alias("accounts"))
    dates = answers.where(F.col("at").isNotNull()).groupBy("root_id", "at").agg(count.alias("n"))
    in_order = Window.partitionBy("root_id").orderBy("at")
    upto = dates.select("root_id", "at", F.sum("n").over(in_order).alias("upto"), F.sum("n").over(Window.partitionBy("root_id")).alias("dated"))
    middle = upto.where(2 * F.col("upto") >= F.col("dated")).groupBy("root_id").agg(F.min("at").alias("half"))
    start = posts.select(F.col("id").alias("root_id"), F.col("at").alias("started"))
    found = shape.join(accounts, "root_id", "left").join(middle, "root_id", "left").join(start, "root_id", "left")
    half = (F.col("half") - F.col("started")) / 60_000_000
    return found.select("root_id", "root_known", "replies", "quotes", "max_depth", "max_width", F.coalesce("accounts", F.lit(0).cast("long")).alias("accounts"), half.alias("half_minutes"))


def amplification_edges(raw: DataFrame) -> DataFrame:
    """Directed (src, dst) handle edges: mentions and replies, de-duplicated, no self-loops."""
    named = raw.where(F.col("username").isNotNull())
    src = F.lower("username")
    mentions = named.select(src.alias("src"), F.explode(mentioned_handles("content")).alias("dst"))
    replies = named.where(F.col("inReplyToUser").isNotNull()).select(
        src.alias("src"), F.lower(last_path_segment("inReplyToUser")).alias("dst"))
    edges = mentions.unionByName(replies).where(F.col("dst") != F.lit(""))
    return edges.where(F.col("src") != F.col("dst")).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Stationary PageRank of a directed graph given as (src, dst) edges.

    rank(v) = (1 - d)/N + d × (Σ_{u→v} rank(u)/outdeg(u) + Σ_{u dangling} rank(u)/N).
    Iterates until the L1 change falls below `tol`. Columns: handle, rank.
    """
    spark: SparkSession = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    nodes = edges.select(F.col("src").alias("handle")).union(edges.select(F.col("dst").alias("handle"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")).checkpoint()
    has_out = out_deg.select(F.col("src").alias("handle"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "handle", "left").select(
        "handle", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")).checkpoint()
    while True:
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        contrib = weighted.join(ranks.select(F.col("handle").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("w")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib.withColumnRenamed("dst", "handle"), "handle", "left").select(
            "handle", "has_out",
            (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.abs(F.lit(base) + damping * F.coalesce("c", F.lit(0.0)) - F.col("rank")).alias("delta"),
        ).checkpoint()
        change = new.agg(F.sum("delta")).first()[0]
        ranks = new.drop("delta")
        if change < tol:
            break
    return ranks.select("handle", "rank")


def interaction_edges(raw: DataFrame) -> DataFrame:
    """Who mentions, answers and quotes whom, between lower-cased handles.

    Columns: source, target, kind (mention, reply or quote), posts (distinct ids), first_post, last_post.
    Posts without an id or username are left out, and so are handles that point to themselves.
    """
    replied = F.lower(F.regexp_extract("inReplyToUser", r"([^/]*)\z", 1))
    quoted = F.lower(F.regexp_extract("quotedTweet", "([^/]*)/status/", 1))
    targets = F.concat(
        F.transform(F.coalesce(mentioned_handles("content"), F.array().cast("array<string>")), lambda h: F.struct(h.alias("target"), F.lit("mention").alias("kind"))),
        F.array(F.struct(replied.alias("target"), F.lit("reply").alias("kind")), F.struct(quoted.alias("target"), F.lit("quote").alias("kind"))))
    links = raw.where(F.col("id").isNotNull() & F.col("username").isNotNull()).select(
        "id", F.lower("username").alias("source"), parse_post_date("date").alias("date"), F.explode(targets).alias("t"))
    valid = links.select("id", "source", "date", "t.*").where((F.col("target") != "") & (F.col("target") != F.col("source")))
    per_post = valid.groupBy("source", "target", "kind", "id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return per_post.groupBy("source", "target", "kind").agg(
        F.count(F.lit(1)).alias("posts"), F.min("first").alias("first_post"), F.max("last").alias("last_post"))
