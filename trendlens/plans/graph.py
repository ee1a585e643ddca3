"""Network jobs over an archive folder: co-posting components, reply threads,
amplification rank and the interaction graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import graph as g
from trendlens.plans.common import SQL_PARSE_DATE, raw_posts, work_dir
from trendlens.sources.sinks import write_results


def coposting_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of usernames tied together by posting the same texts within a trend."""
    return g.coposting_components(raw_posts(spark, tables_dir))


def reply_thread_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth and root of every post in its reply thread."""
    return g.reply_thread_depth(raw_posts(spark, tables_dir))


def amplification_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of handles over the mention and reply network."""
    return g.pagerank(g.amplification_edges(raw_posts(spark, tables_dir)))


def run_graph_export(spark: SparkSession, raw: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the `edges` and `nodes` tables of the interaction graph; returns both read back.

    The node table has each handle of the edges once, also those that never posted.
    """
    edges = spark.read.parquet(write_results({"edges": g.interaction_edges(raw)}, output_dir)["edges"])
    handles = edges.select(F.explode(F.array("source", "target")).alias("handle")).distinct()
    return {"edges": edges, "nodes": spark.read.parquet(write_results({"nodes": handles}, output_dir)["nodes"])}


def account_graph_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions, replies and quotes between accounts as typed edges, written with their nodes for a
    graph database."""
    return run_graph_export(spark, raw_posts(spark, tables_dir), work_dir(spark, "account_graph"))["edges"]


def post_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, depth, width and speed of the spread of every starting post through replies and quotes."""
    return g.post_cascades(raw_posts(spark, tables_dir))


POST_CASCADES_SQL = rf"""WITH RECURSIVE r AS (
  SELECT id, username, {SQL_PARSE_DATE} AS d, CASE WHEN regexp_full_match(inReplyToTweetId, '[0-9]+') THEN TRY_CAST(inReplyToTweetId AS BIGINT) END AS reply,
    TRY_CAST(nullif(regexp_extract(quotedTweet, '/status/([0-9]+)$', 1), '') AS BIGINT) AS quote
  FROM post_dumps WHERE id IS NOT NULL),
p AS (SELECT id, min(d) AS d, min(reply) AS reply, coalesce(min(reply), min(quote)) AS parent FROM r GROUP BY id),
t AS (
  SELECT id, CASE WHEN parent IS NULL THEN 0 ELSE 1 END AS depth, coalesce(parent, id) AS root, parent IS NULL AS known
  FROM p WHERE parent IS NULL OR parent NOT IN (SELECT id FROM p)
  UNION ALL SELECT p.id, t.depth + 1, t.root, t.known FROM p JOIN t ON p.parent = t.id),
a AS (SELECT t.*, p.d, p.reply FROM t JOIN p USING (id) WHERE depth > 0)
SELECT root AS root_id, any_value(known) AS root_known, count(reply)::BIGINT AS replies, (count(*) - count(reply))::BIGINT AS quotes, max(depth)::INT AS max_depth,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM a b WHERE b.root = a.root GROUP BY b.depth))::BIGINT AS max_width,
  (SELECT count(DISTINCT username) FROM r JOIN a b USING (id) WHERE b.root = a.root)::BIGINT AS accounts,
  (epoch_us(quantile_disc(d, 0.5)) - epoch_us((SELECT d FROM p WHERE p.id = a.root))) / 60e6 AS half_minutes
FROM a GROUP BY root"""

ACCOUNT_GRAPH_EXPORT_SQL = rf"""WITH p AS (
  SELECT id, lower(username) AS source, {SQL_PARSE_DATE} AS d, content, inReplyToUser, quotedTweet
  FROM post_dumps WHERE id IS NOT NULL AND username IS NOT NULL),
e AS (
  SELECT id, source, d, 'mention' AS kind,
    lower(unnest(regexp_extract_all(content, '(?:^|[^\pL\p{{Nd}}_])@([A-Za-z0-9_]+)', 1))) AS target FROM p
  UNION ALL SELECT id, source, d, 'reply', lower(string_split(inReplyToUser, '/')[-1]) FROM p
  UNION ALL SELECT id, source, d, 'quote', lower(string_split(string_split(quotedTweet, '/status/')[1], '/')[-1])
    FROM p WHERE contains(quotedTweet, '/status/'))
SELECT source, target, kind, count(DISTINCT id)::BIGINT AS posts, min(d) AS first_post, max(d) AS last_post
FROM e WHERE target <> '' AND target <> source GROUP BY source, target, kind"""
