"""Activity, timeline and engagement jobs over an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import activity as act
from trendlens.operators import duplicates as d
from trendlens.plans.common import SQL_CLEAN_POSTS_CTE, clean, raw_posts


def account_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per username across all trends: volume, reach, copy-pasting and retweet-heavy posts."""
    posts = clean(spark, tables_dir)
    return act.account_activity_profile(posts, d.duplicate_posters(posts))


def cross_trend_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames taking part in three or more trends."""
    return act.cross_trend_accounts(raw_posts(spark, tables_dir))


def first_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, the ten usernames that posted first."""
    return act.first_movers(clean(spark, tables_dir))


def client_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, posts by client application."""
    return act.client_source_mix(raw_posts(spark, tables_dir))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, posts and accounts by declared language."""
    return act.language_mix(raw_posts(spark, tables_dir))


def hourly_trend_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, accounts and engagement per trend per UTC hour."""
    return act.hourly_trend_volume(clean(spark, tables_dir))


def daily_trend_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, accounts, engagement and retweet-heavy posts per trend per UTC day."""
    return act.daily_trend_activity(clean(spark, tables_dir))


def posting_burst_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose volume jumps far above the trend's median minute."""
    return act.posting_burst_minutes(clean(spark, tables_dir))


def retweet_like_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, posts split by whether retweets exceed, equal or trail likes."""
    return act.retweet_like_balance(clean(spark, tables_dir))


def engagement_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, exact nearest-rank median and 90th percentile of likes and retweets."""
    return act.engagement_percentiles(clean(spark, tables_dir))


def reply_quote_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, the share of replies and quotes among the posts."""
    return act.reply_quote_share(raw_posts(spark, tables_dir))


def most_quoted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, the ten posts quoted most often."""
    return act.most_quoted_posts(raw_posts(spark, tables_dir))


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, mentioned handles with mentions and mentioning accounts."""
    return act.mention_counts(raw_posts(spark, tables_dir))


def link_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, linked web domains with links, posts and accounts."""
    return act.link_domain_counts(raw_posts(spark, tables_dir))


def synchronized_copy_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that three or more accounts posted within one minute in a trend."""
    return d.synchronized_copies(clean(spark, tables_dir))


def trend_distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trend, the twenty words that set its posts apart from all other trends."""
    return act.distinctive_words(raw_posts(spark, tables_dir))


def trend_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a trend's posting rate changes lastingly, whatever its daily rhythm."""
    return act.turning_points(clean(spark, tables_dir))


ACCOUNT_ACTIVITY_PROFILE_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE},
shared AS (SELECT sourcehashtag, content FROM clean WHERE content IS NOT NULL
           GROUP BY sourcehashtag, content HAVING count(DISTINCT username) >= 2),
sp AS (SELECT c.username, count(*) AS n FROM clean c JOIN shared s USING (sourcehashtag, content)
       WHERE c.username IS NOT NULL GROUP BY c.username)
SELECT c.username, count(*)::BIGINT AS posts, count(DISTINCT sourcehashtag)::BIGINT AS trends,
  coalesce(max(sp.n), 0)::BIGINT AS shared_text_posts,
  count(*) FILTER (WHERE likeCount < retweetCount)::BIGINT AS retweet_heavy_posts,
  min(date) AS first_post, max(date) AS last_post,
  sum(likeCount)::BIGINT AS likes, sum(retweetCount)::BIGINT AS retweets
FROM clean c LEFT JOIN sp USING (username)
WHERE c.username IS NOT NULL GROUP BY c.username"""

CROSS_TREND_ACCOUNTS_SQL = """SELECT username, count(DISTINCT sourcehashtag)::INTEGER AS n_trends,
  list_sort(list_distinct(list(sourcehashtag))) AS trends, count(*)::BIGINT AS posts
FROM post_dumps WHERE username IS NOT NULL GROUP BY username
HAVING count(DISTINCT sourcehashtag) >= 3"""

FIRST_MOVERS_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE},
f AS (SELECT sourcehashtag, username, min(date) AS first_post FROM clean
      WHERE username IS NOT NULL AND date IS NOT NULL GROUP BY sourcehashtag, username)
SELECT sourcehashtag, rank::INTEGER AS rank, username, first_post FROM (
  SELECT *, row_number() OVER (PARTITION BY sourcehashtag ORDER BY first_post, username) AS rank FROM f)
WHERE rank <= 10"""

CLIENT_SOURCE_MIX_SQL = """WITH c AS (
  SELECT sourcehashtag,
    CASE WHEN regexp_matches(source, '(?s)>.*?</a>') THEN regexp_extract(source, '(?s)>(.*?)</a>', 1)
         ELSE source END AS client
  FROM post_dumps)
SELECT sourcehashtag, client, count(*)::BIGINT AS posts,
  count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY sourcehashtag) AS share
FROM c GROUP BY sourcehashtag, client"""

LANGUAGE_MIX_SQL = """SELECT sourcehashtag, lang, count(*)::BIGINT AS posts,
  count(DISTINCT username)::BIGINT AS accounts,
  count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY sourcehashtag) AS share
FROM post_dumps GROUP BY sourcehashtag, lang"""

HOURLY_TREND_VOLUME_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE}
SELECT sourcehashtag, date_trunc('hour', date) AS hour, count(*)::BIGINT AS posts,
  count(DISTINCT username)::BIGINT AS accounts, sum(likeCount)::BIGINT AS likes,
  sum(retweetCount)::BIGINT AS retweets
FROM clean WHERE date IS NOT NULL GROUP BY sourcehashtag, date_trunc('hour', date)"""

DAILY_TREND_ACTIVITY_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE}
SELECT sourcehashtag, CAST(date AS DATE) AS day, count(*)::BIGINT AS posts,
  count(DISTINCT username)::BIGINT AS usernames, count(DISTINCT "user")::BIGINT AS user_ids,
  sum(likeCount)::BIGINT AS likes, sum(retweetCount)::BIGINT AS retweets,
  count(*) FILTER (WHERE likeCount < retweetCount)::BIGINT AS retweet_heavy_posts
FROM clean WHERE date IS NOT NULL GROUP BY sourcehashtag, CAST(date AS DATE)"""

POSTING_BURST_MINUTES_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE},
m AS (SELECT sourcehashtag, date_trunc('minute', date) AS minute, count(*) AS posts,
        count(DISTINCT username) AS accounts
      FROM clean WHERE date IS NOT NULL GROUP BY sourcehashtag, date_trunc('minute', date)),
med AS (SELECT sourcehashtag, median(posts)::DOUBLE AS median_posts FROM m GROUP BY sourcehashtag)
SELECT m.sourcehashtag, minute, posts::BIGINT AS posts, median_posts, accounts::BIGINT AS accounts
FROM m JOIN med USING (sourcehashtag)
WHERE posts >= 10 * median_posts AND posts >= 20"""

RETWEET_LIKE_BALANCE_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE},
b AS (SELECT sourcehashtag, CASE
        WHEN likeCount = 0 AND retweetCount = 0 THEN 'none'
        WHEN retweetCount > likeCount THEN 'more_retweets'
        WHEN retweetCount = likeCount THEN 'equal'
        ELSE 'more_likes' END AS bucket FROM clean)
SELECT sourcehashtag, bucket, count(*)::BIGINT AS posts,
  count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY sourcehashtag) AS share
FROM b GROUP BY sourcehashtag, bucket"""

ENGAGEMENT_PERCENTILES_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE},
r AS (SELECT sourcehashtag, likeCount, retweetCount,
        row_number() OVER (PARTITION BY sourcehashtag ORDER BY likeCount) AS rl,
        row_number() OVER (PARTITION BY sourcehashtag ORDER BY retweetCount) AS rr,
        count(*) OVER (PARTITION BY sourcehashtag) AS n FROM clean)
SELECT sourcehashtag,
  min(likeCount) FILTER (WHERE rl * 100 >= n * 50) AS likes_p50,
  min(likeCount) FILTER (WHERE rl * 100 >= n * 90) AS likes_p90,
  min(retweetCount) FILTER (WHERE rr * 100 >= n * 50) AS retweets_p50,
  min(retweetCount) FILTER (WHERE rr * 100 >= n * 90) AS retweets_p90,
  max(likeCount) AS likes_max
FROM r GROUP BY sourcehashtag"""

REPLY_QUOTE_SHARE_SQL = """SELECT sourcehashtag, count(*)::BIGINT AS posts,
  count(inReplyToTweetId)::BIGINT AS replies, count(quotedTweet)::BIGINT AS quotes,
  count(inReplyToTweetId) * 100.0 / count(*) AS reply_percentage,
  count(quotedTweet) * 100.0 / count(*) AS quote_percentage
FROM post_dumps GROUP BY sourcehashtag"""

MOST_QUOTED_POSTS_SQL = r"""WITH q AS (
  SELECT sourcehashtag, username, TRY_CAST(regexp_extract(quotedTweet, '/status/(\d+)$', 1) AS BIGINT) AS target
  FROM post_dumps WHERE regexp_matches(quotedTweet, '/status/\d+$')),
p AS (SELECT sourcehashtag, target, count(*)::BIGINT AS quotes, count(DISTINCT username)::BIGINT AS quoting_accounts
      FROM q GROUP BY sourcehashtag, target)
SELECT sourcehashtag, rank::INTEGER AS rank, target, quotes, quoting_accounts FROM (
  SELECT *, row_number() OVER (PARTITION BY sourcehashtag ORDER BY quotes DESC, target ASC NULLS FIRST) AS rank FROM p)
WHERE rank <= 10"""

MENTION_COUNTS_SQL = r"""WITH m AS (
  SELECT sourcehashtag, username,
    unnest(regexp_extract_all(content, '(?:^|[^\pL\p{Nd}_])@([A-Za-z0-9_]+)', 1)) AS h
  FROM post_dumps)
SELECT sourcehashtag, lower(h) AS handle, count(*)::BIGINT AS mentions,
  count(DISTINCT username)::BIGINT AS accounts
FROM m GROUP BY sourcehashtag, lower(h)"""

LINK_DOMAIN_COUNTS_SQL = r"""WITH r AS (
  SELECT row_number() OVER () AS rid, sourcehashtag, username,
    regexp_extract_all(content, '(?i)https?://[^ \t\n\r\f\v]*', 0) AS links
  FROM post_dumps),
l AS (SELECT rid, sourcehashtag, username, lower(regexp_extract(unnest(links), '(?i)^https?://([^/:?#]*)', 1)) AS domain FROM r)
SELECT sourcehashtag, domain, count(*)::BIGINT AS links, count(DISTINCT rid)::BIGINT AS posts,
  count(DISTINCT username)::BIGINT AS accounts
FROM l GROUP BY sourcehashtag, domain"""

SYNCHRONIZED_COPY_POSTS_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE},
c AS (SELECT sourcehashtag, content, username, date FROM clean
      WHERE content IS NOT NULL AND username IS NOT NULL AND date IS NOT NULL),
s AS (SELECT a.sourcehashtag, a.content, a.date, count(DISTINCT b.username) AS n
      FROM c a JOIN c b ON a.sourcehashtag = b.sourcehashtag AND a.content = b.content
        AND b.date >= a.date AND b.date <= a.date + INTERVAL 60 SECOND
      GROUP BY a.sourcehashtag, a.content, a.date),
peak AS (SELECT sourcehashtag, content, max(n) AS m FROM s GROUP BY sourcehashtag, content)
SELECT peak.sourcehashtag, peak.content, peak.m::BIGINT AS max_accounts_60s,
  min(c.date) AS first_post, count(DISTINCT c.username)::BIGINT AS accounts
FROM peak JOIN c USING (sourcehashtag, content)
WHERE peak.m >= 3 GROUP BY peak.sourcehashtag, peak.content, peak.m"""

TREND_DISTINCTIVE_WORDS_SQL = f"""WITH {SQL_CLEAN_POSTS_CTE},
p AS (SELECT sourcehashtag, list_distinct(string_split_regex(content, '[ \\t\\n\\r\\f\\v]')) AS words FROM clean WHERE content IS NOT NULL),
t AS (SELECT sourcehashtag, count(*) AS n FROM p GROUP BY sourcehashtag),
c AS (SELECT sourcehashtag, word, count(*) AS posts FROM (SELECT sourcehashtag, unnest(words) AS word FROM p)
      WHERE NOT regexp_matches(word, '^(#|@|https?://)') AND word <> '' GROUP BY sourcehashtag, word),
s AS (SELECT sourcehashtag, word, posts, posts / n AS share,
        coalesce((sum(posts) OVER (PARTITION BY word) - posts) / nullif((SELECT sum(n) FROM t) - n, 0), 0) AS other_share
      FROM c JOIN t USING (sourcehashtag))
SELECT * FROM (
  SELECT sourcehashtag, row_number() OVER (PARTITION BY sourcehashtag ORDER BY share - other_share DESC, word) AS rank,
    word, posts, share, other_share FROM s) WHERE rank <= 20"""
