"""Schemas of the post archive, the collector's batches and the cleaned posts.

Every reader in the package declares its schema instead of inferring it: inference costs a
pass over the data and silently changes types when a file happens to hold only NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 30 raw archive columns, in the archive's own order. The leftover pandas index column
# is stored under the plain name `unnamed_0`.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("unnamed_0", "bigint"),
    ("card", "string"),
    ("cashtags", "string"),
    ("content", "string"),
    ("conversationId", "bigint"),
    ("coordinates", "string"),
    ("date", "string"),
    ("hashtags", "string"),
    ("id", "bigint"),
    ("inReplyToTweetId", "string"),
    ("inReplyToUser", "string"),
    ("json", "string"),
    ("lang", "string"),
    ("likeCount", "bigint"),
    ("links", "string"),
    ("mentionedUsers", "string"),
    ("place", "string"),
    ("quoteCount", "bigint"),
    ("quotedTweet", "string"),
    ("rawContent", "string"),
    ("renderedContent", "string"),
    ("replyCount", "bigint"),
    ("retweetCount", "bigint"),
    ("retweetedTweet", "string"),
    ("source", "string"),
    ("user", "string"),
    ("username", "string"),
    ("vibe", "string"),
    ("viewCount", "string"),
    ("sourcehashtag", "string"),
]

_TYPES = {"bigint": LongType(), "string": StringType()}

RAW_SCHEMA = StructType([StructField(name, _TYPES[t], True) for name, t in RAW_COLUMNS])
RAW_NAMES = [name for name, _ in RAW_COLUMNS]

# The engagement counters that cleaning fills with 0.
COUNT_COLUMNS = ["likeCount", "quoteCount", "replyCount", "retweetCount"]

# Columns that cleaning drops because no analysis reads them.
DROPPED_COLUMNS = [
    "unnamed_0", "card", "cashtags", "coordinates", "inReplyToTweetId", "inReplyToUser",
    "json", "links", "mentionedUsers", "quotedTweet", "rawContent", "renderedContent",
    "retweetedTweet", "source", "viewCount", "place", "vibe",
]

# The cleaned post table, column order as stored.
CLEAN_SCHEMA = StructType([
    StructField("content", StringType()),
    StructField("conversationId", LongType()),
    StructField("date", TimestampType()),
    StructField("hashtags", StringType()),
    StructField("id", LongType()),
    StructField("lang", StringType()),
    StructField("likeCount", LongType()),
    StructField("quoteCount", LongType()),
    StructField("replyCount", LongType()),
    StructField("retweetCount", LongType()),
    StructField("user", StringType()),
    StructField("username", StringType()),
    StructField("sourcehashtag", StringType()),
    StructField("tokens", ArrayType(StringType())),
])
CLEAN_NAMES = [f.name for f in CLEAN_SCHEMA.fields]

# The collector's nested author object.
USER_STRUCT = StructType([
    StructField("id", LongType()),
    StructField("username", StringType()),
    StructField("displayname", StringType()),
    StructField("created", TimestampType()),
    StructField("followersCount", LongType()),
    StructField("friendsCount", LongType()),
    StructField("statusesCount", LongType()),
    StructField("verified", BooleanType()),
])

# One row per post per fetch, as the collector writes its batch files: the 28 collected
# fields with native types, plus the batch file name and the fetch time.
BATCH_SCHEMA = StructType([
    StructField("batch_file", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("card", StringType()),
    StructField("cashtags", ArrayType(StringType())),
    StructField("content", StringType()),
    StructField("conversationId", LongType()),
    StructField("coordinates", StructType([
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
    ])),
    StructField("date", LongType()),
    StructField("hashtags", ArrayType(StringType())),
    StructField("id", LongType()),
    StructField("inReplyToTweetId", LongType()),
    StructField("inReplyToUser", StringType()),
    StructField("json", StringType()),
    StructField("lang", StringType()),
    StructField("likeCount", LongType()),
    StructField("links", ArrayType(StringType())),
    StructField("mentionedUsers", ArrayType(StringType())),
    StructField("place", StructType([
        StructField("fullName", StringType()),
        StructField("country", StringType()),
        StructField("countryCode", StringType()),
    ])),
    StructField("quoteCount", LongType()),
    StructField("quotedTweet", LongType()),
    StructField("rawContent", StringType()),
    StructField("renderedContent", StringType()),
    StructField("replyCount", LongType()),
    StructField("retweetCount", LongType()),
    StructField("retweetedTweet", LongType()),
    StructField("source", StringType()),
    StructField("user", USER_STRUCT),
    StructField("username", StringType()),
    StructField("vibe", StringType()),
    StructField("viewCount", LongType()),
])

# The 28 fields a collector record carries (the raw columns minus the index and the label).
COLLECTED_NAMES = [n for n in RAW_NAMES if n not in ("unnamed_0", "sourcehashtag")]

MANIFEST_SCHEMA = StructType([
    StructField("sourcehashtag", StringType()),
    StructField("path", StringType()),
    StructField("search_query", StringType()),
    StructField("since", TimestampType()),
    StructField("until", TimestampType()),
    StructField("exclude_replies", BooleanType()),
    StructField("topic", StringType()),
])

PAIRS_SCHEMA = StructType([
    StructField("trend_a", StringType()),
    StructField("trend_b", StringType()),
    StructField("topic", StringType()),
])

REVIEWS_SCHEMA = StructType([
    StructField("review_id", LongType()),
    StructField("username", StringType()),
    StructField("user", StringType()),
    StructField("sourcehashtag", StringType()),
    StructField("reviewed_at", TimestampType()),
    StructField("verdict", StringType()),
    StructField("is_coordinated", IntegerType()),
    StructField("reviewer", StringType()),
    StructField("notes", StringType()),
])

# Metric names of the per-trend metrics table, exactly as the archive's reports label them.
METRIC_LIKES = "sum_of_likes_likes"
METRIC_QUOTES = "sum_of_quotes_quotes"
METRIC_REPLIES = "sum_of_replies_replies"
METRIC_RETWEETS = "sum_of_retweets_retweets"
METRIC_DISTINCT_USERS = "distinct_users"
METRIC_AVG_RETWEETS = "avg_retweets_per_account"
METRIC_TOTAL = "total_tweets"
METRIC_RETWEET_HEAVY = "less_likes_than_retweets"
METRIC_GAP = "avg_time_diff"
METRIC_DUPLICATES = "duplicates"
METRIC_DUPLICATE_SHARE = "percentage of duplicate tweets in total tweets"

TABLE_SCHEMAS = {
    "post_dumps": RAW_SCHEMA,
    "scrape_batches": BATCH_SCHEMA,
    "trend_manifest": MANIFEST_SCHEMA,
    "trend_pairs": PAIRS_SCHEMA,
    "account_reviews": REVIEWS_SCHEMA,
}
