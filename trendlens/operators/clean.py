"""Profiling, validation and cleaning of raw archive posts.

`clean_posts` is the one cleaning every analysis starts from. It is a single projection, so
Catalyst fuses it with the scan and with whatever follows, and prunes the columns a query
does not read: a metric that needs only counts never parses text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendlens.functions import normalize_text, parse_post_date, tokenize
from trendlens.schema import CLEAN_NAMES, COUNT_COLUMNS, DROPPED_COLUMNS


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail early when a column is missing.

    A bare `user` in Spark SQL would otherwise resolve to the current login name.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")


def prune_columns(raw: DataFrame) -> DataFrame:
    """Drop the raw columns no analysis reads; absent names are ignored."""
    return raw.drop(*DROPPED_COLUMNS)


def parse_dates(df: DataFrame, col: str = "date") -> DataFrame:
    return df.withColumn(col, parse_post_date(col))


def fill_counts(df: DataFrame) -> DataFrame:
    """NULL engagement counts become 0."""
    return df.fillna(0, subset=[c for c in COUNT_COLUMNS if c in df.columns])


def normalize_content(df: DataFrame, col: str = "content") -> DataFrame:
    return df.withColumn(col, normalize_text(col))


def tokenize_content(df: DataFrame, col: str = "content", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tokenize(col))


def clean_posts(raw: DataFrame) -> DataFrame:
    """The cleaned post table: one row per raw row, none added or removed.

    Dates parsed, NULL counts set to 0, text normalised and tokenised, the 17 unused
    columns dropped.
    """
    require_columns(raw, "content", "date", "user", "username", "sourcehashtag", *COUNT_COLUMNS)
    content = normalize_text("content")
    exprs: dict[str, Column] = {
        "content": content,
        "date": parse_post_date("date"),
        "tokens": tokenize(content),
        **{c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in COUNT_COLUMNS},
    }
    return raw.select(*[exprs.get(n, F.col(n)).alias(n) for n in CLEAN_NAMES])


# Text that reads as the number NaN: any letter case, white space around it ignored.
NAN_TEXT_PATTERN = r"^[ \t\n\r\f\x0B]*[nN][aA][nN][ \t\n\r\f\x0B]*$"


def missing_profile(raw: DataFrame, by: str = "sourcehashtag") -> DataFrame:
    """Per trend, count missing cells of every other column before cleaning.

    Missing means NULL, or for a text column text that reads as the number NaN (any case,
    white space around it ignored). Empty strings and other junk are not missing.
    """
    aggs = []
    for field in raw.schema.fields:
        if field.name == by:
            continue
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, StringType):
            missing = missing | c.rlike(NAN_TEXT_PATTERN)
        aggs.append(F.count_if(missing).alias(field.name))
    return raw.groupBy(by).agg(*aggs)


# Validation rules, checked in this order; the first failed rule names the reason.
VALIDATION_RULES = ["missing_id", "bad_date", "missing_username"]


def validation_reason(raw: DataFrame) -> Column:
    return (
        F.when(F.col("id").isNull(), F.lit("missing_id"))
        .when(parse_post_date("date").isNull(), F.lit("bad_date"))
        .when(F.col("username").isNull(), F.lit("missing_username"))
        .otherwise(F.lit("ok"))
    )


def with_validation(raw: DataFrame) -> DataFrame:
    """Raw rows plus a `reason` column: the first failed rule, or 'ok'."""
    return raw.withColumn("reason", validation_reason(raw))


def validation_summary(validated: DataFrame) -> DataFrame:
    """Rows per (trend, reason)."""
    return validated.groupBy("sourcehashtag", "reason").agg(F.count(F.lit(1)).alias("rows"))
