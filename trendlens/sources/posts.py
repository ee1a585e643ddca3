"""Reading archive dumps written as JSON, in either dialect, or as CSV.

The analysis dialect stores every field as text (`"date": "2019-02-10 10:00:00+00:00"`,
`"hashtags": "['a', 'b']"`); the collector dialect stores native JSON values (epoch
milliseconds, arrays, nested user objects). Reading both with the declared 30-column schema
matches fields by name, leaves missing fields NULL, and turns any JSON number, array or
object found in a text column into its JSON text, so one cleaning handles both.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from trendlens.functions import list_text
from trendlens.schema import RAW_NAMES, RAW_SCHEMA

# A JSON dump may carry the pandas index under its original header.
_INDEX_HEADER = "Unnamed: 0"


def read_posts(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """Read JSON dumps of posts with the declared raw schema (no inference).

    `multi_line=True` reads files holding one JSON array each; such a file is parsed by a
    single task, so convert large ones to JSON Lines or Parquet once and read those.
    """
    schema = StructType(RAW_SCHEMA.fields + [StructField(_INDEX_HEADER, LongType())])
    df = spark.read.schema(schema).option("multiLine", multi_line).json(path)
    df = df.withColumn("unnamed_0", F.coalesce(F.col("unnamed_0"), F.col(f"`{_INDEX_HEADER}`")))
    return df.withColumn("hashtags", _as_list_text("hashtags")).select(*[F.col(f"`{n}`") for n in RAW_NAMES])


def read_csv_posts(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV dumps of posts with the raw schema; fields are matched by their header.

    A quoted text may hold line breaks, so each file is parsed by a single task; files read together
    share one header. Empty fields are NULL, and so are numbers that can't be read. The column without a
    name is the index. Whole numbers may end in `.0`, as pandas writes them in columns with gaps. Line
    breaks inside texts stay as they are, but where rows end in CR LF, those of texts become LF.
    """
    read = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    fields = {"unnamed_0" if name == _INDEX_HEADER or re.fullmatch(r"_c\d+", name) else name: F.col(f"`{name}`") for name in read.columns}

    def value(name: str, type_: DataType) -> Column:
        text = F.nullif(fields.get(name, F.lit(None)).cast("string"), F.lit(""))
        return text if type_ == StringType() else F.regexp_replace(text, r"\.0+$", "").try_cast(type_)

    return read.select(*[value(f.name, f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def _as_list_text(c: str):
    """A JSON array value read into a text column (any spacing or line breaks) becomes list
    text `['a', 'b']`, the form archive dumps store; other text is unchanged."""
    col = F.col(c)
    parsed = F.from_json(col, "array<string>", {"allowSingleQuotes": "true"})
    return F.when(F.ltrim(col).startswith("["), F.coalesce(list_text(parsed), col)).otherwise(col)


def load_trends(
    spark: SparkSession,
    manifest: Iterable[tuple[str, str]],
    multi_line: bool = False,
    csv: bool = False,
) -> DataFrame:
    """Read one dump per (path, trend label) and stack them, each row labelled with its trend.

    The label of a dump is the manifest's, whatever the file says. An empty manifest gives
    an empty table with the 30 raw columns. Dumps are JSON unless `csv` is set.
    """
    parts = [
        (read_csv_posts(spark, path) if csv else read_posts(spark, path, multi_line)).withColumn("sourcehashtag", F.lit(label))
        for path, label in manifest
    ]
    if not parts:
        return spark.createDataFrame([], RAW_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
