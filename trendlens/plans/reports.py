"""The whole batch job: trend dumps in, the three result tables out."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import duplicates as d
from trendlens.operators import metrics as m
from trendlens.plans.cleaning import run_clean_posts_store
from trendlens.sources.posts import load_trends
from trendlens.sources.sinks import write_results


def run_results_from_dumps(
    spark: SparkSession,
    manifest: Iterable[tuple[str, str]],
    output_dir: str,
    multi_line: bool = False,
    csv: bool = False,
) -> dict[str, DataFrame]:
    """Load one dump per (path, trend), clean the posts and overwrite the result tables.

    Dumps can't be column-pruned, so they are parsed and cleaned once into a Parquet store partitioned
    by trend (`output_dir/clean_posts`), from which each result reads only the columns it needs. Returns
    `trend_metrics`, `duplicate_texts` and `duplicate_posters`, read back from `output_dir`.
    """
    posts = run_clean_posts_store(spark, load_trends(spark, manifest, multi_line, csv), f"{output_dir.rstrip('/')}/clean_posts")
    results = {
        "trend_metrics": m.trend_metrics(posts),
        "duplicate_texts": d.duplicate_texts(posts),
        "duplicate_posters": d.duplicate_posters(posts),
    }
    return {name: spark.read.parquet(path) for name, path in write_results(results, output_dir).items()}


def stacked_results(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The three result tables in one: table_name, sourcehashtag, item (metric, text or username), value."""
    columns = {"trend_metrics": ("metric", "value"), "duplicate_texts": ("content", "count"), "duplicate_posters": ("username", "count")}
    parts = [
        tables[name].select(F.lit(name).alias("table_name"), "sourcehashtag", F.col(item).alias("item"), F.col(value).cast("double").alias("value"))
        for name, (item, value) in columns.items()
    ]
    return reduce(DataFrame.unionByName, parts)
