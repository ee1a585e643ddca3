"""Run one job from the command line and write its result as Parquet.

    python -m trendlens list
    python -m trendlens trend_metrics_report /data/archive --output /data/results/trend_metrics
    python -m trendlens results /data/dumps.csv --output /data/results --format json

`results` runs the whole job from dumps: its second argument is a CSV file with the columns path and
trend, one dump per line.

Runs with whatever master and settings `spark-submit` or the environment provides.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from trendlens.plans.reports import run_results_from_dumps

PLAN_MODULES = [
    "activity", "archive", "audience", "batches", "cleaning", "duplicates", "graph", "hashtags",
    "metrics", "models", "similarity", "streaming",
]


def available_jobs() -> dict:
    """Every public plan function taking (spark, tables_dir)."""
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"trendlens.plans.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fn_name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[fn_name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trendlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the archive tables")
    parser.add_argument("--output", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--format", choices=["jsonl", "json", "csv"], default="jsonl", help="dumps of 'results': JSON Lines, JSON arrays or CSV")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job == "results" and args.tables_dir and args.output:
        spark = SparkSession.builder.appName("trendlens-results").getOrCreate()
        dumps = spark.read.schema("path string, trend string").option("header", True).csv(args.tables_dir).collect()
        run_results_from_dumps(spark, [tuple(d) for d in dumps], args.output, args.format == "json", args.format == "csv")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; try: {sys.argv[0]} list")
    spark = SparkSession.builder.appName(f"trendlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
