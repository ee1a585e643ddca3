"""Plan checks: every batch job stays on the JVM (no Python UDF evaluation), never forms a
Cartesian product, and never runs a window over one partition. (The streaming jobs run
their own checks; one of them keeps per-post state in a pandas function by design.)"""

import inspect
import re

import pytest

# The pair list of every trend with every other comes from the per-trend size table (one
# row per trend), so its nested-loop join is bounded by the number of trends squared.
NESTED_LOOP_ALLOWED = {"all_pairs_audience_overlap"}

# A window whose specification starts with an ordering has no partition keys.
GLOBAL_WINDOW = re.compile(r"windowspecdefinition\([^,()]+ (?:ASC|DESC)")


def jobs_of(modules):
    """Name and function of every job of some modules."""
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                yield name, fn


def test_global_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert GLOBAL_WINDOW.search(df._jdf.queryExecution().executedPlan().toString())
