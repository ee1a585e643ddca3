"""Incremental jobs give the batch answer when stopped and restarted part-way.

The input is the archive dealt into several files in random order; each run sees some more of them and
resumes from the checkpoint and store of the run before.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from oracle import assert_same, duck
from trendlens.plans import batches as pb
from trendlens.schema import TABLE_SCHEMAS
from trendlens.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_incremental_ingest_survives_an_interrupted_run(spark):
    folder = sf_dir("sf0.01")
    arrived = tables.scrape_batches(spark, folder)
    manifest = tables.trend_manifest(spark, folder)
    table = tempfile.mkdtemp(prefix="ingest-")
    assert pb.ingest_batch_files(spark, arrived, manifest, table, max_files=100) == 100
    # A run that recorded its intent and wrote its rows but stopped before committing.
    pending = arrived.groupBy("batch_file").agg(F.min("fetched_at").alias("arrived_at"))
    done = spark.read.parquet(f"{table}/_intents").select("batch_file")
    pending.join(done, "batch_file", "left_anti").orderBy("arrived_at", "batch_file").limit(50).withColumn(
        "run", F.lit(2)).write.mode("append").parquet(f"{table}/_intents")
    while pb.ingest_batch_files(spark, arrived, manifest, table, max_files=200) > 0:
        pass
    got = pb.read_ingested(spark, table).groupBy("batch_file").count()
    want = arrived.groupBy("batch_file").count()
    assert _rows(got) == _rows(want)


def test_upsert_merge_per_file_equals_all_at_once_and_is_idempotent(spark):
    batches = tables.scrape_batches(spark, sf_dir("sf0.01"))
    files = [r[0] for r in batches.groupBy("batch_file").agg(F.min("fetched_at").alias("t"))
             .orderBy("t").limit(12).collect()]
    some = batches.where(F.col("batch_file").isin(files))
    one_go = pb.upsert_current_posts(spark, tempfile.mkdtemp(prefix="upsert-"), some)
    stepwise = tempfile.mkdtemp(prefix="upsert-")
    for f in files:
        pb.upsert_current_posts(spark, stepwise, some.where(F.col("batch_file") == f))
    again = pb.upsert_current_posts(spark, stepwise, some.where(F.col("batch_file") == files[0]))
    assert _rows(again) == _rows(one_go)
