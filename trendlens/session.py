"""Where jobs keep their checkpoints and output.

Jobs that persist data write under the session's `spark.checkpoint.dir`, which on a cluster
names shared storage. Only a local session may leave it unset; then the warehouse directory serves.
The setting is read from the session, never overridden.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job `name` (not created here)."""
    return f"{work_root(spark)}/trendlens/{name}-{uuid.uuid4().hex}"


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote earlier in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` write to the shared work folder when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{work_root(spark)}/trendlens/rdd-checkpoints"
    sc.setCheckpointDir(path)
    return path


