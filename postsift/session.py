"""Session helpers: shared work folder and table access.

Jobs that write intermediate tables or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session with
no such setting gets a private temporary folder, so tests and laptops work
without configuration while cluster jobs always use shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and checkpoints."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    local = tempfile.mkdtemp(prefix="postsift-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work folder, one per run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def balanced(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer partitions than cores.

    A file stored as one row group scans as one partition, which would run
    all text work in a single task. Large inputs already split into many
    partitions pass through untouched, so this adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``, spread over the cores."""
    return balanced(spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")))
