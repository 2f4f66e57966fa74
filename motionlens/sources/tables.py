"""Reading named Parquet tables from a folder, and the shared folder for written stage data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`, where stage tables are written.

    Executors can be lost at any time, so intermediate results are written to this shared folder
    rather than to machine-local storage.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        # A single-machine session without the setting gets a fresh folder of its own.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="motionlens-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/motionlens/{job}-{uuid.uuid4().hex[:12]}"
