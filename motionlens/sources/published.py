"""Lasting names for stage tables and models: what an earlier job finished, later jobs find.

A job writes into a folder of its own and publishes that folder under a name once it is complete and checked. Readers
get the newest publication, so they never see a half-written table, and a run that fails changes nothing for them.
Names belong to a landing folder and lie below the cluster's shared folder. Earlier versions stay where they are, for
readers still at work; whoever runs the cluster decides when to remove them.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.sources.tables import shared_dir

_ENTRY = "published long, path string"


class Published:
    """The published tables and models made from one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
        self.home = f"{shared_dir(spark)}/motionlens/published/{name}"

    def publish(self, name: str, path: str) -> None:
        """Make the finished folder `path` what readers of `name` see. One small file is added, in one step."""
        self.spark.createDataFrame([(time.time_ns(), path)], _ENTRY).coalesce(1).write.mode("append").parquet(f"{self.home}/{name}")

    def path(self, name: str) -> str:
        """Where the newest publication of `name` lies."""
        try:
            newest = self.spark.read.schema(_ENTRY).parquet(f"{self.home}/{name}").agg(F.max_by("path", F.struct("published", "path"))).first()[0]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        if newest is None:
            raise LookupError(f"nothing is published as {name!r}")
        return newest

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
