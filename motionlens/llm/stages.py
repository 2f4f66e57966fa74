"""Intermediate tables: written to the shared folder and scanned back, which cuts lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motionlens.sources.tables import new_run_dir


class Scratch:
    """Tables of one run of an operator, below the cluster's shared folder."""

    def __init__(self, df: DataFrame, job: str):
        self.spark = df.sparkSession
        self.dir = new_run_dir(self.spark, job)
        self.made = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` once; later plans read it, also after executors were lost."""
        self.made += 1
        path = f"{self.dir}/{self.made}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
