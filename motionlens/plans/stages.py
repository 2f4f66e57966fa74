"""A run of a job: its landed inputs and the stage tables it writes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from motionlens.sources.published import Published
from motionlens.sources.tables import new_run_dir, read_table

log = logging.getLogger("motionlens")


class Run:
    """Reads landed tables from `folder`; writes stage tables into its own new run folder."""

    def __init__(self, spark: SparkSession, folder: str, job: str):
        self.spark = spark
        self.folder = folder
        self.job = job
        self._dir: str | None = None

    @property
    def dir(self) -> str:
        if self._dir is None:
            self._dir = new_run_dir(self.spark, self.job)
        return self._dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def store(self, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
        """Overwrite stage table `name` of this run (schema included) and scan it back."""
        path = self.path(name)
        df.write.mode("overwrite").format(fmt).save(path)
        return self.spark.read.format(fmt).load(path)

    def read(self, name: str) -> DataFrame:
        """A stage table that this run has stored."""
        return self.spark.read.parquet(self.path(name))

    def publish(self, *names: str) -> None:
        """Make finished stage tables or models of this run what later jobs find under their names."""
        for name in names:
            Published(self.spark, self.folder).publish(name, self.path(name))

    def report(self, df: DataFrame, name: str) -> DataFrame:
        """Store a report table of this run and log its size and place."""
        stored = self.store(df, f"reports/{name}")
        log.info("%s/%s: %d rows in %s", self.job, name, stored.count(), self.path(f"reports/{name}"))
        return stored
