"""Continuous ingest of current uploads with the batch job's cleaning rules.

Upload files landing in a folder are read as a file stream, typed exactly as the batch ingest,
and deduplicated by reading id with streaming state that has no watermark: a re-delivered copy is
recognised however late it lands, and a reading recorded weeks before upload is still ingested.
Rows go to one exactly-once file sink partitioned by outcome ('accepted' or 'rejected'), so a stop
at any point and a restart from the checkpoint neither loses nor repeats a reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from motionlens.schema import CHANNELS, LABEL, ROW_ID, SUBJECT
from motionlens.sources.readings import type_current

OUTCOME = "outcome"
REASONS = "reasons"
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep deduplication state in RocksDB (larger than memory) unless a provider is already set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_PROVIDER)


def landed_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing)


def cleaned(stream: DataFrame) -> DataFrame:
    """Typed current readings, one per reading id, with their outcome and, when rejected, the reasons. Only the ids
    are kept as state, since copies of a reading are equal."""
    values = F.array(*(F.col(c).cast("double") for c in CHANNELS))
    unusable = lambda v: F.isnan(v) | (F.abs(v) == float("inf"))
    stream = stream.withColumns({"_missing": F.exists(values, lambda v: v.isNull()), "_unusable": F.exists(values, lambda v: F.coalesce(unusable(v), F.lit(False)))})
    typed = type_current(stream, ["firmware", "_missing", "_unusable"]).dropDuplicates([ROW_ID]).drop("source")
    faults = {"missing_channel": F.col("_missing"), "non_finite_channel": F.col("_unusable"), "bad_activity": F.col(LABEL).isNull(), "missing_subject": F.col(SUBJECT).isNull()}
    reasons = F.array_compact(F.array(*(F.when(fault, reason) for reason, fault in faults.items())))
    typed = typed.withColumn(REASONS, reasons).drop("_missing", "_unusable")
    return typed.withColumn(OUTCOME, F.when(F.size(REASONS) == 0, F.lit("accepted")).otherwise(F.lit("rejected")))


def start(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start (or resume from `checkpoint`) the ingest stream from `landing` into `sink`."""
    use_disk_backed_state(spark)
    writer = (
        cleaned(landed_stream(spark, landing, schema, files_per_batch))
        .writeStream.format("parquet")
        .partitionBy(OUTCOME)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def read_accepted(spark: SparkSession, sink: str) -> DataFrame:
    """Committed clean readings of the ingest stream (the sink's log decides what is committed)."""
    return spark.read.parquet(sink).filter(F.col(OUTCOME) == "accepted").drop(OUTCOME, REASONS, "firmware")


def read_rejected(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rejected readings, with their firmware and reasons."""
    return spark.read.parquet(sink).filter(F.col(OUTCOME) == "rejected").drop(OUTCOME)


def rejects_report(rejected: DataFrame) -> DataFrame:
    """Rejected readings per firmware and reason; a reading with several reasons counts under each."""
    return rejected.select("firmware", F.explode(REASONS).alias("reason")).groupBy("firmware", "reason").agg(F.count("*").alias("readings"))
