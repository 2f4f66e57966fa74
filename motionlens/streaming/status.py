"""A live status per wearer: the latest reading with its cluster and score, and counts so far.

Landed readings are scored as in the batch job and counted once, however late a copy arrives. Each wearer's state is one
running aggregate, so neither the order of arrival nor a restart changes it. Every batch writes the wearers it touched
to a folder of its own, which a replayed batch overwrites; readers take each wearer's newest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from motionlens.operators import scoring
from motionlens.plans.scoring import readings_to_score
from motionlens.schema import CLUSTER, ROW_ID, SUBJECT
from motionlens.sources.models import StoredModel
from motionlens.streaming.ingest import landed_stream, use_disk_backed_state

LATEST = [ROW_ID, "recorded_at", CLUSTER, "anomaly_score", "is_anomaly"]


def statuses(scored: DataFrame) -> DataFrame:
    """One row per subject of scored readings: the one recorded last (ties to the higher row id), and counts."""
    latest = F.max_by(F.struct(*LATEST), F.struct("recorded_at", ROW_ID)).alias("latest")
    counts = [F.count("*").alias("readings"), F.count_if("is_anomaly").alias("flagged")]
    return scored.groupBy(SUBJECT).agg(latest, *counts).select(SUBJECT, "latest.*", "readings", "flagged")


def start(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    model: StoredModel,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start (or resume from `checkpoint`) the status stream from `landing`. Readings without a subject or with a
    missing or non-finite channel have no part in it."""
    use_disk_backed_state(spark)
    named = landed_stream(spark, landing, schema, files_per_batch).where(F.col(SUBJECT) != "")
    complete, _ = scoring.split_scorable(readings_to_score(named, SUBJECT, "recorded_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = statuses(scoring.score(complete, model, keep=[SUBJECT, "recorded_at"])).writeStream.outputMode("update")
    writer = writer.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_status(spark: SparkSession, sink: str) -> DataFrame:
    """Every wearer's status after the batches written so far."""
    written = spark.read.parquet(sink)
    row = F.struct(*(c for c in written.columns if c not in (SUBJECT, "batch_id")))
    return written.groupBy(SUBJECT).agg(F.max_by(row, "batch_id").alias("now")).select(SUBJECT, "now.*")
