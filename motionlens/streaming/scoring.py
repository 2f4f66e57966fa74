"""Continuous scoring of landed readings against a stored model.

The stream is deduplicated by reading id with watermark-free state, so re-delivered copies are
scored once however late they arrive; each micro-batch is scored by the same projection as the
batch job and written, with its rejects, to folders named by batch id. A replayed batch after a
restart overwrites its own folders, so results are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from motionlens.operators import scoring
from motionlens.plans.scoring import readings_to_score
from motionlens.sources.models import StoredModel
from motionlens.streaming.ingest import landed_stream, use_disk_backed_state


def start(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    model: StoredModel,
    sink: str,
    rejects: str,
    checkpoint: str,
    threshold: float | None = None,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    use_disk_backed_state(spark)
    readings = readings_to_score(landed_stream(spark, landing, schema, files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok, bad = scoring.split_scorable(batch)
        scoring.score(ok, model, threshold).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
        batch.unpersist()

    writer = readings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_scored(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch_id")
