"""Streams over landed upload files: stream results equal batch results across a restart."""

from __future__ import annotations

import math
import tempfile

from conftest import folder
from pyspark.sql import functions as F

from motionlens.plans import ingest, scoring
from motionlens.sources.models import load_models, pick_model
from motionlens.streaming import ingest as ingest_stream
from motionlens.streaming import scoring as scoring_stream
from motionlens.streaming import status as status_stream


def _rows(df, cols):
    return {tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*cols).collect()}


def test_ingest_stream_equals_batch_across_restart(spark):
    src = folder("sf0.001")
    root = tempfile.mkdtemp(prefix="stream-")
    schema = spark.read.parquet(f"{src}/sensor_readings.parquet").schema
    for wave in ([0, 1], [2, 3]):
        for p in wave:
            _land_part(spark, src, root, p, 4)
        q = ingest_stream.start(spark, f"{root}/landing", schema, f"{root}/sink", f"{root}/checkpoint", files_per_batch=1)
        q.awaitTermination()
    got = ingest_stream.read_accepted(spark, f"{root}/sink")
    want = ingest.clean_readings(spark, src).filter("source = 'current'").drop("source")
    assert got.count() == want.count()
    assert _rows(got, want.columns) == _rows(want, want.columns)
    rejected = ingest_stream.read_rejected(spark, f"{root}/sink")
    assert rejected.count() == rejected.select("row_id").distinct().count()


def test_score_stream_equals_batch_across_restart(spark):
    src = folder("sf0.001")
    root = tempfile.mkdtemp(prefix="stream-")
    schema = spark.read.parquet(f"{src}/sensor_readings.parquet").schema
    model = pick_model(load_models(spark, src))
    for wave in ([0, 1], [2, 3]):
        for p in wave:
            _land_part(spark, src, root, p, 4)
        q = scoring_stream.start(spark, f"{root}/landing", schema, model, f"{root}/sink", f"{root}/rejects", f"{root}/checkpoint", files_per_batch=1)
        q.awaitTermination()
    got = scoring_stream.read_scored(spark, f"{root}/sink")
    want = scoring.score_readings(spark, src)
    cols = ["row_id", "cluster", "anomaly_score", "is_anomaly"]
    assert got.count() == want.count()
    assert _rows(got, cols) == _rows(want, cols)


def test_status_depends_neither_on_arrival_order_nor_on_a_restart(spark):
    src = folder("odd")
    schema = spark.read.parquet(f"{src}/sensor_readings.parquet").schema
    model = pick_model(load_models(spark, src))
    found = []
    for waves in ([[0, 1, 2, 3]], [[3], [1, 0, 1], [2]]):  # part 1 is delivered twice, with a stop in between
        root = tempfile.mkdtemp(prefix="stream-")
        for n, wave in enumerate(waves):
            for i, p in enumerate(wave):
                _land_part(spark, src, root, p, 4, f"{n}-{i}")
            q = status_stream.start(spark, f"{root}/landing", schema, model, f"{root}/sink", f"{root}/checkpoint", files_per_batch=2)
            q.awaitTermination()
        found.append({tuple(r) for r in status_stream.read_status(spark, f"{root}/sink").collect()})
    raw = spark.read.parquet(f"{src}/sensor_readings.parquet")
    whose = raw.select(F.col("reading_id").alias("row_id"), "subject", "recorded_at").distinct().where("subject != ''")
    batch = status_stream.statuses(scoring.score_readings(spark, src).join(whose, "row_id"))
    assert found[0] == found[1] == {tuple(r) for r in batch.collect()} and len(found[0]) > 1


def _land_part(spark, src, root, part, parts, name=None):
    raw = spark.read.parquet(f"{src}/sensor_readings.parquet").withColumn("_pos", F.monotonically_increasing_id())
    lo, hi = raw.agg(F.min("_pos"), F.max("_pos")).first()
    width = (hi - lo + parts) // parts
    chunk = raw.filter((F.col("_pos") >= lo + part * width) & (F.col("_pos") < lo + (part + 1) * width)).drop("_pos")
    chunk.coalesce(1).write.parquet(f"{root}/landing/upload-{name or part}")
