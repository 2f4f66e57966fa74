"""Shared k-means passes, published tables, and training with promotion."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import folder
from pyspark.ml import PipelineModel
from test_jobs import elsewhere

from motionlens.operators import quality
from motionlens.plans import features, ingest, scoring, training
from motionlens.plans.stages import Run
from motionlens.sources.published import Published


def blobs(spark, centres, n=300, spread=0.02):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(c, spread, (n, 2)) for c in centres])
    return spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "row_id long, scaled array<double>").repartition(4), x


def test_readers_keep_the_old_table_until_a_new_one_has_passed(spark, tmp_path):
    small = f"{tmp_path}/landing"
    for t in ("sensor_readings", "legacy_readings"):
        spark.read.parquet(f"{folder('sf0.001')}/{t}.parquet").write.parquet(f"{small}/{t}.parquet")
    found = Published(spark, small)
    with pytest.raises(LookupError):
        found.path("raw")
    first = ingest.ingest(spark, small, 0)
    assert found.table("raw").count() == first.count()
    spark.read.parquet(f"{folder('sf0.001')}/legacy_readings.parquet").limit(5).write.mode("overwrite").parquet(f"{small}/legacy_readings.parquet")
    with pytest.raises(quality.ValidationError):
        ingest.ingest(spark, small, 10**9)
    assert found.table("raw").count() == first.count()
    second = ingest.ingest(spark, small, 0)
    assert found.table("raw").count() == second.count() < first.count()
    assert features.build_features(spark, small).count() == found.table("features").count()
    assert PipelineModel.load(found.path("preprocessing"))


def test_only_a_strictly_better_challenger_takes_over():
    old = {1: "active", 2: "retired", 3: "candidate"}
    assert training.promoted(old, {1: 0.2, 3: 0.3}, 3) == {1: "retired", 2: "retired", 3: "active"}
    assert training.promoted(old, {1: 0.2, 3: 0.2}, 3) == old
    assert training.promoted(old, {1: None, 3: None}, 3) == old
    assert training.promoted(old, {1: None, 3: -0.5}, 3)[3] == "active"
    assert training.promoted({3: "candidate"}, {3: 0.1}, 3) == {3: "active"}


def test_a_trained_model_is_compared_elsewhere_and_scores_readings(spark, tmp_path):
    f = folder("sf0.001")
    rows = {r["model_id"]: r for r in training.retrain_and_promote(spark, f, ks=range(2, 6)).collect()}
    [new] = rows.keys() - {r[0] for r in spark.read.parquet(f"{f}/cluster_models.parquet").select("model_id").collect()}
    assert sum(r["status"] == "active" for r in rows.values()) == 1
    models = Published(spark, f).path("models")
    scored = scoring.score_readings(spark, f, model_id=new, models=models)
    assert {r[0] for r in scored.select("model_id").distinct().collect()} == {new}
    trained = models.removesuffix("/models")
    code = "spark.createDataFrame(list(separations(spark, sys.argv[3], int(sys.argv[4]), spark.read.parquet(sys.argv[3] + '/raw').where('later')).items()), 'm long, s double')"
    got = elsewhere(spark, tmp_path, "from motionlens.plans.training import separations", code, trained, str(new))
    assert dict(map(tuple, got.collect())) == pytest.approx({m: r["silhouette"] for m, r in rows.items()})


def test_new_model_scores_later_readings(spark):
    f = folder("odd")
    rows = training.score_with_new_model(spark, f, ks=range(2, 5)).collect()
    raw = Run(spark, f, "x").table("sensor_readings").where("recorded_at >= '2026-06-01'").select("reading_id").distinct().count()
    assert 0 < len(rows) == len({r["row_id"] for r in rows}) <= raw
    for r in rows:
        near = min(r["distances"].values())
        assert r["distances"][str(r["cluster"])] == near
        ratio = near / max(r["distances"].values())
        assert abs(ratio - r["threshold"]) < 1e-5 or r["is_anomaly"] == (ratio > r["threshold"])
