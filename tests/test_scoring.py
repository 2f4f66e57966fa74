"""Scoring against a stored model, with distances worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from motionlens.operators import scoring
from motionlens.schema import CHANNELS
from motionlens.sources.models import StoredModel

# Two centroids (twelve channels then four magnitudes) and +/-50 fences on every channel.
CENTRE_0 = [0] * 16
CENTRE_1 = [3] * 12 + [0] * 4


@pytest.fixture
def model():
    return StoredModel(1, "KMeans", 2, "active", -0.1, -0.1, 0.9, {0: CENTRE_0, 1: CENTRE_1}, {c: (-50.0, 50.0) for c in CHANNELS})


def _reading(spark, values):
    return spark.createDataFrame([(7, *map(float, values))], "row_id long, " + ", ".join(f"{c} double" for c in CHANNELS))


def test_sample_reading(spark, model):
    # Each sensor reads (1, 2, 2), of length 3. To centre 0: 4 x 9 + 4 x 9; to centre 1: 4 x (4 + 1 + 1) + 4 x 9.
    r = scoring.score(_reading(spark, [1, 2, 2] * 4), model).first()
    assert r["magnitudes"] == {"al_mag": 3.0, "gl_mag": 3.0, "ar_mag": 3.0, "gr_mag": 3.0}
    assert r["distances"] == {"0": round(math.sqrt(72), 6), "1": round(math.sqrt(60), 6)}
    assert r["cluster"] == 1 and r["anomaly_score"] == round(math.sqrt(60 / 72), 4) and r["is_anomaly"] is True


def test_saturated_reading_is_clipped(spark, model):
    # Channels are cut to 50, so each magnitude is the root of 7,500.
    r = scoring.score(_reading(spark, [9999] * 12), model).first()
    assert r["magnitudes"]["al_mag"] == round(math.sqrt(7500), 6)
    assert r["distances"] == {"0": round(math.sqrt(60_000), 6), "1": round(math.sqrt(12 * 47**2 + 4 * 7500), 6)}


def test_missing_channel_goes_to_rejects(spark, model):
    df = _reading(spark, [1] * 12).withColumn("al_x", F.lit(None).cast("double"))
    ok, bad = scoring.split_scorable(df)
    assert ok.count() == 0 and bad.count() == 1


def test_ties_go_to_the_lowest_cluster(spark):
    centre = [1.0] * 16
    m = StoredModel(2, "KMeans", 2, "active", 0, 0, 0.5, {3: centre, 1: centre}, {c: (-5.0, 5.0) for c in CHANNELS})
    assert scoring.score(_reading(spark, [0] * 12), m).first()["cluster"] == 1


def test_scoring_plan_has_no_shuffle_or_python(spark, model):
    plan = scoring.score(_reading(spark, [0] * 12), model)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
