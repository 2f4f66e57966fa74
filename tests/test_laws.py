"""Laws of the approximate, normalized and exported results."""

from __future__ import annotations

import json

import pytest
from conftest import folder
from motionlens.plans import features, ingest, scoring
from motionlens.schema import CHANNELS
from motionlens.sources.models import load_models, pick_model


def _rank_within(values, v, p, tol):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below - tol * n <= p * n <= at_most + tol * n


def test_approximate_fences_are_within_rank_error(spark):
    f = folder("sf0.01")
    clean = ingest.clean_readings(spark, f).select(*CHANNELS).collect()
    for r in features.iqr_bounds_approx(spark, f).collect():
        values = [row[r["channel"]] for row in clean]
        assert r["q1"] in values and r["q3"] in values
        assert _rank_within(values, r["q1"], 0.25, 0.01) and _rank_within(values, r["q3"], 0.75, 0.01)
        assert r["lo"] == r["q1"] - 1.5 * (r["q3"] - r["q1"])


def test_approximate_ratio_threshold_is_within_rank_error(spark):
    f = folder("sf0.01")
    model = pick_model(load_models(spark, f))
    ratios = [r[0] for r in scoring.ratios(spark, f, model).select("anomaly_score").collect()]
    thr = scoring.anomaly_thresholds_approx(spark, f).first()["ratio_threshold"]
    assert thr in ratios and _rank_within(ratios, thr, 0.95, 0.001)
