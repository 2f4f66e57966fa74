"""Whole jobs: detectors on the landed readings, saved models in a process of their own, rejects and documents."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import numpy as np
import pytest
from conftest import assert_matches, duck, folder


from motionlens.plans import  features, monitoring, profile, scoring
from motionlens.plans.stages import Run

LOAD = """
import sys
from pyspark.sql import SparkSession
{imports}
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
({result}).write.parquet(sys.argv[2])
"""


def elsewhere(spark, tmp_path, imports, result, *args):
    """Run code in a fresh Python process and read back what it wrote."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = LOAD.format(imports=imports, result=result)
    subprocess.run([sys.executable, "-c", code, f"{tmp_path}/shared", f"{tmp_path}/out", *args], check=True, cwd=root, env=os.environ | {"PYTHONPATH": root}, timeout=600)
    return spark.read.parquet(f"{tmp_path}/out")


def test_saved_preprocessing_works_in_another_process(spark, tmp_path):
    built = features.build(spark, folder("sf0.001"))
    got = elsewhere(spark, tmp_path, "from motionlens.plans.features import apply_saved", "apply_saved(spark, sys.argv[3], sys.argv[4])", built.run.path("preprocessing"), built.run.path("raw"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, built.features.collect()))
    assert_matches(features.feature_model_roundtrip(spark, folder("sf0.001")), duck(folder("sf0.001")), features.BUILD_FEATURES_SQL)


def test_profile_joins_statistics_and_outliers(spark):
    f = folder("sf0.001")
    got = {r["channel"]: r for r in profile.profile_readings(spark, f).collect()}
    stats = {r["channel"]: r for r in profile.describe_channels(spark, f).collect()}
    outliers = {r["channel"]: r for r in profile.iqr_outlier_summary(spark, f).collect()}
    assert len(got) == 12
    assert all(r["n"] == stats[c]["n"] and r["outliers"] == outliers[c]["outliers"] for c, r in got.items())


def test_scored_readings_and_rejects_are_all_readings(spark):
    run = Run(spark, folder("odd"), "scoring")
    scored, rejected = scoring.score_run(run)
    ids = lambda df, c: sorted(r[0] for r in df.select(c).collect())
    assert rejected.count() and ids(scored.select("row_id").union(rejected.select("row_id")), "row_id") == ids(run.table("sensor_readings").select("reading_id").distinct(), "reading_id")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_monitoring_reports_match_sql(spark, name):
    f = folder(name)
    assert_matches(monitoring.reconcile_legacy(spark, f), duck(f), monitoring.RECONCILE_LEGACY_SQL)
    assert_matches(monitoring.model_drift(spark, f), duck(f), monitoring.MODEL_DRIFT_SQL)


def test_agreement_equals_the_definition(spark):
    f = folder("sf0.001")
    labels = {r["row_id"]: r["activity"] for r in features.build_features(spark, f).select("row_id", "activity").collect()}
    pairs = lambda values: sum(n * (n - 1) / 2 for n in np.unique(np.array(values), return_counts=True, axis=0)[1])
    found = monitoring.activity_agreement(spark, f).collect()
    assert len(found) == 6
    for r in found[:2]:
        clusters = {c["row_id"]: c["cluster"] for c in monitoring.clusters.assign_clusters(spark, f, r["model_id"]).collect()}
        both = [(clusters[i], labels[i]) for i in labels]
        s, a, b, total = pairs(both), pairs([c for c, _ in both]), pairs([v for _, v in both]), len(both) * (len(both) - 1) / 2
        top = sum(max(both.count((c, v)) for v in set(labels.values())) for c in set(clusters.values()))
        assert (r["readings"], r["purity"]) == (len(both), pytest.approx(top / len(both)))
        assert r["adjusted_rand"] == pytest.approx((s - a * b / total) / ((a + b) / 2 - a * b / total))


def test_explanations_name_the_largest_deviations(spark):
    f = folder("sf0.001")
    rows = {r["row_id"]: r for r in features.build_features(spark, f).collect()}
    flags = {r["row_id"]: r for r in scoring.flag_anomalies(spark, f).collect()}
    names = features.FEATURES
    got = {}
    for r in monitoring.explain_anomalies(spark, f).orderBy("row_id", "rank").collect():
        got.setdefault(r["row_id"], []).append(r)
    assert set(got) == {i for i, r in flags.items() if r["is_anomaly"]}
    for i in list(got)[:20]:
        x = np.array([[rows[j][c] for c in names] for j, r in flags.items() if r["cluster"] == flags[i]["cluster"]])
        off = (np.array([rows[i][c] for c in names]) - x.mean(0)) / np.where(np.ptp(x, axis=0) > 0, x.std(0), np.inf)
        assert [abs(r["deviation"]) for r in got[i]] == pytest.approx(sorted(abs(off))[::-1][:3])
        assert all(r["deviation"] == pytest.approx(off[names.index(r["feature"])]) for r in got[i])
