"""Choosing k from the sweep-run log: hand-computed cases and DuckDB comparisons."""

from __future__ import annotations

import pytest
from conftest import assert_matches, duck, folder
from motionlens.plans import runs

# Six logged runs of one sweep, with the costs and silhouettes of the dashboard's example.
MOCK_RUNS = [
    (1, 1, "KMeans", 2, 0.25, 5_000_000.0, "euclidean"),
    (2, 1, "KMeans", 3, 0.24, 4_000_000.0, "euclidean"),
    (3, 1, "KMeans", 5, 0.28, 2_500_000.0, "euclidean"),
    (4, 1, "KMeans", 7, 0.22, 2_200_000.0, "euclidean"),
    (5, 1, "BisectingKMeans", 5, 0.26, None, "euclidean"),
    (6, 1, "GaussianMixture", 5, 0.22, None, "euclidean"),
]
SCHEMA = "run_id long, sweep_id long, algo string, k int, silhouette double, wssse double, metric string"


@pytest.fixture
def mock_runs(spark):
    return spark.createDataFrame(MOCK_RUNS, SCHEMA)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_run_views_match_sql(spark, sf):
    f = folder(sf)
    con = duck(f)
    assert_matches(runs.elbow_k(spark, f), con, runs.ELBOW_K_SQL)
    assert_matches(runs.best_silhouette_k(spark, f), con, runs.BEST_SILHOUETTE_K_SQL)
    assert_matches(runs.filter_runs(spark, f), con, runs.FILTER_RUNS_SQL)
    assert_matches(runs.best_run(spark, f), con, runs.BEST_RUN_SQL)
    assert_matches(runs.run_leaderboard(spark, f), con, runs.RUN_LEADERBOARD_SQL)


def test_curves_are_ordered(spark):
    curves = runs.run_curves(spark, folder("sf0.01")).collect()
    for c in curves:
        ks = [p["k"] for p in c["silhouette_curve"]]
        assert ks == sorted(ks)
        if c["algo"] == "KMeans":
            assert all(p["wssse"] is not None for p in c["wssse_curve"])
        else:
            assert c["wssse_curve"] is None
