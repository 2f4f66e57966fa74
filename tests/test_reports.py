"""Profiling, stored-model labelling, cluster reports and distance-ratio flags against DuckDB."""

from __future__ import annotations

import pytest
from conftest import assert_matches, duck, folder

from motionlens.plans import artifacts, clusters, features, ingest, profile, runs, scoring


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_profiling_matches_sql(spark, sf):
    f = folder(sf)
    con = duck(f)
    assert_matches(profile.describe_channels(spark, f), con, profile.DESCRIBE_CHANNELS_SQL, rel=1e-9)
    assert_matches(profile.label_distribution(spark, f), con, profile.LABEL_DISTRIBUTION_SQL)
    assert_matches(profile.subject_distribution(spark, f), con, profile.SUBJECT_DISTRIBUTION_SQL)
    assert_matches(profile.label_subject_crosstab(spark, f), con, profile.LABEL_SUBJECT_CROSSTAB_SQL)
    assert_matches(profile.iqr_outlier_summary(spark, f), con, profile.IQR_OUTLIER_SUMMARY_SQL)
    assert_matches(profile.correlation_matrix(spark, f), con, profile.CORRELATION_MATRIX_SQL, rel=1e-9)


def test_feature_steps_match_sql(spark):
    f = folder("sf0.001")
    con = duck(f)
    assert_matches(features.iqr_bounds(spark, f), con, features.IQR_BOUNDS_SQL)
    assert_matches(features.winsorize(spark, f), con, features.WINSORIZE_SQL)
    assert_matches(features.magnitudes(spark, f), con, features.MAGNITUDES_SQL)
    assert_matches(features.assemble_features(spark, f), con, features.ASSEMBLE_FEATURES_SQL)
    assert_matches(features.minmax_scale(spark, f), con, features.MINMAX_SCALE_SQL)
    assert_matches(features.bounds_check(spark, f), con, features.BOUNDS_CHECK_SQL)


def test_cluster_reports_match_sql(spark):
    f = folder("sf0.01")
    con = duck(f)
    assert_matches(clusters.assign_clusters(spark, f), con, clusters.ASSIGN_CLUSTERS_SQL)
    assert_matches(clusters.cluster_sizes(spark, f), con, clusters.CLUSTER_SIZES_SQL)
    assert_matches(clusters.cluster_centroids(spark, f), con, clusters.CLUSTER_CENTROIDS_SQL)
    assert_matches(clusters.cluster_top_labels(spark, f), con, clusters.CLUSTER_TOP_LABELS_SQL)
    assert_matches(clusters.cluster_label_crosstab(spark, f), con, clusters.CLUSTER_LABEL_CROSSTAB_SQL)


def test_profiles_are_consistent(spark):
    f = folder("sf0.001")
    profiles = clusters.cluster_profiles(spark, f).collect()
    sizes = {r["cluster"]: r["size"] for r in clusters.cluster_sizes(spark, f).collect()}
    assert {p["cluster_id"]: p["size"] for p in profiles} == sizes
    assert all(p["k"] == len(profiles) and len(p["feature_means"]) == 16 and len(p["top_activities"]) <= 5 for p in profiles)


def test_flags_match_sql(spark):
    f = folder("sf0.01")
    con = duck(f)
    assert_matches(scoring.flag_anomalies(spark, f), con, scoring.FLAG_ANOMALIES_SQL)
    assert_matches(scoring.anomaly_summary(spark, f), con, scoring.ANOMALY_SUMMARY_SQL)
    assert_matches(scoring.anomaly_severity(spark, f), con, scoring.ANOMALY_SEVERITY_SQL)
    assert_matches(scoring.filter_anomalies(spark, f), con, scoring.FILTER_ANOMALIES_SQL)
    assert_matches(scoring.page_anomalies(spark, f), con, scoring.PAGE_ANOMALIES_SQL)


def test_pages_tile_the_result(spark):
    f = folder("sf0.001")
    matched = scoring.filter_anomalies(spark, f).count()
    seen = []
    page = 1
    while True:
        rows = scoring.page_anomalies(spark, f, page=page, page_size=7).collect()
        if not rows:
            break
        seen += [r["position"] for r in rows]
        page += 1
    assert seen == list(range(1, matched + 1))


def test_metrics_and_scoring_match_sql(spark):
    f = folder("sf0.01")
    con = duck(f)
    assert_matches(clusters.wssse(spark, f), con, clusters.WSSSE_SQL, rel=1e-9)
    assert_matches(clusters.silhouette_squared(spark, f), con, clusters.SILHOUETTE_SQUARED_SQL, rel=1e-9)
    assert_matches(scoring.score_readings(spark, f), con, scoring.SCORE_READINGS_SQL)
    assert_matches(scoring.compare_models(spark, f), con, scoring.COMPARE_MODELS_SQL, rel=1e-9)
    assert_matches(scoring.top_anomalies(spark, f), con, scoring.TOP_ANOMALIES_SQL)


def test_small_views_match_sql(spark):
    f = folder("odd")
    con = duck(f)
    assert_matches(artifacts.artifact_roundtrip(spark, f), con, artifacts.ARTIFACT_ROUNDTRIP_SQL, rel=0.0)
    assert_matches(runs.run_curves(spark, f), con, runs.RUN_CURVES_SQL)
    assert_matches(ingest.row_count_check(spark, f), con, ingest.ROW_COUNT_CHECK_SQL)
    assert_matches(ingest.normalize_columns(spark, f), con, ingest.NORMALIZE_COLUMNS_SQL, ordered=True)
