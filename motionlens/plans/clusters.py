"""Labelling the clean readings with a stored model, and the cluster reports over that labelling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.operators import clustering, reports, sampling
from motionlens.operators.features import pipeline_parts
from motionlens.plans import features, ingest
from motionlens.plans import sqlparts as sql
from motionlens.schema import CLUSTER, FEATURES, ROW_ID
from motionlens.sources.models import StoredModel, load_models, pick_model

_SCALED_CENTRES = ", ".join(f"CASE WHEN mx_{c} = mn_{c} THEN 0.5 ELSE (c_{c} - mn_{c}) / (mx_{c} - mn_{c}) END AS s_{c}" for c in FEATURES)
_DIST = sql.squared_sum([(f"f.scaled[{i + 1}]", f"cs.s_{c}") for i, c in enumerate(FEATURES)])
_LABELLED = (
    "WITH " + sql.feature_ctes(ingest.CLEAN_READINGS_SQL)
    + f", f AS (SELECT row_id, activity, subject, {sql.features_list()}, {sql.scaled_list()} AS scaled FROM m, r)"
    + f", cw AS ({sql.active_centroids_wide()}), cs AS (SELECT model_id, cluster_id, {_SCALED_CENTRES} FROM cw, r)"
    + f", d AS (SELECT f.row_id, cs.model_id, cs.cluster_id, sqrt({_DIST}) AS dist FROM f, cs)"
    + ", lab AS (SELECT row_id, model_id, cluster_id AS cluster FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY dist, cluster_id) AS rn FROM d) WHERE rn = 1) "
)

# Reference SQL (DuckDB) of the labelling by the active stored model and its reports.
ASSIGN_CLUSTERS_SQL = _LABELLED + "SELECT row_id, model_id, cluster FROM lab"
CLUSTER_SIZES_SQL = _LABELLED + "SELECT cluster, count(*) AS size, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct FROM lab GROUP BY cluster"
CLUSTER_CENTROIDS_SQL = _LABELLED + " UNION ALL ".join(
    f"SELECT cluster, '{c}' AS feature, avg(f.{c}) AS mean_value FROM lab JOIN f USING (row_id) GROUP BY cluster" for c in FEATURES
)
CLUSTER_TOP_LABELS_SQL = _LABELLED + (
    ", n AS (SELECT cluster, activity, count(*) AS rows FROM lab JOIN f USING (row_id) GROUP BY cluster, activity) "
    "SELECT cluster, CAST(rk AS INTEGER) AS rank, activity, rows FROM (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY rows DESC, activity) AS rk FROM n) WHERE rk <= 5"
).replace(") , n AS", "), n AS")
CLUSTER_LABEL_CROSSTAB_SQL = _LABELLED + (
    "SELECT k.cluster, a.activity, count(x.row_id) AS rows FROM (SELECT DISTINCT cluster FROM lab) k "
    "CROSS JOIN (SELECT DISTINCT activity FROM f) a "
    "LEFT JOIN (SELECT lab.cluster, f.activity, f.row_id FROM lab JOIN f USING (row_id)) x ON x.cluster = k.cluster AND x.activity = a.activity "
    "GROUP BY k.cluster, a.activity"
)

_LF = "lab JOIN f USING (row_id)"
_MEANS = ", ".join(f"avg(f.scaled[{i + 1}]) AS m{i}" for i in range(len(FEATURES)))
_SUMS = ", ".join(f"sum(f.scaled[{i + 1}]) AS s{i}" for i in range(len(FEATURES)))
_NORM = " + ".join(f"f.scaled[{i + 1}] * f.scaled[{i + 1}]" for i in range(len(FEATURES)))
_DOT = " + ".join(f"x.v{i} * (c.s{i} / c.n)" for i in range(len(FEATURES)))
_ACTIVE = "(SELECT model_id FROM cluster_models WHERE status = 'active')"

WSSSE_SQL = _LABELLED + (
    f", mu AS (SELECT cluster, {_MEANS} FROM {_LF} GROUP BY cluster) "
    f"SELECT {_ACTIVE} AS model_id, CAST((SELECT count(*) FROM mu) AS INTEGER) AS clusters, "
    f"sum({sql.squared_sum([(f'f.scaled[{i + 1}]', f'mu.m{i}') for i in range(len(FEATURES))])}) AS wssse "
    f"FROM {_LF} JOIN mu USING (cluster)"
).replace(") , mu AS", "), mu AS")
SILHOUETTE_SQUARED_SQL = _LABELLED + (
    f", cst AS (SELECT cluster, count(*) AS n, {_SUMS}, sum({_NORM}) AS q FROM {_LF} GROUP BY cluster)"
    f", x AS (SELECT row_id, cluster AS own, {', '.join(f'f.scaled[{i + 1}] AS v{i}' for i in range(len(FEATURES)))}, {_NORM} AS nrm FROM {_LF})"
    f", pd AS (SELECT x.row_id, x.own, c.cluster, c.n, x.nrm - 2.0 * ({_DOT}) + c.q / c.n AS dc FROM x, cst c)"
    ", sa AS (SELECT row_id, dc, n FROM pd WHERE cluster = own), sb AS (SELECT row_id, min(dc) AS bm FROM pd WHERE cluster <> own GROUP BY row_id) "
    f"SELECT {_ACTIVE} AS model_id, CASE WHEN (SELECT count(*) FROM cst) < 2 THEN NULL ELSE avg(CASE WHEN sa.n = 1 OR greatest(sa.dc, sb.bm) = 0 "
    "THEN 0.0 ELSE (sb.bm - sa.dc) / greatest(sa.dc, sb.bm) END) END AS silhouette FROM sa JOIN sb USING (row_id)"
).replace(") , cst AS", "), cst AS")


@dataclass
class Labelling:
    features: DataFrame
    labelled: DataFrame
    model: StoredModel
    build: features.FeatureResult


def scaled_centres(model: StoredModel, ranges: list[tuple[str, float, float]]) -> dict[int, list[float]]:
    """A stored model's raw-unit centroids scaled like the rows (0.5 for a constant feature)."""
    out = {}
    for cid, centre in model.centroids.items():
        out[cid] = [0.5 if hi == lo else (c - lo) / (hi - lo) for c, (_, lo, hi) in zip(centre, ranges, strict=True)]
    return out


def label_with_stored_model(spark: SparkSession, folder: str, model_id: int | None = None) -> Labelling:
    """Clean feature rows, each labelled with the nearest scaled centroid of a stored model."""
    built = features.build(spark, folder)
    model = pick_model(load_models(spark, folder), model_id)
    _, scaler = pipeline_parts(built.model)
    labelled = clustering.assign_nearest(built.features, scaled_centres(model, scaler.ranges()))
    return Labelling(built.features, labelled, model, built)


def assign_clusters(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    lab = label_with_stored_model(spark, folder, model_id)
    return lab.labelled.select(ROW_ID, F.lit(int(lab.model.model_id)).cast("bigint").alias("model_id"), CLUSTER)


def wssse(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    lab = label_with_stored_model(spark, folder, model_id)
    n, w = clustering.wssse(lab.labelled)
    return spark.createDataFrame([(int(lab.model.model_id), n, w)], "model_id bigint, clusters int, wssse double")


def silhouette_squared(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    lab = label_with_stored_model(spark, folder, model_id)
    s = clustering.silhouette_squared(lab.labelled)
    return spark.createDataFrame([(int(lab.model.model_id), s)], "model_id bigint, silhouette double")


def silhouette_euclidean(spark: SparkSession, folder: str, model_id: int | None = None, n: int = 5000, seed: int = 42) -> DataFrame:
    lab = label_with_stored_model(spark, folder, model_id)
    sample = sampling.fixed_size_sample(lab.labelled, n, seed)
    rows, s = clustering.silhouette_euclidean(sample)
    return spark.createDataFrame([(int(lab.model.model_id), rows, s)], "model_id bigint, sample_rows bigint, silhouette double")


def cluster_sizes(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    return reports.cluster_sizes(label_with_stored_model(spark, folder, model_id).labelled)


def cluster_centroids(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    return reports.cluster_means(label_with_stored_model(spark, folder, model_id).labelled)


def cluster_top_labels(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    return reports.cluster_top_labels(label_with_stored_model(spark, folder, model_id).labelled)


def cluster_profiles(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Nested profiles, also exported as one JSON document keyed by cluster id."""
    from motionlens.sources import artifacts

    lab = label_with_stored_model(spark, folder, model_id)
    profiles = lab.build.run.store(reports.cluster_profiles(lab.labelled), "cluster_profiles")
    artifacts.write_keyed_document(profiles, "cluster_id", lab.build.run.path("artifacts/cluster_stats"))
    return profiles


def cluster_label_crosstab(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    return reports.cluster_label_crosstab(label_with_stored_model(spark, folder, model_id).labelled)
