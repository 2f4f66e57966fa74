"""Scoring readings against stored models, and the distance-ratio anomaly views built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.functions.parsing import finite
from motionlens.functions.rounding import percent
from motionlens.operators import anomaly, quality, scoring
from motionlens.operators.quantiles import approx_quantiles, exact_quantiles
from motionlens.plans import features, ingest
from motionlens.plans import sqlparts as sql
from motionlens.plans.stages import Run
from motionlens.schema import CHANNELS, CLUSTER, FEATURES, LABEL, MAGNITUDES, ROW_ID, SUBJECT
from motionlens.sources.models import StoredModel, load_models, pick_model
from motionlens.sources.readings import READING_KEY
from motionlens.sources.tables import read_table

CLIPPED = ", ".join(f"least(greatest({c}, lo_{c}), hi_{c}) AS {c}" for c in CHANNELS)
RAW_DISTANCE = sql.squared_sum([(f"mg.{c}", f"cw.c_{c}") for c in FEATURES])
_FLAGGED = (
    f"WITH clean AS ({ingest.CLEAN_READINGS_SQL}), fw AS ({sql.active_fences_wide()}), cw AS ({sql.active_centroids_wide()}), "
    f"cl AS (SELECT row_id, activity, subject, {CLIPPED} FROM clean, fw), mg AS (SELECT *, {sql.magnitudes_select()} FROM cl), "
    f"d AS (SELECT mg.row_id, cw.cluster_id, sqrt({RAW_DISTANCE}) AS dist FROM mg, cw), "
    "s AS (SELECT row_id, min(dist) AS dmin, max(dist) AS dmax FROM d GROUP BY row_id), "
    "n AS (SELECT row_id, cluster_id FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY dist, cluster_id) AS rn FROM d) WHERE rn = 1), "
    "rt AS (SELECT s.row_id, n.cluster_id AS cluster, least(dmin / (dmax + 1e-9), 1.0) AS ratio FROM s JOIN n USING (row_id)), "
    "t AS (SELECT quantile_cont(ratio, 0.95) AS thr FROM rt), "
    "fl AS (SELECT c.row_id, c.activity, c.subject, rt.cluster, rt.ratio AS anomaly_score, rt.ratio > t.thr AS is_anomaly "
    "FROM clean c JOIN rt USING (row_id), t) "
)

_MAG_MAP = "MAP {" + ", ".join(f"'{m}': round({m}, 6)" for m in MAGNITUDES) + "}"
_ACTIVE_MODEL = "(SELECT model_id FROM cluster_models WHERE status = 'active')"
_FINITE_ALL = " AND ".join(f"isfinite({c})" for c in CHANNELS)

# Reference SQL (DuckDB) of scoring the landed readings against the active stored model.
SCORE_READINGS_SQL = (
    f"WITH sc AS (SELECT DISTINCT reading_id AS row_id, {sql.channel_list()} FROM sensor_readings WHERE {_FINITE_ALL}), "
    f"fw AS ({sql.active_fences_wide()}), cw AS ({sql.active_centroids_wide()}), "
    f"cl AS (SELECT row_id, {CLIPPED} FROM sc, fw), mg AS (SELECT *, {sql.magnitudes_select()} FROM cl), "
    f"d AS (SELECT mg.row_id, cw.cluster_id, sqrt({RAW_DISTANCE}) AS dist FROM mg, cw), "
    "s AS (SELECT row_id, min(dist) AS dmin, max(dist) AS dmax, "
    "map_from_entries(list({'k': CAST(cluster_id AS VARCHAR), 'v': round(dist, 6)} ORDER BY cluster_id)) AS distances FROM d GROUP BY row_id), "
    "n AS (SELECT row_id, cluster_id FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY dist, cluster_id) AS rn FROM d) WHERE rn = 1) "
    f"SELECT s.row_id, {_ACTIVE_MODEL} AS model_id, n.cluster_id AS cluster, round(least(dmin / (dmax + 1e-9), 1.0), 4) AS anomaly_score, "
    f"least(dmin / (dmax + 1e-9), 1.0) > (SELECT combined_threshold FROM cluster_models WHERE status = 'active') AS is_anomaly, "
    f"s.distances, {_MAG_MAP} AS magnitudes FROM s JOIN n USING (row_id) JOIN mg USING (row_id)"
)

# Reference SQL of the stored models compared on the clean readings.
ALL_FENCES = "SELECT model_id, " + ", ".join(
    f"max(lo) FILTER (WHERE channel = '{c}') AS lo_{c}, max(hi) FILTER (WHERE channel = '{c}') AS hi_{c}" for c in CHANNELS
) + " FROM model_fences GROUP BY model_id"
ALL_CENTRES = "SELECT model_id, cluster_id, " + ", ".join(
    f"max(mean_value) FILTER (WHERE feature = '{c}') AS c_{c}" for c in FEATURES
) + " FROM model_centroids GROUP BY model_id, cluster_id"
COMPARE_MODELS_SQL = (
    f"WITH clean AS ({ingest.CLEAN_READINGS_SQL}), fw AS ({ALL_FENCES}), cw AS ({ALL_CENTRES}), "
    f"cl AS (SELECT fw.model_id, clean.row_id, {CLIPPED} FROM clean, fw), mg AS (SELECT *, {sql.magnitudes_select()} FROM cl), "
    f"d AS (SELECT mg.model_id, mg.row_id, cw.cluster_id, sqrt({RAW_DISTANCE}) AS dist FROM mg JOIN cw USING (model_id)), "
    "n AS (SELECT model_id, row_id, cluster_id, dist AS dmin FROM (SELECT *, row_number() OVER (PARTITION BY model_id, row_id ORDER BY dist, cluster_id) AS rn FROM d) WHERE rn = 1), "
    "x AS (SELECT model_id, row_id, max(dist) AS dmax FROM d GROUP BY model_id, row_id), "
    "agg AS (SELECT n.model_id, count(*) AS rows, avg(dmin) AS mean_min_distance, "
    "count(*) FILTER (WHERE least(dmin / (dmax + 1e-9), 1.0) > m.combined_threshold) AS flagged, CAST(count(DISTINCT cluster_id) AS INTEGER) AS clusters_used "
    "FROM n JOIN x USING (model_id, row_id) JOIN cluster_models m USING (model_id) GROUP BY n.model_id) "
    "SELECT m.model_id, m.algo, m.k, m.status, agg.rows, agg.mean_min_distance, agg.flagged, agg.clusters_used FROM agg JOIN cluster_models m USING (model_id)"
)

# Reference SQL (DuckDB) of the distance-ratio flags under the active stored model, and their reports.
FLAG_ANOMALIES_SQL = _FLAGGED + "SELECT * FROM fl"
ANOMALY_SUMMARY_SQL = _FLAGGED + (
    "SELECT count(*) AS rows, count(*) FILTER (WHERE is_anomaly) AS total_anomalies, "
    "round(100.0 * count(*) FILTER (WHERE is_anomaly) / count(*), 2) AS pct FROM fl"
)
ANOMALY_SEVERITY_SQL = _FLAGGED + (
    "SELECT row_id, anomaly_score, CASE WHEN anomaly_score > 0.8 THEN 'high' WHEN anomaly_score > 0.6 THEN 'medium' ELSE 'low' END AS band, "
    "CAST(round(anomaly_score * 100.0) AS INTEGER) AS pct FROM fl WHERE is_anomaly"
)
FILTER_ANOMALIES_SQL = _FLAGGED + (
    "SELECT row_id, activity, subject, cluster, anomaly_score, count(*) OVER () AS total_anomalies, count(*) OVER () AS matched "
    "FROM fl WHERE is_anomaly"
)
TOP_ANOMALIES_SQL = (
    "WITH " + sql.feature_ctes(ingest.CLEAN_READINGS_SQL) + ", " + _FLAGGED.split("WITH clean AS (" + ingest.CLEAN_READINGS_SQL + "), ", 1)[1]
    + f"SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, row_id) AS INTEGER) AS rank, row_id, fl.activity, fl.subject, cluster, anomaly_score, "
    + ", ".join(f"m.{c}" for c in FEATURES)
    + " FROM fl JOIN m USING (row_id) WHERE is_anomaly ORDER BY anomaly_score DESC, row_id LIMIT 500"
)
PAGE_ANOMALIES_SQL = _FLAGGED + (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY anomaly_score DESC, row_id) AS position, row_id, activity, subject, cluster, "
    "anomaly_score, count(*) OVER () AS total_anomalies FROM fl WHERE is_anomaly) WHERE position <= 50"
)


def readings_to_score(raw: DataFrame, *more: str) -> DataFrame:
    """Landed current readings, one row per reading id, channels with non-finite values as null; `more` names
    further columns to keep."""
    typed = raw.select(F.col(READING_KEY).alias(ROW_ID), *more, *[finite(F.col(c)).alias(c) for c in CHANNELS])
    return quality.one_per_reading(typed)


def score_table(df: DataFrame, model: StoredModel, threshold: float | None = None) -> tuple[DataFrame, DataFrame]:
    """(scored readings, rejected readings with a missing or non-finite channel)."""
    ok, rejected = scoring.split_scorable(df)
    return scoring.score(ok, model, threshold), rejected


def score_readings(spark: SparkSession, folder: str, model_id: int | None = None, threshold: float | None = None, models: str | None = None) -> DataFrame:
    """Every scorable landed reading scored against a stored model (default: the active one); readings with a
    missing or non-finite channel are written to the run's rejects table. `models` names a folder with other model
    tables than the landed ones, such as those that a retraining has published."""
    return score_run(Run(spark, folder, "scoring"), model_id, threshold, models)[0]


def score_run(run: Run, model_id: int | None = None, threshold: float | None = None, models: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(scored readings, stored rejects). The deduplicated readings are stored once for both."""
    model = pick_model(load_models(run.spark, models or run.folder), model_id)
    readings = run.store(readings_to_score(run.table("sensor_readings")), "readings")
    scored, rejected = score_table(readings, model, threshold)
    return scored, run.store(rejected, "rejects")


def ratios(spark: SparkSession, folder: str, model: StoredModel, clean: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Clean readings with nearest cluster, nearest distance and unrounded distance ratio; `keep` names further
    columns to carry along."""
    clean = ingest.clean_readings(spark, folder) if clean is None else clean
    scored = scoring.score_raw(clean.select(ROW_ID, LABEL, SUBJECT, *keep, *CHANNELS), model)
    return scored.select(
        ROW_ID, LABEL, SUBJECT, F.col("cluster").cast("int").alias(CLUSTER), F.col("ratio").alias("anomaly_score"), "d_min", *keep
    )


def ratio_threshold(scored: DataFrame, p: float = 0.95) -> float:
    return exact_quantiles(scored, ["anomaly_score"], [p])["anomaly_score"][0]


def flagged(
    spark: SparkSession, folder: str, model_id: int | None = None, run: Run | None = None, clean: DataFrame | None = None, keep: Sequence[str] = ()
) -> tuple[DataFrame, float, StoredModel]:
    """Clean readings scored by the distance-ratio rule and flagged strictly above the ratio's 95th
    percentile; stored once in the run folder, since several reports read it."""
    run = run or Run(spark, folder, "anomalies")
    model = pick_model(load_models(spark, folder), model_id)
    scored = run.store(ratios(spark, folder, model, clean, keep), "ratios")
    thr = ratio_threshold(scored)
    out = scored.select(ROW_ID, LABEL, SUBJECT, CLUSTER, "anomaly_score", (F.col("anomaly_score") > F.lit(thr)).alias("is_anomaly"), *keep)
    return run.store(out, "flagged"), thr, model


def flag_anomalies(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    return flagged(spark, folder, model_id)[0]


def anomaly_summary(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    flags = flagged(spark, folder, model_id)[0]
    agg = flags.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anomaly").alias("total_anomalies"))
    return agg.select("rows", "total_anomalies", percent(F.col("total_anomalies"), F.col("rows")).alias("pct"))


def anomaly_thresholds_approx(spark: SparkSession, folder: str, model_id: int | None = None, relative_error: float = 0.001) -> DataFrame:
    model = pick_model(load_models(spark, folder), model_id)
    thr = approx_quantiles(ratios(spark, folder, model), ["anomaly_score"], [0.95], relative_error)["anomaly_score"][0]
    return spark.createDataFrame([(int(model.model_id), float(thr))], "model_id bigint, ratio_threshold double")


def top_anomalies(spark: SparkSession, folder: str, model_id: int | None = None, n: int = 500) -> DataFrame:
    """The n highest-scoring flagged readings (ties by lower row id) with their clipped features,
    exported with the total flagged count as a JSON document."""
    run = Run(spark, folder, "anomalies")
    clean = features.clean_stage(spark, folder, run)
    flags, _, _ = flagged(spark, folder, model_id, run, clean)
    built = features.build(spark, folder, run=run, clean=clean)
    top = flags.filter("is_anomaly").orderBy(F.desc("anomaly_score"), F.asc(ROW_ID)).limit(n)
    top = top.withColumn("rank", F.row_number().over(_top_order()).cast("int"))
    feats = built.features.select(ROW_ID, *FEATURES)
    records = top.join(feats, ROW_ID).select("rank", ROW_ID, LABEL, SUBJECT, CLUSTER, "anomaly_score", *FEATURES)
    stored = run.store(records, "top_anomalies")
    total = flags.filter("is_anomaly").count()
    doc = stored.agg(
        F.to_json(
            F.struct(
                F.lit(total).alias("total_anomalies"),
                F.sort_array(F.collect_list(F.struct(*stored.columns))).alias("records"),
            )
        ).alias("value")
    )
    doc.coalesce(1).write.mode("overwrite").text(run.path("artifacts/anomalies"))
    return stored


def _top_order():
    from pyspark.sql import Window

    # Ranks only the already-limited top rows.
    return Window.orderBy(F.desc("anomaly_score"), F.asc(ROW_ID))


def _anomalies_with_counts(spark, folder, model_id, cluster, activity, min_score):
    flags = flagged(spark, folder, model_id)[0]
    anomalies = flags.filter("is_anomaly").select(ROW_ID, LABEL, SUBJECT, CLUSTER, "anomaly_score")
    cond = F.lit(True)
    if cluster is not None:
        cond = cond & (F.col(CLUSTER) == F.lit(int(cluster)))
    if activity is not None:
        cond = cond & (F.col(LABEL) == F.lit(int(activity)))
    if min_score:
        cond = cond & (F.col("anomaly_score") >= F.lit(float(min_score)))
    matched = anomalies.filter(cond)
    counts = anomalies.agg(F.count(F.lit(1)).alias("t"), F.count_if(cond).alias("m")).first()
    return matched, int(counts["t"]), int(counts["m"])


def filter_anomalies(
    spark: SparkSession, folder: str, model_id: int | None = None, cluster: int | None = None, activity: int | None = None, min_score: float = 0.0
) -> DataFrame:
    """Anomalies matching the optional filters, with the unfiltered and matched counts on each row."""
    if not 0.0 <= min_score <= 1.0:
        raise ValueError("min_score must lie in [0, 1]")
    matched, total, m = _anomalies_with_counts(spark, folder, model_id, cluster, activity, min_score)
    return matched.select("*", F.lit(total).cast("bigint").alias("total_anomalies"), F.lit(m).cast("bigint").alias("matched"))


def page_anomalies(
    spark: SparkSession,
    folder: str,
    page: int = 1,
    page_size: int = 50,
    model_id: int | None = None,
    cluster: int | None = None,
    activity: int | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """One page of the matching anomalies by score (then row id), positions from 1."""
    if page < 1 or not 1 <= page_size <= 200:
        raise ValueError("page >= 1 and page_size in 1..200")
    matched, total, _ = _anomalies_with_counts(spark, folder, model_id, cluster, activity, min_score)
    start = (page - 1) * page_size
    rows = matched.orderBy(F.desc("anomaly_score"), F.asc(ROW_ID)).offset(start).limit(page_size)
    return rows.select(
        (F.row_number().over(_top_order()) + F.lit(start)).cast("bigint").alias("position"),
        ROW_ID,
        LABEL,
        SUBJECT,
        CLUSTER,
        "anomaly_score",
        F.lit(total).cast("bigint").alias("total_anomalies"),
    )


def anomaly_severity(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Each anomaly banded high (> 0.8), medium (> 0.6) or low, and its score as a whole percent."""
    anomalies = flagged(spark, folder, model_id)[0].filter("is_anomaly")
    s = F.col("anomaly_score")
    return anomalies.select(
        ROW_ID,
        "anomaly_score",
        anomaly.severity_band(s).alias("band"),
        anomaly.score_percent(s).alias("pct"),
    )


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored model applied to the clean readings in one pass: mean nearest distance, flagged
    readings (ratio above the model's combined threshold) and centroids in use."""
    models = [m for m in load_models(spark, folder).values() if m.centroids]
    clean = ingest.clean_readings(spark, folder).select(ROW_ID, *CHANNELS)
    staged = clean
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, m in enumerate(models):
        p = f"m{i}_"
        staged = scoring.with_model_distances(staged, m, p)
        staged = staged.withColumns(scoring.distance_summary(m, p))
        aggs += [
            F.avg(f"{p}d_min").alias(f"{p}mean"),
            F.count_if(F.col(f"{p}ratio") > F.lit(float(m.combined_threshold))).alias(f"{p}flagged"),
            F.size(F.collect_set(f"{p}cluster")).alias(f"{p}used"),
        ]
    row = staged.agg(*aggs)
    entries = [
        F.struct(
            F.lit(int(m.model_id)).cast("bigint").alias("model_id"),
            F.lit(m.algo).alias("algo"),
            F.lit(int(m.k)).alias("k"),
            F.lit(m.status).alias("status"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col(f"m{i}_mean").alias("mean_min_distance"),
            F.col(f"m{i}_flagged").cast("bigint").alias("flagged"),
            F.col(f"m{i}_used").cast("int").alias("clusters_used"),
        )
        for i, m in enumerate(models)
    ]
    return row.select(F.inline(F.array(*entries)))
