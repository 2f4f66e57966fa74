"""Reports that watch the stored models and the sources over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.operators import clustering, quality, scoring
from motionlens.operators.features import pipeline_parts
from motionlens.plans import clusters, features, ingest
from motionlens.plans import sqlparts as sql
from motionlens.plans.scoring import ALL_CENTRES, ALL_FENCES, CLIPPED, RAW_DISTANCE, flagged, readings_to_score
from motionlens.plans.stages import Run
from motionlens.schema import CHANNELS, CLUSTER, CURRENT_TABLE, FEATURES, LABEL, LEGACY_TABLE, REQUIRED, ROW_ID
from motionlens.sources.models import load_models

DEVIATIONS = 3

# Reference SQL (DuckDB) of the weekly model report.
MODEL_DRIFT_SQL = (
    f"WITH clean AS (SELECT DISTINCT ON (reading_id) reading_id AS row_id, recorded_at, {', '.join(f'{sql.finite(c)} AS {c}' for c in CHANNELS)} FROM sensor_readings), "
    f"fw AS ({ALL_FENCES}), cw AS ({ALL_CENTRES}), "
    f"cl AS (SELECT fw.model_id, row_id, recorded_at, {CLIPPED} FROM clean, fw WHERE {' AND '.join(f'{c} IS NOT NULL' for c in CHANNELS)}), "
    f"mg AS (SELECT *, {sql.magnitudes_select()} FROM cl), "
    f"d AS (SELECT mg.model_id, row_id, recorded_at, sqrt({RAW_DISTANCE}) AS dist FROM mg JOIN cw USING (model_id)), "
    "r AS (SELECT model_id, row_id, any_value(recorded_at) AS recorded, min(dist) AS lo, max(dist) AS hi FROM d GROUP BY model_id, row_id) "
    "SELECT model_id, CAST(date_trunc('week', recorded) AS DATE) AS week_start, count(*) AS readings, "
    "count(*) FILTER (WHERE least(lo / (hi + 1e-9), 1.0) > combined_threshold) AS flagged, "
    "count(*) FILTER (WHERE least(lo / (hi + 1e-9), 1.0) > combined_threshold) / count(*) AS flagged_share, avg(lo) AS mean_min_distance "
    "FROM r JOIN cluster_models USING (model_id) GROUP BY ALL"
)

# Reference SQL of the comparison of both sources.
RECONCILE_LEGACY_SQL = (
    f"WITH l AS ({ingest.COERCE_TYPES_SQL}), c AS (SELECT DISTINCT ON (reading_id) reading_id AS row_id, "
    f"{', '.join(f'{sql.finite(c)} AS {c}' for c in CHANNELS)}, {sql.whole_number('activity')} AS activity, NULLIF(subject, '') AS subject FROM sensor_readings) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS readings, count(*) FILTER (WHERE l.{c} IS NULL) AS missing, "
        f"count(*) FILTER (WHERE l.{c} IS NOT NULL AND c.{c} IS NULL) AS lost, count(*) FILTER (WHERE l.{c} = c.{c}) AS equal, "
        f"count(*) FILTER (WHERE l.{c} <> c.{c}) AS different FROM l LEFT JOIN c USING (row_id)"
        for c in REQUIRED
    )
)


def model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored model and week of recording: readings, the share flagged, and the mean distance to the nearest
    centroid. All models are applied in one pass."""
    run = Run(spark, folder, "drift")
    complete, _ = scoring.split_scorable(readings_to_score(run.table(CURRENT_TABLE), "recorded_at"))
    staged = complete.withColumn("week_start", F.date_trunc("week", "recorded_at").cast("date"))
    models = [m for m in load_models(spark, folder).values() if m.centroids]
    totals = []
    for i, m in enumerate(models):
        p = f"m{i}_"
        staged = scoring.with_model_distances(staged, m, p).withColumns(scoring.distance_summary(m, p))
        staged = staged.drop(*(c for c in staged.columns if c.startswith(f"{p}d_") and c != f"{p}d_min"))
        totals += [F.count_if(F.col(f"{p}ratio") > m.combined_threshold).alias(f"{p}flagged"), F.avg(f"{p}d_min").alias(f"{p}mean")]
    weeks = staged.groupBy("week_start").agg(F.count("*").alias("readings"), *totals)
    rows = [
        F.struct(
            F.lit(int(m.model_id)).cast("bigint").alias("model_id"), "week_start", "readings", F.col(f"m{i}_flagged").alias("flagged"),
            (F.col(f"m{i}_flagged") / F.col("readings")).alias("flagged_share"), F.col(f"m{i}_mean").alias("mean_min_distance"),
        )
        for i, m in enumerate(models)
    ]
    return weeks.select(F.inline(F.array(*rows)))


def explain_anomalies(spark: SparkSession, folder: str, model_id: int | None = None, n: int = DEVIATIONS) -> DataFrame:
    """For every flagged reading, the n features that lie farthest from its cluster's mean, in standard deviations."""
    run = Run(spark, folder, "explain")
    clean = features.clean_stage(spark, folder, run)
    flags, _, _ = flagged(spark, folder, model_id, run, clean)
    rows = features.build(spark, folder, run=run, clean=clean).features.select(ROW_ID, *FEATURES)
    rows = run.store(rows.join(flags.select(ROW_ID, CLUSTER, "is_anomaly"), ROW_ID), "flagged_features")
    spread = lambda f: F.when(F.min(f) < F.max(f), F.stddev_pop(f))
    usual = rows.groupBy(CLUSTER).agg(F.array(*(F.struct(F.avg(f).alias("mean"), spread(f).alias("std")) for f in FEATURES)).alias("usual"))

    def compared(i: int, f: str) -> Column:
        mean, std = F.col("usual")[i]["mean"], F.col("usual")[i]["std"]
        off = F.coalesce((F.col(f) - mean) / std, F.lit(0.0))
        return F.struct((-F.abs(off)).alias("o"), F.lit(i).alias("i"), F.lit(f).alias("feature"), F.col(f).alias("value"), mean.alias("cluster_mean"), off.alias("deviation"))

    found = rows.where("is_anomaly").join(usual, CLUSTER)  # one row per cluster on the right
    ranked = F.slice(F.array_sort(F.array(*(compared(i, f) for i, f in enumerate(FEATURES)))), 1, n)
    return found.select(ROW_ID, F.posexplode(ranked).alias("at", "f")).select(
        ROW_ID, (F.col("at") + 1).alias("rank"), "f.feature", "f.value", "f.cluster_mean", "f.deviation"
    )


def activity_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored model: how well its clusters match the annotated activities, as purity and adjusted Rand index."""
    built = features.build(spark, folder)
    _, scaler = pipeline_parts(built.model)
    models = [m for m in load_models(spark, folder).values() if m.centroids]
    labelled = built.features
    for m in models:
        labelled = clustering.assign_nearest(labelled, clusters.scaled_centres(m, scaler.ranges()), out=f"m{m.model_id}")
    named = F.explode(F.array(*(F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"), F.col(f"m{m.model_id}").alias(CLUSTER)) for m in models)))
    cells = labelled.select(LABEL, named.alias("c")).groupBy("c.model_id", f"c.{CLUSTER}", LABEL).agg(F.count("*").alias("n"))
    pairs = lambda n: F.sum(n.cast("double") * (n - 1) / 2)  # in doubles: whole numbers would overflow
    n = F.col("n")
    by_cluster = cells.groupBy("model_id", CLUSTER).agg(F.sum("n").alias("n"), F.max("n").alias("top"), pairs(n).alias("both"))
    by_activity = cells.groupBy("model_id", LABEL).agg(F.sum("n").alias("n")).groupBy("model_id").agg(pairs(n).alias("b"))
    found = by_cluster.groupBy("model_id").agg(F.sum("n").alias("readings"), F.sum("top").alias("top"), F.sum("both").alias("s"), pairs(n).alias("a"))
    found = found.join(by_activity, "model_id").withColumn("all", F.col("readings").cast("double") * (F.col("readings") - 1) / 2)
    chance = F.try_divide(F.col("a") * F.col("b"), F.col("all"))
    rand = F.coalesce(F.try_divide(F.col("s") - chance, (F.col("a") + F.col("b")) / 2 - chance), F.lit(1.0))
    return found.select("model_id", "readings", (F.col("top") / F.col("readings")).alias("purity"), rand.alias("adjusted_rand"))


def reconcile_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Per required column: how many legacy values the current readings confirm, contradict or lack. Legacy readings
    with a lost or different value are written to the run's `unconfirmed` table."""
    run = Run(spark, folder, "reconcile")
    typed = ingest.typed_sources(spark, folder)
    current = quality.one_per_reading(typed[CURRENT_TABLE]).select(ROW_ID, F.struct(*REQUIRED).alias("current"))
    both = typed[LEGACY_TABLE].select(ROW_ID, *REQUIRED).join(current, ROW_ID, "left")

    def outcome(c: str) -> Column:
        now = F.col("current")[c]
        return F.when(F.col(c).isNull(), "missing").when(now.isNull(), "lost").when(F.col(c) == now, "equal").otherwise("different")

    compared = run.store(both.select("*", F.array(*(outcome(c) for c in REQUIRED)).alias("outcomes")).drop("current"), "compared")
    run.store(compared.where(F.arrays_overlap("outcomes", F.array(F.lit("lost"), F.lit("different")))), "unconfirmed")
    kinds = ("missing", "lost", "equal", "different")
    counts = [
        F.struct(F.lit(c).alias("column_name"), F.count("*").alias("readings"), *(F.count_if(F.col("outcomes")[i] == k).alias(k) for k in kinds))
        for i, c in enumerate(REQUIRED)
    ]
    return compared.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
