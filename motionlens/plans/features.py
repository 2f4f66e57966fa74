"""Feature job: fences, clipping, magnitudes and scaling over the clean readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.functions.vectors import norm3
from motionlens.operators import features as feat
from motionlens.operators import quality
from motionlens.plans import ingest
from motionlens.plans import sqlparts as sql
from motionlens.plans.stages import Run
from motionlens.schema import CHANNELS, FEATURES, LABEL, MAGNITUDES, ROW_ID, SCALED, SENSOR_AXES, SUBJECT

FEATURE_COLUMNS = [ROW_ID, LABEL, SUBJECT, *FEATURES, SCALED]

_CTES = sql.feature_ctes(ingest.CLEAN_READINGS_SQL)

# Reference SQL (DuckDB) of the feature table.
BUILD_FEATURES_SQL = f"WITH {_CTES} SELECT row_id, activity, subject, {sql.features_list()}, {sql.scaled_list()} AS scaled FROM m, r"

# Reference SQL of the mean magnitudes per activity.
ACTIVITY_INTENSITY_SQL = (
    f"WITH {_CTES} SELECT activity, count(*) AS rows, "
    + ", ".join(f"avg({m}) AS mean_{m}" for m in MAGNITUDES)
    + " FROM m GROUP BY activity"
)

# Reference SQL of the exact fences.
IQR_BOUNDS_SQL = f"WITH {_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS channel, q1_{c} AS q1, q3_{c} AS q3, lo_{c} AS lo, hi_{c} AS hi FROM b" for c in CHANNELS
)

# Reference SQL of the clipped channels, magnitudes, assembled and scaled features.
WINSORIZE_SQL = f"WITH {_CTES} SELECT row_id, {sql.channel_list()} FROM c"
MAGNITUDES_SQL = f"WITH {_CTES} SELECT row_id, {', '.join(MAGNITUDES)} FROM m"
ASSEMBLE_FEATURES_SQL = f"WITH {_CTES} SELECT row_id, [{sql.features_list()}] AS features FROM m"
MINMAX_SCALE_SQL = f"WITH {_CTES} SELECT row_id, {sql.scaled_list()} AS scaled FROM m, r"
BOUNDS_CHECK_SQL = f"WITH {_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS channel, CAST(count(*) FILTER (WHERE {c} < lo_{c} OR {c} > hi_{c}) AS BIGINT) AS violations, "
    f"count(*) FILTER (WHERE {c} < lo_{c} OR {c} > hi_{c}) = 0 AS passed FROM c, b"
    for c in CHANNELS
)


@dataclass
class FeatureResult:
    features: DataFrame
    model: PipelineModel
    fences: dict
    run: Run


def clean_stage(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    """Clean readings written once as this run's raw stage table, so later passes scan Parquet."""
    return run.store(ingest.clean_readings(spark, folder), "raw")


def build(spark: SparkSession, folder: str, method: str = "exact", run: Run | None = None, clean: DataFrame | None = None) -> FeatureResult:
    """Fit the preprocessing on all clean rows, check the fences, store fences, model and features.

    `clean` may pass the run's already stored clean readings; otherwise they are stored first.
    """
    run = run or Run(spark, folder, "features")
    clean = clean_stage(spark, folder, run) if clean is None else clean
    model = feat.feature_pipeline(method).fit(clean)
    clipper, _ = feat.pipeline_parts(model)
    out = model.transform(clean).select(*FEATURE_COLUMNS)
    # Fences and per-feature ranges are stored at full precision with the saved preprocessing.
    model.write().overwrite().save(run.path("preprocessing"))
    stored = run.store(out, "features")
    quality.require_in_bounds(stored, clipper.fences())
    return FeatureResult(stored, model, clipper.fences(), run)


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings clipped to their IQR fences, with magnitudes and the scaled feature array. The checked table and
    the fitted preprocessing replace those that later jobs find."""
    result = build(spark, folder)
    result.run.publish("features", "preprocessing")
    return result.features


def iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated quartiles and fences per channel."""
    clean = clean_stage(spark, folder, Run(spark, folder, "features"))
    return feat.fences_frame(spark, feat.iqr_fences(clean, CHANNELS, "exact"))


def iqr_bounds_approx(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Quartiles and fences per channel from the quantile sketch."""
    clean = ingest.clean_readings(spark, folder)
    return feat.fences_frame(spark, feat.iqr_fences(clean, CHANNELS, "approx", relative_error))


def _clipped(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    run = Run(spark, folder, "features")
    clean = clean_stage(spark, folder, run)
    clipper = feat.FenceClipper(CHANNELS).fit(clean)
    return clipper.transform(clean), clipper.fences()


def winsorize(spark: SparkSession, folder: str) -> DataFrame:
    """Every channel clipped to its exact fences; no row dropped."""
    clipped, _ = _clipped(spark, folder)
    return clipped.select(ROW_ID, *CHANNELS)


def bounds_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the fences per channel after clipping (expected zero)."""
    clipped, fences = _clipped(spark, folder)
    return quality.bounds_report(clipped, fences)


def magnitudes(spark: SparkSession, folder: str) -> DataFrame:
    """Three-axis magnitude of each sensor from the clipped axes."""
    clipped, _ = _clipped(spark, folder)
    return clipped.select(ROW_ID, *[norm3(*[F.col(a) for a in SENSOR_AXES[m]]).alias(m) for m in MAGNITUDES])


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve clipped channels and four magnitudes as one ordered array."""
    clipped, _ = _clipped(spark, folder)
    with_mags = feat.SensorMagnitudes().transform(clipped)
    return with_mags.select(ROW_ID, F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature scaled to [0, 1] by its minimum and maximum over all clean rows."""
    return build(spark, folder).features.select(ROW_ID, SCALED)


def activity_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and mean sensor magnitudes per activity, after clipping outliers."""
    f = build(spark, folder).features
    return f.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(m).alias(f"mean_{m}") for m in MAGNITUDES]
    )


def feature_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The preprocessing saved by the feature job, loaded back from storage and applied to the stored readings."""
    result = build(spark, folder)
    return apply_saved(spark, result.run.path("preprocessing"), result.run.path("raw"))


def apply_saved(spark: SparkSession, preprocessing: str, readings: str) -> DataFrame:
    """Features of stored readings by saved preprocessing; needs nothing of the session that fitted it."""
    return PipelineModel.load(preprocessing).transform(spark.read.parquet(readings)).select(*FEATURE_COLUMNS)
