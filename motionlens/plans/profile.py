"""Profiling job over the clean readings, before clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.operators import features as feat
from motionlens.operators import profiling
from motionlens.plans import ingest
from motionlens.plans import sqlparts as sql
from motionlens.plans.stages import Run
from motionlens.schema import CHANNELS, LABEL, SUBJECT

_CLEAN = f"WITH clean AS ({ingest.CLEAN_READINGS_SQL}) "
_CTES = "WITH " + sql.feature_ctes(ingest.CLEAN_READINGS_SQL) + " "

# Reference SQL (DuckDB) of the profiling reports.
DESCRIBE_CHANNELS_SQL = _CLEAN + " UNION ALL ".join(
    f"SELECT '{c}' AS channel, count({c}) AS n, avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM clean"
    for c in CHANNELS
)
LABEL_DISTRIBUTION_SQL = _CLEAN + "SELECT activity, count(*) AS rows, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct FROM clean GROUP BY activity"
SUBJECT_DISTRIBUTION_SQL = _CLEAN + "SELECT subject, count(*) AS rows FROM clean GROUP BY subject ORDER BY subject"
LABEL_SUBJECT_CROSSTAB_SQL = _CLEAN + (
    "SELECT a.activity, s.subject, count(c.row_id) AS rows FROM (SELECT DISTINCT activity FROM clean) a "
    "CROSS JOIN (SELECT DISTINCT subject FROM clean) s LEFT JOIN clean c ON c.activity = a.activity AND c.subject = s.subject "
    "GROUP BY a.activity, s.subject"
)
IQR_OUTLIER_SUMMARY_SQL = _CTES + " UNION ALL ".join(
    f"SELECT '{c}' AS channel, any_value(lo_{c}) AS lo, any_value(hi_{c}) AS hi, "
    f"count(*) FILTER (WHERE {c} < lo_{c} OR {c} > hi_{c}) AS outliers, "
    f"round(100.0 * count(*) FILTER (WHERE {c} < lo_{c} OR {c} > hi_{c}) / count(*), 2) AS pct FROM clean, b"
    for c in CHANNELS
)
CORRELATION_MATRIX_SQL = _CLEAN + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, "
    + (f"CASE WHEN var_samp({a}) > 0 THEN 1.0 END" if a == b else f"CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN corr({a}, {b}) END")
    + " AS r FROM clean"
    for a in CHANNELS
    for b in CHANNELS
)


def describe_channels(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_channels(ingest.clean_readings(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.label_distribution(ingest.clean_readings(spark, folder))


def subject_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.subject_counts(ingest.clean_readings(spark, folder)).orderBy(SUBJECT)


def iqr_outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    clean = Run(spark, folder, "profile").store(ingest.clean_readings(spark, folder), "raw")
    fences = {c: v[2:] for c, v in feat.iqr_fences(clean, CHANNELS).items()}
    return profiling.outlier_summary(clean, fences)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_matrix(ingest.clean_readings(spark, folder))


def label_subject_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    # Activities are few, subjects grow with the data: spread the activity, keep subjects as rows.
    long = profiling.crosstab_long(ingest.clean_readings(spark, folder), SUBJECT, LABEL)
    return long.select(LABEL, SUBJECT, "rows")


def profile_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole profiling job: every report stored in the run folder; returns the channel statistics
    joined with each channel's outlier counts."""
    run = Run(spark, folder, "profile")
    clean = run.store(ingest.clean_readings(spark, folder), "raw")
    stats = run.report(profiling.describe_channels(clean), "describe_channels")
    run.report(profiling.label_distribution(clean), "label_distribution")
    run.report(profiling.subject_counts(clean), "subject_distribution")
    fences = {c: v[2:] for c, v in feat.iqr_fences(clean, CHANNELS).items()}
    outliers = run.report(profiling.outlier_summary(clean, fences), "iqr_outlier_summary")
    run.report(profiling.correlation_matrix(clean), "correlation_matrix")
    run.report(profiling.crosstab_long(clean, SUBJECT, LABEL), "label_subject_crosstab")
    return stats.join(outliers.select("channel", "lo", "hi", "outliers", F.col("pct").alias("outlier_pct")), "channel")
