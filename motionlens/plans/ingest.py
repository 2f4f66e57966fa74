"""Ingest: landed current and legacy readings to one clean, typed, deduplicated readings table.

Clean readings have one row per reading id: the current upload when one exists (re-delivered copies
count once), else the legacy export row; rows missing any channel, the activity or the subject are
dropped afterwards, without falling back to the other source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.operators import profiling, quality
from motionlens.plans.stages import Run
from motionlens.plans import sqlparts as sql
from motionlens.schema import CHANNELS, CURRENT_TABLE, LEGACY_TABLE, REQUIRED
from motionlens.sources.readings import normalize_column_name, type_current, type_legacy

# Clean rows a full load of the readings (about 1.2 million) is expected to exceed.
DEFAULT_MINIMUM_ROWS = 1_000_000

_CHANNEL_SQL = ", ".join(f"{sql.finite(c)} AS {c}" for c in CHANNELS)
_LEGACY_SQL = ", ".join(f"{sql.decimal_text(c.replace('_', ''))} AS {c}" for c in CHANNELS)

# Reference SQL (DuckDB) of the clean readings.
CLEAN_READINGS_SQL = f"""
WITH cur AS (
  SELECT DISTINCT ON (reading_id) reading_id AS row_id, {_CHANNEL_SQL},
         {sql.whole_number('activity')} AS activity, NULLIF(subject, '') AS subject,
         CAST(recorded_at AS TIMESTAMP) AS recorded_at, 'current' AS source
  FROM sensor_readings
), leg AS (
  SELECT reading_id AS row_id, {_LEGACY_SQL},
         {sql.whole_number('Activity')} AS activity, NULLIF(subject, '') AS subject,
         CAST(NULL AS TIMESTAMP) AS recorded_at, 'legacy' AS source
  FROM legacy_readings
  WHERE reading_id NOT IN (SELECT reading_id FROM sensor_readings)
)
SELECT * FROM (SELECT * FROM cur UNION ALL SELECT * FROM leg)
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in REQUIRED)}
"""

# Reference SQL of the row count check with the default minimum.
ROW_COUNT_CHECK_SQL = (
    f"WITH clean AS ({CLEAN_READINGS_SQL}) SELECT count(*) AS clean_rows, {DEFAULT_MINIMUM_ROWS} AS minimum, "
    f"count(*) > {DEFAULT_MINIMUM_ROWS} AS passed FROM clean"
)

# Reference SQL of the legacy header mapping.
NORMALIZE_COLUMNS_SQL = (
    "SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS original, "
    "CASE WHEN regexp_full_match(column_name, '(al|gl|ar|gr)[xyz]') THEN substr(column_name, 1, 2) || '_' || substr(column_name, 3, 1) "
    "ELSE column_name END AS normalized FROM information_schema.columns WHERE table_name = 'legacy_readings'"
)

# Reference SQL of the schema report of both sources.
_REQUIRED_VALUES = ", ".join(f"('{c}')" for c in REQUIRED)
VALIDATE_SCHEMA_SQL = (
    f"WITH req(name) AS (VALUES {_REQUIRED_VALUES}), t(table_name) AS (VALUES ('sensor_readings'), ('legacy_readings')), "
    "cols AS (SELECT table_name, column_name, lower(CASE WHEN regexp_full_match(column_name, '(al|gl|ar|gr)[xyz]') "
    "THEN substr(column_name, 1, 2) || '_' || substr(column_name, 3, 1) ELSE column_name END) AS norm "
    "FROM information_schema.columns WHERE table_name IN ('sensor_readings', 'legacy_readings')) "
    "SELECT t.table_name, req.name AS column_name, CASE WHEN EXISTS (SELECT 1 FROM cols c WHERE c.table_name = t.table_name "
    "AND c.norm = lower(req.name)) THEN 'present' ELSE 'missing' END AS status FROM t, req "
    "UNION ALL SELECT table_name, column_name, 'extra' FROM cols WHERE norm NOT IN (SELECT lower(name) FROM req)"
)

# Reference SQL of the typed legacy export.
COERCE_TYPES_SQL = f"""
SELECT reading_id AS row_id, {_LEGACY_SQL}, {sql.whole_number('Activity')} AS activity, NULLIF(subject, '') AS subject
FROM legacy_readings
"""

# Reference SQL of the null profile of both typed sources.
NULL_PROFILE_SQL = (
    "WITH c AS (SELECT " + _CHANNEL_SQL + f", {sql.whole_number('activity')} AS activity, NULLIF(subject, '') AS subject FROM sensor_readings), "
    "l AS (" + COERCE_TYPES_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {alias}"
        for t, alias in (("sensor_readings", "c"), ("legacy_readings", "l"))
        for c in REQUIRED
    )
)


def raw_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    run = Run(spark, folder, "ingest")
    return {CURRENT_TABLE: run.table(CURRENT_TABLE), LEGACY_TABLE: run.table(LEGACY_TABLE)}


def typed_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    raw = raw_sources(spark, folder)
    return {CURRENT_TABLE: type_current(raw[CURRENT_TABLE]), LEGACY_TABLE: type_legacy(raw[LEGACY_TABLE])}


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The clean readings as a lazy plan (no stage table written)."""
    typed = typed_sources(spark, folder)
    return quality.drop_incomplete(quality.prefer_current(typed[CURRENT_TABLE], typed[LEGACY_TABLE]))


def ingest(spark: SparkSession, folder: str, minimum_rows: int = DEFAULT_MINIMUM_ROWS, run: Run | None = None) -> DataFrame:
    """The ingest job: validate, type, profile nulls, deduplicate, drop incomplete rows, check the
    count, report the activity mix, and replace the raw stage table. Returns the stored table.

    The new table is published only after its count check; until then, and if it fails, readers keep the old one."""
    run = run or Run(spark, folder, "ingest")
    raw = {CURRENT_TABLE: run.table(CURRENT_TABLE), LEGACY_TABLE: run.table(LEGACY_TABLE)}
    extras = quality.require_columns(raw)
    run.report(
        spark.createDataFrame([(t, c) for t, cs in extras.items() for c in cs], "table_name string, column_name string"),
        "extra_columns",
    )
    typed = {CURRENT_TABLE: type_current(raw[CURRENT_TABLE]), LEGACY_TABLE: type_legacy(raw[LEGACY_TABLE])}
    run.report(quality.null_profile(typed), "null_profile")
    clean = quality.drop_incomplete(quality.prefer_current(typed[CURRENT_TABLE], typed[LEGACY_TABLE]))
    stored = run.store(clean, "raw")
    quality.require_row_count(stored, minimum_rows)
    run.report(profiling.label_distribution(stored), "label_distribution")
    run.publish("raw")
    return stored


def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings, stored as the raw stage table and scanned back.

    Partial loads are often far smaller than a full one, so this entry point asks only for a
    non-empty result; `ingest` takes the minimum as a parameter (default one million).
    """
    return ingest(spark, folder, minimum_rows=0)


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy export headers with their canonical names, in stored order."""
    legacy = raw_sources(spark, folder)[LEGACY_TABLE]
    rows = [(i + 1, c, normalize_column_name(c)) for i, c in enumerate(legacy.columns)]
    return spark.createDataFrame(rows, "position int, original string, normalized string")


def validate_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns present or missing, and extra columns, of both sources."""
    return quality.schema_report(spark, raw_sources(spark, folder))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy export typed: channels double, activity int, unparsable to null, no row dropped."""
    return typed_sources(spark, folder)[LEGACY_TABLE].drop("recorded_at", "source")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per required column of each typed source, every stored row counted."""
    return quality.null_profile(typed_sources(spark, folder))


def row_count_check(spark: SparkSession, folder: str, minimum: int = DEFAULT_MINIMUM_ROWS) -> DataFrame:
    """Clean row count against the minimum, as a report row (the ingest job raises instead)."""
    return quality.row_count_report(clean_readings(spark, folder), minimum)


def stage_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a stage location holding a table of another schema with the clean readings, twice,
    and scan it back: one copy with the clean readings' schema remains."""
    run = Run(spark, folder, "stage")
    run.store(spark.range(3).withColumn("other", F.lit("placeholder")), "raw")
    clean = clean_readings(spark, folder)
    run.store(clean, "raw")
    return run.store(clean, "raw")
