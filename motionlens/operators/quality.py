"""Data quality: schema validation, typing reports, deduplication, completeness and count checks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.schema import CHANNELS, REQUIRED, ROW_ID
from motionlens.sources.readings import normalize_column_name


# Readings that one task compares with each other, however many there are in all.
TASK_ROWS = 250_000


class ValidationError(RuntimeError):
    """A run stopped by a failed data check."""


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame], required: Sequence[str] = REQUIRED) -> DataFrame:
    """One row per table and column: each required column 'present' or 'missing', each extra 'extra'.

    Legacy short headers are normalized first and names are compared without regard to case. This
    reads only table schemas.
    """
    rows = []
    for table, df in tables.items():
        names = {normalize_column_name(c).lower(): c for c in df.columns}
        wanted = {r.lower() for r in required}
        for r in required:
            rows.append((table, r, "present" if r.lower() in names else "missing"))
        for lower, stored in names.items():
            if lower not in wanted:
                rows.append((table, stored, "extra"))
    return spark.createDataFrame(rows, "table_name string, column_name string, status string")


def require_columns(tables: Mapping[str, DataFrame], required: Sequence[str] = REQUIRED) -> dict[str, list[str]]:
    """Fail when a table lacks a required column; return the extra columns of each table."""
    extras = {}
    for table, df in tables.items():
        names = {normalize_column_name(c).lower(): c for c in df.columns}
        missing = [r for r in required if r.lower() not in names]
        if missing:
            raise ValidationError(f"{table} is missing required columns {missing}")
        wanted = {r.lower() for r in required}
        extras[table] = [stored for lower, stored in names.items() if lower not in wanted]
    return extras


def null_profile(typed: Mapping[str, DataFrame], columns: Sequence[str] = REQUIRED) -> DataFrame:
    """Null count per column of each typed source, with the table's row count; one scan per table."""
    out = None
    for table, df in typed.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
        )
        long = agg.unpivot("rows", list(columns), "column_name", "nulls").select(
            F.lit(table).alias("table_name"), "column_name", F.col("nulls").cast("bigint"), F.col("rows").cast("bigint")
        )
        out = long if out is None else out.unionByName(long)
    return out


def dealt_by_reading(df: DataFrame, rows: int) -> DataFrame:
    """`df` with all copies of a reading in one partition. Partitions keep their size as the number of rows grows."""
    return df.repartition(max(1, math.ceil(rows / TASK_ROWS)), ROW_ID)


def one_per_reading(typed: DataFrame) -> DataFrame:
    """Collapse re-delivered copies of a reading into one row.

    Copies carry the same id and the same values, so whole-row distinct keeps one row per id; it
    plans as a hash aggregate with map-side combining (dropping duplicates by id alone would keep
    a first() of every string column, which plans as a sort aggregate).
    """
    return typed.distinct()


def prefer_current(current: DataFrame, legacy: DataFrame | None) -> DataFrame:
    """Current readings, plus legacy readings whose id never arrived as a current upload.

    Precedence is decided before completeness: an incomplete current reading is not replaced by
    its legacy copy.
    """
    rows = current.count()
    deduped = one_per_reading(dealt_by_reading(current, rows))
    if legacy is None:
        return deduped
    # The anti-join needs only the ids, so its side of the plan scans the id column alone.
    legacy_only = legacy.join(dealt_by_reading(current.select(ROW_ID), rows), ROW_ID, "left_anti")
    return deduped.unionByName(legacy_only)


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Keep rows where every required column is present."""
    return df.dropna(how="any", subset=list(required))


def row_count_report(df: DataFrame, minimum: int) -> DataFrame:
    """One row: clean_rows, minimum, passed (strictly more rows than the minimum)."""
    return df.agg(F.count(F.lit(1)).alias("clean_rows")).select(
        "clean_rows",
        F.lit(int(minimum)).cast("bigint").alias("minimum"),
        (F.col("clean_rows") > F.lit(int(minimum))).alias("passed"),
    )


def require_row_count(df: DataFrame, minimum: int) -> int:
    """Fail unless `df` has strictly more than `minimum` rows; returns the count."""
    n = df.count()
    if n <= minimum:
        raise ValidationError(f"only {n} clean rows; more than {minimum} are required")
    return n


def bounds_report(df: DataFrame, fences: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Per channel, rows whose value lies outside [lo, hi], in one aggregate."""
    agg = df.agg(*[F.count_if((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))).alias(c) for c, (lo, hi) in fences.items()])
    return agg.unpivot([], list(fences), "channel", "violations").select(
        "channel", F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed")
    )


def require_in_bounds(df: DataFrame, fences: Mapping[str, tuple[float, float]]) -> None:
    """Fail when any clipped value lies outside its fences."""
    bad = [r["channel"] for r in bounds_report(df, fences).filter(~F.col("passed")).collect()]
    if bad:
        raise ValidationError(f"values outside their fences in {bad}")


__all__ = [
    "CHANNELS",
    "ValidationError",
    "bounds_report",
    "drop_incomplete",
    "incomplete",
    "null_profile",
    "one_per_reading",
    "prefer_current",
    "require_columns",
    "require_in_bounds",
    "require_row_count",
    "row_count_report",
    "schema_report",
]
