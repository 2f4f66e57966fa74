"""Typing of the two landed reading sources into one canonical shape.

Current uploads (`sensor_readings`) carry typed channels and a text activity code; the legacy
export (`legacy_readings`) carries every value as text under unseparated headers (`alx`). Both
are mapped to: row_id, the twelve channels (double), activity (int), subject, recorded_at, source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.functions.parsing import blank_to_null, finite, parsed_decimal, whole_value
from motionlens.schema import AXES, CHANNELS, LABEL, ROW_ID, SENSORS, SUBJECT

READING_KEY = "reading_id"

_SHORT_NAMES = {f"{s}{a}": f"{s}_{a}" for s in SENSORS for a in AXES}


def normalize_column_name(name: str) -> str:
    """`alx` becomes `al_x` (a known sensor prefix and axis, exact case); other names are kept."""
    return _SHORT_NAMES.get(name, name)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename legacy short headers to canonical channel names; other columns are untouched."""
    renames = {c: normalize_column_name(c) for c in df.columns if normalize_column_name(c) != c}
    return df.withColumnsRenamed(renames) if renames else df


def find_column(df: DataFrame, name: str) -> str | None:
    """The stored name of column `name`, compared without regard to case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def _column(df: DataFrame, name: str):
    stored = find_column(df, name)
    if stored is None:
        raise ValueError(f"required column {name!r} is missing")
    return F.col(f"`{stored}`")


def _typed(df: DataFrame, recorded_at, source: str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse text once per value in a first projection, then apply the finite and whole-number
    rules to the parsed columns in a second one."""
    dtypes = dict(df.dtypes)
    first = [F.col(READING_KEY).alias(ROW_ID)]
    for c in CHANNELS:
        src = _column(df, c)
        numeric = dtypes[find_column(df, c)] in ("double", "float", "int", "bigint", "decimal")
        first.append((src.cast("double") if numeric else parsed_decimal(src.cast("string"))).alias(c))
    first += [
        parsed_decimal(_column(df, LABEL).cast("string")).alias("_label"),
        blank_to_null(_column(df, SUBJECT)).alias(SUBJECT),
        recorded_at.alias("recorded_at"),
        *keep,
    ]
    staged = df.select(*first)
    return staged.select(
        ROW_ID,
        *[finite(F.col(c)).alias(c) for c in CHANNELS],
        whole_value(finite(F.col("_label"))).alias(LABEL),
        SUBJECT,
        "recorded_at",
        F.lit(source).alias("source"),
        *keep,
    )


def type_current(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Current uploads in canonical shape; non-finite channel values become null. `keep` names further columns."""
    df = normalize_columns(raw)
    return _typed(df, F.col("recorded_at").cast("timestamp_ntz"), "current", keep)


def type_legacy(raw: DataFrame) -> DataFrame:
    """The all-text legacy export in canonical shape, one row per stored row, none dropped."""
    df = normalize_columns(raw)
    return _typed(df, F.lit(None).cast("timestamp_ntz"), "legacy")
