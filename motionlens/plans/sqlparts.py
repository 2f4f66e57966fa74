"""Fragments of DuckDB SQL used by the reference SQL of each job (views named as the landed tables)."""

from __future__ import annotations

from motionlens.functions.parsing import DECIMAL_PATTERN
from motionlens.schema import CHANNELS, FEATURES, MAGNITUDES, SENSOR_AXES

_PATTERN = DECIMAL_PATTERN.strip("^$")


def decimal_text(col: str) -> str:
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_PATTERN}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def whole_number(col: str) -> str:
    d = decimal_text(f"CAST({col} AS VARCHAR)")
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


def finite(col: str) -> str:
    return f"(CASE WHEN isfinite({col}) THEN {col} END)"


def channel_list(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in CHANNELS)


def magnitude(axes: list[str]) -> str:
    return "sqrt(" + " + ".join(f"{a} * {a}" for a in axes) + ")"


def magnitudes_select() -> str:
    return ", ".join(f"{magnitude(SENSOR_AXES[m])} AS {m}" for m in MAGNITUDES)


def features_list(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in FEATURES)


def feature_ctes(clean_sql: str) -> str:
    """CTEs clean, q (quartiles), b (fences), c (clipped), m (with magnitudes), r (feature ranges)."""
    quart = ", ".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in CHANNELS
    )
    fences = ", ".join(
        f"q1_{c} AS q1_{c}, q3_{c} AS q3_{c}, q1_{c} - 1.5 * (q3_{c} - q1_{c}) AS lo_{c}, q3_{c} + 1.5 * (q3_{c} - q1_{c}) AS hi_{c}"
        for c in CHANNELS
    )
    clipped = ", ".join(f"CASE WHEN {c} IS NULL THEN NULL ELSE least(greatest({c}, lo_{c}), hi_{c}) END AS {c}" for c in CHANNELS)
    ranges = ", ".join(f"min({c}) AS mn_{c}, max({c}) AS mx_{c}" for c in FEATURES)
    return (
        f"clean AS ({clean_sql}), q AS (SELECT {quart} FROM clean), b AS (SELECT {fences} FROM q), "
        f"c AS (SELECT row_id, activity, subject, {clipped} FROM clean, b), "
        f"m AS (SELECT *, {magnitudes_select()} FROM c), r AS (SELECT {ranges} FROM m)"
    )


def scaled_list() -> str:
    return "[" + ", ".join(f"CASE WHEN mx_{c} = mn_{c} THEN 0.5 ELSE ({c} - mn_{c}) / (mx_{c} - mn_{c}) END" for c in FEATURES) + "]"


def active_centroids_wide(model_filter: str = "(SELECT model_id FROM cluster_models WHERE status = 'active')") -> str:
    cols = ", ".join(f"max(mean_value) FILTER (WHERE feature = '{c}') AS c_{c}" for c in FEATURES)
    return f"SELECT model_id, cluster_id, {cols} FROM model_centroids WHERE model_id = {model_filter} GROUP BY model_id, cluster_id"


def active_fences_wide(model_filter: str = "(SELECT model_id FROM cluster_models WHERE status = 'active')") -> str:
    cols = ", ".join(f"max(lo) FILTER (WHERE channel = '{c}') AS lo_{c}, max(hi) FILTER (WHERE channel = '{c}') AS hi_{c}" for c in CHANNELS)
    return f"SELECT {cols} FROM model_fences WHERE model_id = {model_filter}"


def squared_sum(pairs) -> str:
    return " + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in pairs)
