"""Scoring readings against a stored model, in raw (clipped, unscaled) feature space.

Each reading is clipped with the model's fences, extended with magnitudes, and measured against
every centroid; the nearest centroid is its cluster and min(d_min / (d_max + 1e-9), 1) its
distance-ratio score. Everything is one narrow projection of literal expressions, with no shuffle,
so the same plan scores a table or a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.functions.vectors import check_literal_size, clip, nearest, norm3, squared_distance
from motionlens.schema import CHANNELS, CLUSTER, FEATURES, MAGNITUDES, ROW_ID, SENSOR_AXES
from motionlens.sources.models import StoredModel

RATIO_EPSILON = 1e-9


def all_channels_present(cols=CHANNELS) -> Column:
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return cond


def raw_feature_columns(model: StoredModel) -> dict[str, Column]:
    """Clipped channels and their magnitudes as expressions over the raw channel columns."""
    clipped = {c: clip(F.col(c), *model.fences[c]) for c in CHANNELS}
    mags = {m: norm3(*[clipped[a] for a in SENSOR_AXES[m]]) for m in MAGNITUDES}
    return {**clipped, **mags}


def with_model_distances(df: DataFrame, model: StoredModel, prefix: str = "") -> DataFrame:
    """Adds the sixteen clipped features and one distance column per centroid (d_<cluster_id>)."""
    ids = model.cluster_ids()
    check_literal_size(len(ids), len(FEATURES))
    feats = raw_feature_columns(model)
    staged = df.withColumns({f"{prefix}{f}": e for f, e in feats.items()})
    values = [F.col(f"{prefix}{f}") for f in FEATURES]
    return staged.withColumns({f"{prefix}d_{cid}": F.sqrt(squared_distance(values, model.centroids[cid])) for cid in ids})


def distance_summary(model: StoredModel, prefix: str = "") -> dict[str, Column]:
    """Nearest cluster, its distance, the largest distance and the unrounded ratio."""
    ids = model.cluster_ids()
    dists = [F.col(f"{prefix}d_{cid}") for cid in ids]
    best = nearest(dists, ids)
    d_max = dists[0] if len(dists) == 1 else F.greatest(*dists)
    d_min = best.getField("d")
    return {
        f"{prefix}cluster": best.getField("id"),
        f"{prefix}d_min": d_min,
        f"{prefix}ratio": F.least(d_min / (d_max + F.lit(RATIO_EPSILON)), F.lit(1.0)),
    }


def score_raw(df: DataFrame, model: StoredModel) -> DataFrame:
    """Adds cluster, d_min and the unrounded ratio (and intermediate columns) for complete readings."""
    return with_model_distances(df, model).withColumns(distance_summary(model))


def score(df: DataFrame, model: StoredModel, threshold: float | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Scored readings as served: cluster, score at 4 decimals, flag, rounded distances and magnitudes.

    The flag compares the unrounded ratio with `threshold` (default the model's combined threshold). `keep` names
    further columns of `df` to pass on.
    """
    thr = model.combined_threshold if threshold is None else threshold
    ids = model.cluster_ids()
    scored = score_raw(df, model)
    return scored.select(
        ROW_ID,
        *keep,
        F.lit(int(model.model_id)).cast("bigint").alias("model_id"),
        F.col("cluster").cast("int").alias(CLUSTER),
        F.round(F.col("ratio"), 4).alias("anomaly_score"),
        (F.col("ratio") > F.lit(float(thr))).alias("is_anomaly"),
        F.create_map(*[x for cid in ids for x in (F.lit(str(cid)), F.round(F.col(f"d_{cid}"), 6))]).alias("distances"),
        F.create_map(*[x for m in MAGNITUDES for x in (F.lit(m), F.round(F.col(m), 6))]).alias("magnitudes"),
    )


def split_scorable(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings with all twelve channels present, readings without) for scoring and rejects."""
    ok = all_channels_present()
    return df.filter(ok), df.filter(~ok)
