"""Stored segmentation models: centroids in clipped raw units, clipping fences and thresholds.

Model tables are model-sized (a few centroids per model); they are read whole, checked against a
size bound, and folded into scoring plans as literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from motionlens.schema import CHANNELS, FEATURES
from motionlens.sources.tables import read_table

# Largest model table brought to the driver.
MAX_MODEL_ROWS = 1_000_000


@dataclass
class StoredModel:
    model_id: int
    algo: str
    k: int
    status: str
    iso_threshold: float
    lof_threshold: float
    combined_threshold: float
    centroids: dict[int, list[float]] = field(default_factory=dict)
    fences: dict[str, tuple[float, float]] = field(default_factory=dict)

    def cluster_ids(self) -> list[int]:
        return sorted(self.centroids)


def _bounded(df, name):
    rows = df.limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"{name} has more than {MAX_MODEL_ROWS} rows")
    return rows


def load_models(spark: SparkSession, folder: str) -> dict[int, StoredModel]:
    """All stored models with their centroids (sixteen features in order) and fences."""
    models = {}
    for r in _bounded(read_table(spark, folder, "cluster_models"), "cluster_models"):
        models[r["model_id"]] = StoredModel(
            r["model_id"], r["algo"], r["k"], r["status"], r["iso_threshold"], r["lof_threshold"], r["combined_threshold"]
        )
    means: dict[int, dict[int, dict[str, float]]] = {}
    for r in _bounded(read_table(spark, folder, "model_centroids"), "model_centroids"):
        means.setdefault(r["model_id"], {}).setdefault(r["cluster_id"], {})[r["feature"]] = r["mean_value"]
    for mid, clusters in means.items():
        if mid in models:
            models[mid].centroids = {cid: [float(m[f]) for f in FEATURES] for cid, m in clusters.items()}
    for r in _bounded(read_table(spark, folder, "model_fences"), "model_fences"):
        if r["model_id"] in models:
            models[r["model_id"]].fences[r["channel"]] = (float(r["lo"]), float(r["hi"]))
    for m in models.values():
        missing = [c for c in CHANNELS if c not in m.fences]
        if m.centroids and missing:
            raise ValueError(f"model {m.model_id} has no fences for {missing}")
    return models


def pick_model(models: dict[int, StoredModel], model_id: int | None = None) -> StoredModel:
    """The model with the given id, by default the one with status 'active'."""
    if model_id is not None:
        return models[model_id]
    active = [m for m in models.values() if m.status == "active"]
    if len(active) != 1:
        raise ValueError(f"expected exactly one active model, found {len(active)}")
    return active[0]
