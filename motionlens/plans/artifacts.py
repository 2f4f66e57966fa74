"""Export of stored models as JSON documents, read back and checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionlens.plans.stages import Run
from motionlens.sources import artifacts

# Reference SQL (DuckDB) of the values the documents must carry.
ARTIFACT_ROUNDTRIP_SQL = (
    "SELECT model_id, 'fences' AS artifact, channel || '/lo' AS entry, lo AS value FROM model_fences "
    "UNION ALL SELECT model_id, 'fences', channel || '/hi', hi FROM model_fences "
    "UNION ALL SELECT model_id, 'centroids', CAST(cluster_id AS VARCHAR) || '/' || feature, mean_value FROM model_centroids "
    "UNION ALL SELECT model_id, 'thresholds', 'iso_threshold', iso_threshold FROM cluster_models "
    "UNION ALL SELECT model_id, 'thresholds', 'lof_threshold', lof_threshold FROM cluster_models "
    "UNION ALL SELECT model_id, 'thresholds', 'combined_threshold', combined_threshold FROM cluster_models"
)


def artifact_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Fences, centroids and thresholds of every model written as one JSON document each, then
    parsed back to (model_id, artifact, entry, value); a missing or malformed document fails."""
    run = Run(spark, folder, "artifacts")
    models = run.table("cluster_models")
    docs = artifacts.model_documents(models, run.table("model_centroids"), run.table("model_fences"))
    path = run.path("artifacts/models")
    artifacts.write_documents(docs, path)
    ids = [r["model_id"] for r in models.select("model_id").collect()]
    expected = [(m, kind) for m in ids for kind in artifacts.ARTIFACT_KINDS]
    return artifacts.read_documents(spark, path, expected)
