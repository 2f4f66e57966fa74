"""Clustering fits: k-means converges on all rows; planted blobs are recovered; metrics edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import folder
from pyspark.sql import functions as F

from motionlens.operators import clustering
from motionlens.plans import features
from motionlens.schema import CLUSTER


def test_blobs_are_recovered(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0.1] * 16, [0.5] * 16, [0.9] * 16])
    pts = np.vstack([c + rng.normal(0, 0.01, (200, 16)) for c in centres])
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)], "row_id long, scaled array<double>")
    for algo in ("KMeans", "BisectingKMeans", "GaussianMixture"):
        model = clustering.fit(df, algo, 3, 42)
        lab = {r["row_id"]: r[CLUSTER] for r in clustering.predict(model, df).collect()}
        groups = [{lab[i] for i in range(g * 200, (g + 1) * 200)} for g in range(3)]
        assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3, algo


def test_metrics_edge_cases(spark):
    one = spark.createDataFrame([(i, 0, [float(i), 0.0]) for i in range(5)], "row_id long, cluster int, scaled array<double>")
    assert clustering.silhouette_squared(one, dims=2) is None
    assert clustering.wssse(one.withColumn("scaled", F.array(F.lit(1.0), F.lit(1.0))), dims=2) == (1, 0.0)
    single = spark.createDataFrame([(0, 0, [0.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 1, [1.0, 0.1])], "row_id long, cluster int, scaled array<double>")
    s = clustering.silhouette_squared(single, dims=2)
    assert s is not None and -1.0 <= s <= 1.0


def test_euclidean_silhouette_equals_the_definition(spark):
    rng = np.random.default_rng(8)
    x, lab = np.vstack([rng.normal(c, 1, (40, 3)) for c in (0, 2, 5)]), np.repeat([0, 1, 2], 40)
    lab[-1] = 7  # alone in its cluster
    df = spark.createDataFrame([(i, int(c), p.tolist()) for i, (c, p) in enumerate(zip(lab, x))], "row_id long, cluster int, scaled array<double>")
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    scores = []
    for i, c in enumerate(lab):
        own = (lab == c) & (np.arange(len(x)) != i)
        a, b = (d[i][own].mean() if own.any() else 0), min(d[i][lab == o].mean() for o in set(lab) - {c})
        scores.append((b - a) / max(a, b) if own.any() else 0)
    rows, got = clustering.silhouette_euclidean(df)
    assert rows == len(x) and abs(got - np.mean(scores)) < 1e-9
