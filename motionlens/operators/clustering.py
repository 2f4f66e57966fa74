"""Clustering: fits, assignment to given centres, and metrics of a labelling.

Fits (k-means, bisecting k-means, Gaussian mixture) are made on the scaled feature vector in passes over all
rows, which the fits of a sweep share. Metrics are computed from per-cluster aggregates, so each is linear in rows: the cluster
statistics (k rows) come back to the driver and are folded into the per-row expressions.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.functions.vectors import array_items, check_literal_size, nearest, squared_distance
from motionlens.operators.many_bisections import Bisected, fit_bisections
from motionlens.operators.many_kmeans import fit_many, silhouettes
from motionlens.operators.many_mixtures import Mixture, fit_mixtures
from motionlens.operators.passes import matrix, packed
from motionlens.schema import CLUSTER, ROW_ID, SCALED

ALGORITHMS = ("KMeans", "BisectingKMeans", "GaussianMixture")
# Largest number of clusters whose statistics are folded into per-row expressions.
MAX_CLUSTERS = 1000
# Share of its cost that a pass of a converged k-means fit may still save.
CONVERGED = 1e-9
# Starts tried on a sample for each one that a single fit makes on all rows.
SAMPLE_TRIES = 10


def vectors(df: DataFrame, col: str = SCALED, out: str = "features_vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


def fit(df: DataFrame, algo: str, k: int, seed: int = 42, restarts: int = 1) -> KMeansModel | Bisected | Mixture:
    """Fit one model to all rows of a stored or cached table (row_id and the scaled vector). K-means runs until it has
    converged; with restarts > 1 the start of the lowest cost is kept."""
    rows = df.select(ROW_ID, SCALED)
    if algo == "KMeans":
        return as_model(df.sparkSession, fit_many(rows, [k], max(1, restarts), seed, CONVERGED, tries=SAMPLE_TRIES)[k].centres)
    if algo == "BisectingKMeans":
        return fit_bisections(rows, [k], seed)[k]
    if algo == "GaussianMixture":
        return fit_mixtures(rows, [k], seed)[k]
    raise ValueError(f"unknown algorithm {algo!r}")


def as_model(spark: SparkSession, centres: np.ndarray) -> KMeansModel:
    """An MLlib model with these centres, which can be saved: k-means of k rows, each of which starts as a centre."""
    rows = spark.createDataFrame([(c,) for c in centres.tolist()], f"{SCALED} array<double>").coalesce(1)
    return KMeans(k=len(centres), initMode="random", maxIter=1, featuresCol="features_vec", predictionCol=CLUSTER).fit(vectors(rows))


def predict(model: KMeansModel | Bisected | Mixture, df: DataFrame) -> DataFrame:
    """Label each row with the model (k-means: nearest centre; bisecting: nearer half at each split; mixture: likeliest
    component)."""
    if isinstance(model, KMeansModel):
        return model.transform(vectors(df)).drop("features_vec")

    @F.arrow_udf("int")
    def label(x: pa.Array) -> pa.Array:
        return pa.array(model.labels(matrix(x)), pa.int32())

    return df.withColumn(CLUSTER, label(SCALED))


def assign_nearest(df: DataFrame, centres: dict[int, Sequence[float]], col: str = SCALED, out: str = CLUSTER) -> DataFrame:
    """Label each row with the nearest centre by Euclidean distance; ties go to the lowest id."""
    ids = sorted(centres)
    dims = len(centres[ids[0]])
    check_literal_size(len(ids), dims)
    items = array_items(col, dims)
    dists = [F.sqrt(squared_distance(items, centres[i])) for i in ids]
    return df.withColumn(out, nearest(dists, ids).getField("id").cast("int"))


def cluster_stats(labelled: DataFrame, col: str = SCALED, dims: int = 16) -> dict[int, dict]:
    """Per cluster: count, coordinate sums and sum of squared norms (k rows to the driver)."""
    items = array_items(col, dims)
    sq = None
    for it in items:
        sq = it * it if sq is None else sq + it * it
    rows = (
        labelled.groupBy(CLUSTER)
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(it).alias(f"s{i}") for i, it in enumerate(items)], F.sum(sq).alias("q"))
        .limit(MAX_CLUSTERS + 1)
        .collect()
    )
    if len(rows) > MAX_CLUSTERS:
        raise ValueError(f"more than {MAX_CLUSTERS} clusters")
    return {r[CLUSTER]: {"n": r["n"], "s": [r[f"s{i}"] for i in range(dims)], "q": r["q"]} for r in rows}


def wssse(labelled: DataFrame, col: str = SCALED, dims: int = 16) -> tuple[int, float]:
    """(non-empty clusters, sum of squared distances of rows to their own cluster's mean)."""
    stats = cluster_stats(labelled, col, dims)
    if not stats:
        return 0, 0.0
    means = {c: [v / s["n"] for v in s["s"]] for c, s in stats.items()}
    items = array_items(col, dims)
    own = None
    for c, m in means.items():
        term = F.when(F.col(CLUSTER) == F.lit(c), squared_distance(items, m))
        own = term if own is None else F.coalesce(own, term)
    total = labelled.agg(F.sum(own).alias("w")).first()["w"]
    return len(stats), float(total)


def silhouette_squared(labelled: DataFrame, col: str = SCALED, dims: int = 16) -> float | None:
    """Mean silhouette with squared Euclidean distance over all rows, from cluster aggregates.

    For a row x and cluster C: mean over y in C of ||x - y||^2 = ||x||^2 - 2 x.S_C / n_C + Q_C / n_C.
    Null with fewer than two non-empty clusters; 0 for a row alone in its cluster.
    """
    stats = cluster_stats(labelled, col, dims)
    if len(stats) < 2:
        return None
    items = array_items(col, dims)
    norm = None
    for it in items:
        norm = it * it if norm is None else norm + it * it
    staged = labelled.select(CLUSTER, col).withColumn("_norm", norm)
    mean_d = {}
    for c, s in stats.items():
        dot = None
        for it, v in zip(items, s["s"]):
            t = it * F.lit(v / s["n"])
            dot = t if dot is None else dot + t
        mean_d[f"_d{c}"] = F.col("_norm") - F.lit(2.0) * dot + F.lit(s["q"] / s["n"])
    # Each distance column is computed once; a, b and the cluster size then refer to the columns.
    staged = staged.select(CLUSTER, *[e.alias(n) for n, e in mean_d.items()])
    own = F.col(CLUSTER)
    a = F.coalesce(*[F.when(own == F.lit(c), F.col(f"_d{c}")) for c in stats])
    b = F.least(*[F.when(own != F.lit(c), F.col(f"_d{c}")) for c in stats])
    size = F.coalesce(*[F.when(own == F.lit(c), F.lit(s["n"])) for c, s in stats.items()])
    staged = staged.select(a.alias("a"), b.alias("b"), size.alias("size"))
    m = F.greatest(F.col("a"), F.col("b"))
    s_i = F.when((F.col("size") == 1) | (m == 0), F.lit(0.0)).otherwise((F.col("b") - F.col("a")) / m)
    return float(staged.select(s_i.alias("s")).agg(F.avg("s")).first()[0])


def silhouette_euclidean(sample: DataFrame, col: str = SCALED, max_rows: int = 50_000) -> tuple[int, float | None]:
    """(rows, mean silhouette with plain Euclidean distance) over a bounded evaluation sample.

    The sample (at most `max_rows`, checked) is broadcast once; each task measures its share of
    rows against the whole sample in NumPy blocks, so no pair is ever materialized as a row.
    """
    rows = sample.select(ROW_ID, CLUSTER, col).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"evaluation sample has more than {max_rows} rows")
    if not rows:
        return 0, None
    labels = np.array([r[CLUSTER] for r in rows], dtype=np.int64)
    if len(np.unique(labels)) < 2:
        return len(rows), None
    spark = sample.sparkSession
    points = np.array([r[col] for r in rows], dtype=np.float64)
    shared = spark.sparkContext.broadcast((points, labels))

    def per_row(batches):
        pts, labs = shared.value
        uniq = np.unique(labs)
        counts = np.array([(labs == u).sum() for u in uniq], dtype=np.float64)
        onehot = (labs[:, None] == uniq[None, :]).astype(np.float64)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[col].to_numpy())
            own = pdf[CLUSTER].to_numpy()
            out = np.empty(len(x))
            for start in range(0, len(x), 64):
                xb = x[start : start + 64]
                d = np.sqrt(np.maximum(((xb[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2), 0.0))
                sums = d @ onehot
                idx = np.searchsorted(uniq, own[start : start + 64])
                n_own = counts[idx]
                a = np.where(n_own > 1, sums[np.arange(len(xb)), idx] / np.maximum(n_own - 1, 1), 0.0)
                means = sums / counts[None, :]
                means[np.arange(len(xb)), idx] = np.inf
                b = means.min(axis=1)
                m = np.maximum(a, b)
                s = np.where((n_own > 1) & (m > 0), (b - a) / np.where(m > 0, m, 1.0), 0.0)
                out[start : start + 64] = s
            yield pd.DataFrame({"s": out})

    s = sample.select(CLUSTER, col).repartition(max(1, spark.sparkContext.defaultParallelism)).mapInPandas(per_row, "s double")
    value = s.agg(F.avg("s")).first()[0]
    shared.unpersist()
    return len(rows), float(value)


@dataclass
class SweepRun:
    algo: str
    k: int
    silhouette: float | None
    wssse: float | None
    metric: str
    fit_seconds: float


def sweep(rows: DataFrame, algos: Sequence[str] = ALGORITHMS, ks: Sequence[int] = range(2, 16), seed: int = 42, starts: int = 5) -> list[SweepRun]:
    """Fit every algorithm for every k on all rows and score each labelling of all rows by its squared-distance
    silhouette and, where the algorithm defines one, its cost. `rows` is read several times: pass a stored or cached table.

    All fits of an algorithm share their passes over the rows, and all silhouettes share theirs. `fit_seconds` is a fit's
    share of its algorithm's time. Each k-means fit is the best of several starts.
    """
    rows = rows.select(ROW_ID, SCALED)
    fitters = {"KMeans": lambda: fit_many(rows, ks, starts, seed), "BisectingKMeans": lambda: fit_bisections(rows, ks, seed), "GaussianMixture": lambda: fit_mixtures(rows, ks, seed)}
    fits, seconds = {}, {}
    for algo in algos:
        t0 = time.time()
        fits |= {(algo, k): f for k, f in fitters[algo]().items()}
        seconds[algo] = (time.time() - t0) / len(ks)
    with packed(rows, SCALED, rows.count()) as table:
        separation = silhouettes(table, fits)
    rounded = lambda v, digits: None if v is None else round(float(v), digits)
    return [SweepRun(a, k, rounded(separation[a, k], 4), rounded(f.cost, 2), "squared", seconds[a]) for (a, k), f in fits.items()]


__all__ = [
    "ALGORITHMS",
    "assign_nearest",
    "cluster_stats",
    "fit",
    "predict",
    "silhouette_euclidean",
    "silhouette_squared",
    "sweep",
    "vector_to_array",
    "wssse",
]
