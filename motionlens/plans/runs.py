"""Experiment views over the sweep-run log: filtering, choosing k, curves and leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionlens.operators import selection
from motionlens.sources.tables import read_table

RUN_COLUMNS = ["run_id", "sweep_id", "algo", "k", "silhouette", "wssse", "metric"]

_DISTINCT_RUNS_SQL = "SELECT DISTINCT run_id, sweep_id, algo, k, silhouette, wssse, metric FROM sweep_runs"

# Reference SQL (DuckDB) of the elbow choice per sweep.
ELBOW_K_SQL = f"""
WITH r AS ({_DISTINCT_RUNS_SQL}),
km AS (SELECT *, row_number() OVER (PARTITION BY sweep_id ORDER BY k, run_id) AS pos,
              lag(wssse) OVER (PARTITION BY sweep_id ORDER BY k, run_id) AS prev,
              lead(wssse) OVER (PARTITION BY sweep_id ORDER BY k, run_id) AS nxt
       FROM r WHERE algo = 'KMeans' AND wssse IS NOT NULL),
d AS (SELECT sweep_id, run_id, k, prev - 2.0 * wssse + nxt AS second_difference, pos FROM km WHERE prev IS NOT NULL AND nxt IS NOT NULL)
SELECT sweep_id, run_id, k, second_difference FROM (
  SELECT *, row_number() OVER (PARTITION BY sweep_id ORDER BY second_difference DESC, pos) AS rn FROM d) WHERE rn = 1
"""

# Reference SQL of the best-silhouette KMeans run per sweep.
BEST_SILHOUETTE_K_SQL = f"""
WITH r AS ({_DISTINCT_RUNS_SQL})
SELECT sweep_id, run_id, k, silhouette FROM (
  SELECT *, row_number() OVER (PARTITION BY sweep_id ORDER BY silhouette DESC, k, run_id) AS rn
  FROM r WHERE algo = 'KMeans' AND silhouette IS NOT NULL) WHERE rn = 1
"""

# Reference SQL of the unfiltered run list.
FILTER_RUNS_SQL = f"SELECT {', '.join(RUN_COLUMNS)} FROM ({_DISTINCT_RUNS_SQL})"

# Reference SQL of the serving cascade per sweep.
BEST_RUN_SQL = f"""
WITH r AS ({_DISTINCT_RUNS_SQL}),
e AS ({ELBOW_K_SQL}),
kc AS (SELECT * FROM r WHERE algo = 'KMeans' AND wssse IS NOT NULL),
ks AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sweep_id ORDER BY silhouette DESC NULLS LAST, k, run_id) AS rn FROM kc) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sweep_id ORDER BY silhouette DESC NULLS LAST, k, run_id) AS rn FROM r) WHERE rn = 1),
c AS (
  SELECT r.sweep_id, r.run_id, r.algo, r.k, r.silhouette, r.wssse, 'elbow' AS rule, 1 AS p FROM e JOIN r USING (run_id)
  UNION ALL SELECT sweep_id, run_id, algo, k, silhouette, wssse, 'kmeans_silhouette', 2 FROM ks
  UNION ALL SELECT sweep_id, run_id, algo, k, silhouette, wssse, 'silhouette', 3 FROM a)
SELECT sweep_id, run_id, algo, k, silhouette, wssse, rule FROM (
  SELECT *, row_number() OVER (PARTITION BY sweep_id ORDER BY p) AS rn FROM c) WHERE rn = 1
"""

# Reference SQL of the leaderboard.
RUN_LEADERBOARD_SQL = f"""
WITH r AS ({_DISTINCT_RUNS_SQL}), b AS ({BEST_RUN_SQL})
SELECT r.sweep_id, CAST(row_number() OVER (PARTITION BY r.sweep_id ORDER BY r.silhouette DESC NULLS LAST, r.k, r.run_id) AS INTEGER) AS position,
       r.run_id, r.algo, r.k, r.silhouette, r.wssse, coalesce(r.run_id = b.run_id, false) AS is_best
FROM r LEFT JOIN b ON r.sweep_id = b.sweep_id
"""

# Reference SQL of the experiment curves.
RUN_CURVES_SQL = f"""
WITH r AS ({_DISTINCT_RUNS_SQL})
SELECT sweep_id, algo, list({{'k': k, 'silhouette': silhouette}} ORDER BY k, run_id) AS silhouette_curve,
       CASE WHEN algo = 'KMeans' THEN coalesce(list({{'k': k, 'wssse': wssse}} ORDER BY k, run_id) FILTER (WHERE wssse IS NOT NULL), []) END AS wssse_curve
FROM r GROUP BY sweep_id, algo
"""


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return selection.distinct_runs(read_table(spark, folder, "sweep_runs"))


def filter_runs(spark: SparkSession, folder: str, algo: str | None = None) -> DataFrame:
    """Logged runs, optionally of one algorithm (name compared without regard to case)."""
    return selection.filter_runs(read_table(spark, folder, "sweep_runs"), algo).select(*RUN_COLUMNS)


def elbow_k(spark: SparkSession, folder: str) -> DataFrame:
    return selection.elbow(_runs(spark, folder)).select("sweep_id", "run_id", "k", "second_difference")


def best_silhouette_k(spark: SparkSession, folder: str) -> DataFrame:
    return selection.best_silhouette(_runs(spark, folder)).select("sweep_id", "run_id", "k", "silhouette")


def best_run(spark: SparkSession, folder: str, algo: str | None = None) -> DataFrame:
    return selection.best_run(selection.filter_runs(read_table(spark, folder, "sweep_runs"), algo))


def run_curves(spark: SparkSession, folder: str) -> DataFrame:
    return selection.run_curves(_runs(spark, folder))


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    runs = _runs(spark, folder)
    return selection.leaderboard(runs, selection.best_run(runs))
