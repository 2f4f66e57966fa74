"""Training a segmentation on past readings, storing it like the given models, and promoting it if it is better.

What is stored: the preprocessing (fences and feature ranges) and scaled centres for comparing models, and the three
model tables with the new model added, which is what the scoring jobs read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.operators import clustering, scoring, selection
from motionlens.operators.features import feature_pipeline, pipeline_parts
from motionlens.operators.many_kmeans import fit_many, silhouettes
from motionlens.operators.quantiles import exact_quantiles
from motionlens.plans import ingest
from motionlens.plans.clusters import scaled_centres
from motionlens.plans.scoring import readings_to_score
from motionlens.plans.stages import Run
from motionlens.schema import CHANNELS, CLUSTER, FEATURES, ROW_ID, SCALED
from motionlens.sources.models import StoredModel, load_models, pick_model
from motionlens.sources.tables import read_table

CUTOFF = "2026-06-01 00:00:00"
KS = range(2, 16)


def since(cutoff: str) -> Column:
    """Readings recorded at or after `cutoff`; those without a time count as earlier."""
    return F.coalesce(F.col("recorded_at") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))


def best_k(costs: dict[int, float]) -> int:
    """The elbow of the cost curve; the smallest k where there are too few for an elbow."""
    spark = SparkSession.active()
    log = spark.createDataFrame([(1, k, selection.KMEANS, k, c) for k, c in costs.items()], "sweep_id int, run_id int, algo string, k int, wssse double")
    found = selection.elbow(log).first()
    return found["k"] if found else min(costs)


def train(run: Run, readings: DataFrame, ks: Iterable[int] = KS, seed: int = 42) -> int:
    """Fit preprocessing and k-means to stored clean readings and save them as the run's `preprocessing`, `centres` and
    `models`. Returns the new model's id; in the model tables it is a candidate."""
    spark = run.spark
    preprocessing = feature_pipeline().fit(readings)
    preprocessing.write().overwrite().save(run.path("preprocessing"))
    rows = run.store(preprocessing.transform(readings).select(ROW_ID, *FEATURES, SCALED), "training_features")
    fits = fit_many(rows, list(ks), seed=seed)
    if not fits:
        raise ValueError("there are no readings to train on")
    centres = dict(enumerate(fits[best_k({k: f.cost for k, f in fits.items()})].centres.tolist()))
    means = clustering.assign_nearest(rows, centres).groupBy(CLUSTER).agg(*(F.avg(f).alias(f) for f in FEATURES))
    means = {r[CLUSTER]: [r[f] for f in FEATURES] for r in means.collect()}  # a row per cluster
    spark.createDataFrame([(i, centres[i]) for i in means], "cluster_id int, centre array<double>").coalesce(1).write.parquet(run.path("centres"))

    given = run.table("cluster_models")
    model_id = (given.agg(F.max("model_id")).first()[0] or 0) + 1
    clipper, _ = pipeline_parts(preprocessing)
    model = StoredModel(model_id, selection.KMEANS, len(means), "candidate", None, None, None, means, clipper.fences())
    ratio = scoring.score_raw(readings.select(ROW_ID, *CHANNELS), model).select("ratio")
    threshold = exact_quantiles(run.store(ratio, "training_ratios"), ["ratio"], [0.95])["ratio"][0]

    new = spark.createDataFrame([(model_id, model.algo, model.k, model.status, threshold)], "model_id long, algo string, k int, status string, combined_threshold double")
    new = new.withColumn("trained_at", F.current_timestamp().cast("timestamp_ntz"))
    centroids = [(model_id, c, f, v) for c, vs in means.items() for f, v in zip(FEATURES, vs)]
    fences = [(model_id, c, *model.fences[c]) for c in CHANNELS]
    _save_models(run, {
        "cluster_models": given.unionByName(new, allowMissingColumns=True),
        "model_centroids": run.table("model_centroids").unionByName(spark.createDataFrame(centroids, "model_id long, cluster_id int, feature string, mean_value double")),
        "model_fences": run.table("model_fences").unionByName(spark.createDataFrame(fences, "model_id long, channel string, lo double, hi double")),
    })
    return model_id


def _save_models(run: Run, tables: dict[str, DataFrame]) -> None:
    for name, table in tables.items():
        table.coalesce(1).write.mode("overwrite").parquet(f"{run.path('models')}/{name}.parquet")


def separations(spark: SparkSession, trained: str, model_id: int, readings: DataFrame) -> dict[int, float | None]:
    """How well each model separates `readings`: the mean squared-distance silhouette of its labelling, in the feature
    space that the model `model_id`, saved in the folder `trained`, was trained in. Needs nothing but that folder."""
    preprocessing = PipelineModel.load(f"{trained}/preprocessing")
    ranges = pipeline_parts(preprocessing)[1].ranges()
    rows = preprocessing.transform(readings).select(SCALED).persist()
    centres = {m: scaled_centres(model, ranges) for m, model in load_models(spark, f"{trained}/models").items()}
    centres[model_id] = {r["cluster_id"]: r["centre"] for r in spark.read.parquet(f"{trained}/centres").collect()}
    found = silhouettes(rows, {m: [c[i] for i in sorted(c)] for m, c in centres.items()})
    rows.unpersist()
    return found


def promoted(statuses: dict[int, str], quality: dict[int, float | None], challenger: int) -> dict[int, str]:
    """The models' statuses after the challenger has met the active model: it takes over only if strictly better."""
    active = next((m for m, s in statuses.items() if s == "active"), None)
    score = lambda m: float("-inf") if m is None or quality.get(m) is None else quality[m]
    if score(challenger) > score(active):
        return statuses | ({} if active is None else {active: "retired"}) | {challenger: "active"}
    return statuses | {challenger: "candidate"}


def retrain_and_promote(spark: SparkSession, folder: str, cutoff: str = CUTOFF, ks: Iterable[int] = KS) -> DataFrame:
    """Train a model on the readings from before `cutoff`, compare it with all stored models on the readings since, and
    publish the updated model tables as `models`. One row per model: its id, k, silhouette and status."""
    run = Run(spark, folder, "training")
    clean = run.store(ingest.clean_readings(spark, folder).withColumn("later", since(cutoff)), "raw")
    challenger = train(run, clean.where("not later"), ks)
    quality = separations(spark, run.dir, challenger, clean.where("later"))
    models = load_models(spark, run.path("models"))
    statuses = promoted({m: model.status for m, model in models.items()}, quality, challenger)

    rows = [(m, models[m].k, quality[m], statuses[m]) for m in models]
    result = run.store(spark.createDataFrame(rows, "model_id long, k int, silhouette double, status string").coalesce(1), "comparison")
    updated = run.store(read_table(spark, run.path("models"), "cluster_models").drop("status").join(result.select("model_id", "status"), "model_id"), "updated_models")
    _save_models(run, {"cluster_models": updated})
    run.publish("models")
    return result


def score_with_new_model(spark: SparkSession, folder: str, cutoff: str = CUTOFF, ks: Iterable[int] = KS) -> DataFrame:
    """Train a model on the readings from before `cutoff` and score those recorded since with what was saved of it.
    Readings with a missing or non-finite channel go to the run's rejects table."""
    run = Run(spark, folder, "training")
    model_id = train(run, run.store(ingest.clean_readings(spark, folder).where(~since(cutoff)), "raw"), ks)
    new = run.store(readings_to_score(run.table("sensor_readings").where(since(cutoff))), "new_readings")
    complete, rejected = scoring.split_scorable(new)
    run.store(rejected, "rejects")
    model = pick_model(load_models(spark, run.path("models")), model_id)
    return scoring.score(complete, model).drop("magnitudes").withColumn("threshold", F.lit(model.combined_threshold))
