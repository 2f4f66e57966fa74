"""Alarm episodes: a wearer's flagged readings that lie close in time, joined so that staff review alarms, not readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlens.plans import ingest, scoring
from motionlens.plans.stages import Run
from motionlens.schema import ROW_ID, SUBJECT

GAP = timedelta(hours=6)

# Reference SQL (DuckDB) of the episodes with the default gap.
ALARM_EPISODES_SQL = f"""
WITH fl AS ({scoring.FLAG_ANOMALIES_SQL}),
timed AS (SELECT row_id, subject, recorded_at FROM ({ingest.CLEAN_READINGS_SQL}) WHERE recorded_at IS NOT NULL),
alarms AS (SELECT t.*, fl.anomaly_score FROM timed t JOIN fl USING (row_id) WHERE fl.is_anomaly),
marked AS (SELECT *, recorded_at > lag(recorded_at) OVER w + INTERVAL 6 HOUR AS fresh FROM alarms
           WINDOW w AS (PARTITION BY subject ORDER BY recorded_at, row_id)),
numbered AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY subject ORDER BY recorded_at, row_id) AS episode FROM marked),
e AS (SELECT subject, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS flagged, max(anomaly_score) AS peak_score,
             first(row_id ORDER BY anomaly_score DESC, row_id) AS peak_row_id FROM numbered GROUP BY subject, episode)
SELECT e.subject, started_at, ended_at, flagged, count(*) AS readings, peak_score, peak_row_id
FROM e JOIN timed t ON t.subject = e.subject AND t.recorded_at BETWEEN started_at AND ended_at GROUP BY ALL
"""


def _joined(pieces: DataFrame, gap: timedelta, *keys: str) -> DataFrame:
    """Pieces of episodes with equal `keys`, joined where one starts at most `gap` after the end of those before it."""
    in_order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn("fresh", F.coalesce(F.col("started_at") > before + F.lit(gap), F.lit(False)).cast("long"))
    numbered = marked.withColumn("episode", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "episode").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("flagged").alias("flagged"), F.max("peak").alias("peak")
    ).drop("episode")


def episodes(flagged: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """One row per episode of readings with the columns row_id, subject, recorded_at, anomaly_score and is_anomaly.

    Alarms are joined within each day first. That leaves a few pieces per wearer and day however many readings a
    wearer has, and only these are then joined across days. Readings without a time are left out.
    """
    timed = flagged.where(F.col("recorded_at").isNotNull()).withColumn("day", F.to_date("recorded_at"))
    peak = F.struct(F.col("anomaly_score").alias("score"), (-F.col(ROW_ID)).alias("row"))  # ties to the lowest row id
    alarms = timed.where("is_anomaly").select(
        SUBJECT, "day", F.col("recorded_at").alias("started_at"), F.col("recorded_at").alias("ended_at"), F.lit(1).cast("long").alias("flagged"), peak.alias("peak")
    )
    found = _joined(_joined(alarms, gap, SUBJECT, "day"), gap, SUBJECT)

    # A reading belongs to at most one episode, which is looked up among the few of its wearer and day.
    daily = found.withColumn("day", F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at"))))
    within = timed.select(SUBJECT, "day", "recorded_at").join(daily, [SUBJECT, "day"]).where("recorded_at BETWEEN started_at AND ended_at")
    return within.groupBy(SUBJECT, "started_at", "ended_at", "flagged", "peak").agg(F.count("*").alias("readings")).select(
        SUBJECT, "started_at", "ended_at", "flagged", "readings", F.col("peak.score").alias("peak_score"), (-F.col("peak.row")).alias("peak_row_id")
    )


def alarm_episodes(spark: SparkSession, folder: str, gap: timedelta = GAP) -> DataFrame:
    """Episodes of the readings flagged under the active model."""
    flagged, _, _ = scoring.flagged(spark, folder, run=Run(spark, folder, "episodes"), keep=["recorded_at"])
    return episodes(flagged, gap)
