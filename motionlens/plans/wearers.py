"""Wearers whose sensors read differently from other wearers' in the same activities, as with a loose or wrongly
mounted device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.operators import features as feat
from motionlens.plans import features, ingest
from motionlens.plans import sqlparts as sql
from motionlens.plans.stages import Run
from motionlens.schema import CHANNELS, FEATURES, LABEL, SUBJECT

# Reference SQL (DuckDB) of the comparison: one row per reading and feature, with the mean of the others.
COMPARE_WEARERS_SQL = f"""
WITH {sql.feature_ctes(ingest.CLEAN_READINGS_SQL)},
v AS (UNPIVOT (SELECT activity, subject, {sql.features_list()} FROM m) ON {sql.features_list()} INTO NAME feature VALUE x),
s AS (SELECT feature, stddev_pop(x) AS sd, min(x) = max(x) AS flat FROM v GROUP BY feature),
own AS (SELECT feature, activity, subject, count(*) AS n, sum(x) AS total FROM v GROUP BY ALL),
o AS (SELECT a.feature, a.activity, a.subject, sum(b.total) / sum(b.n) AS expected
      FROM own a JOIN own b ON a.feature = b.feature AND a.activity = b.activity AND a.subject <> b.subject GROUP BY ALL),
w AS (SELECT subject, feature, count(*) AS readings, avg(x) AS mean_value, avg(expected) AS expected_value
      FROM v JOIN o USING (feature, activity, subject) GROUP BY ALL)
SELECT subject, feature, readings, mean_value, expected_value, CASE WHEN flat THEN 0.0 ELSE (mean_value - expected_value) / sd END AS shift
FROM w JOIN s USING (feature)
"""


def compared(rows: DataFrame, names: list[str] = FEATURES) -> DataFrame:
    """Per subject and feature: its mean, the mean expected from other subjects in the same activities, and their
    difference in standard deviations of the feature. Readings of activities that no other subject has don't count.

    The readings are summed up per activity and subject first; everything else works on these sums.
    """
    spread = rows.agg(*(F.stddev_pop(c).alias(c) for c in names)).first()
    own = rows.groupBy(LABEL, SUBJECT).agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in names))
    everyone = own.groupBy(LABEL).agg(F.sum("n").alias("all_n"), *(F.sum(c).alias(f"all_{c}") for c in names))
    others = own.join(everyone, LABEL).where("all_n > n")
    expected = lambda c: F.col("n") * (F.col(f"all_{c}") - F.col(c)) / (F.col("all_n") - F.col("n"))
    sums = others.groupBy(SUBJECT).agg(
        F.sum("n").alias("readings"), *(F.struct(F.sum(c).alias("own"), F.sum(expected(c)).alias("expected")).alias(c) for c in names)
    )

    def row(c: str):
        mean, wanted = F.col(c)["own"] / F.col("readings"), F.col(c)["expected"] / F.col("readings")
        shift = (mean - wanted) / F.lit(spread[c]) if spread[c] else F.lit(0.0)
        return F.struct(F.lit(c).alias("feature"), "readings", mean.alias("mean_value"), wanted.alias("expected_value"), shift.alias("shift"))

    return sums.select(SUBJECT, F.inline(F.array(*map(row, names))))


def compare_wearers(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison over all clean readings, with channels clipped to their fences."""
    clean = features.clean_stage(spark, folder, Run(spark, folder, "wearers"))
    clipped = feat.FenceClipper(CHANNELS).fit(clean).transform(clean)
    return compared(feat.SensorMagnitudes().transform(clipped))
