"""Fences, clipping, magnitudes and scaling."""

from __future__ import annotations

import pytest
from conftest import assert_matches, duck, folder
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from motionlens.operators import features as feat
from motionlens.operators.quantiles import exact_quantiles, select_ranks
from motionlens.plans import features
from motionlens.schema import CHANNELS


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "al_x double")
    q1, q3, lo, hi = feat.iqr_fences(df, ["al_x"])["al_x"]
    assert (q1, q3, lo, hi) == (1.75, 3.25, -0.5, 5.5)


def test_narrowing_equals_sorting_at_every_size(spark):
    df = spark.read.parquet(f"{folder('sf0.01')}/sensor_readings.parquet").select(*CHANNELS).dropna()
    df = df.filter(" AND ".join(f"abs({c}) < double('inf')" for c in CHANNELS))
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    want = df.agg(*(F.percentile(c, probs) for c in CHANNELS[:4])).first()
    for small in (1, 100_000):
        got = exact_quantiles(df, CHANNELS[:4], probs, small)
        assert all(got[c] == pytest.approx(list(w), rel=1e-12) for c, w in zip(CHANNELS, want))


def test_quantiles_of_hot_single_and_missing_values(spark):
    rows = [(5.0, 1.0 if i == 3 else None, None) for i in range(500)] + [(float(i), None, None) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = exact_quantiles(df, ["a", "b", "c"], [0.0, 0.5, 0.99, 1.0], 2)
    values = sorted(a for a, _, _ in rows)
    assert got["a"] == pytest.approx([values[0], 5.0, values[593] * 0.99 + values[594] * 0.01, 99.0])
    assert got["b"] == [1.0] * 4 and got["c"] == [None] * 4


def test_selection_handles_a_hot_value(spark):
    rows = [("g", 5.0)] * 500 + [("g", float(i)) for i in range(100)]
    long = spark.createDataFrame(rows, "g string, v double")
    got = select_ranks(long, {"g": {0, 99, 100, 350, 599}}, buckets=4, small=2)
    values = sorted(v for _, v in rows)
    assert {k: got[("g", k)] for k in (0, 99, 100, 350, 599)} == {k: values[k] for k in (0, 99, 100, 350, 599)}


def test_clipping_laws_and_constant_scaling(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, 7.0), (4, 4.0, 7.0), (5, 100.0, 7.0), (6, None, 7.0)], "row_id long, a double, b double")
    clipper = feat.FenceClipper(["a", "b"]).fit(df)
    once = clipper.transform(df)
    twice = clipper.transform(once)
    assert once.collect() == twice.collect()
    got = {r["row_id"]: r["a"] for r in once.collect()}
    lo, hi = clipper.fences()["a"]
    assert got[6] is None and got[2] == 2.0 and got[5] == hi and lo <= min(v for v in got.values() if v is not None)
    scaled = feat.FeatureScaler(["a", "b"], "s").fit(once).transform(once)
    assert all(r["s"][1] == 0.5 for r in scaled.filter("a IS NOT NULL").collect())


def test_build_features_match_sql(spark):
    f = folder("sf0.01")
    assert_matches(features.build_features(spark, f), duck(f), features.BUILD_FEATURES_SQL, rel=1e-9)


def test_activity_intensity_matches_sql(spark):
    f = folder("sf0.001")
    assert_matches(features.activity_intensity(spark, f), duck(f), features.ACTIVITY_INTENSITY_SQL)


def test_saved_preprocessing_reapplies_identically(spark):
    f = folder("sf0.001")
    result = features.build(spark, f)
    loaded = PipelineModel.load(result.run.path("preprocessing"))
    again = loaded.transform(spark.read.parquet(result.run.path("raw"))).select(*result.features.columns)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, result.features.collect()))
    clipper, _ = feat.pipeline_parts(loaded)
    reclipped = clipper.transform(result.features).select("row_id", *CHANNELS)
    assert sorted(map(tuple, reclipped.collect())) == sorted(map(tuple, result.features.select("row_id", *CHANNELS).collect()))
