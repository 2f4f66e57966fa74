"""Ingest: typing, deduplication and precedence, compared with DuckDB on the landed tables."""

from __future__ import annotations

import pytest
from conftest import assert_matches, duck, folder
from pyspark.sql import functions as F

from motionlens.operators import quality
from motionlens.plans import ingest
from motionlens.sources.readings import normalize_column_name, type_legacy


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clean_readings_match_sql(spark, sf):
    f = folder(sf)
    assert_matches(ingest.ingest_readings(spark, f), duck(f), ingest.CLEAN_READINGS_SQL)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_typing_and_null_profile_match_sql(spark, sf):
    f = folder(sf)
    con = duck(f)
    assert_matches(ingest.coerce_types(spark, f), con, ingest.COERCE_TYPES_SQL)
    assert_matches(ingest.null_profile(spark, f), con, ingest.NULL_PROFILE_SQL)


def test_one_row_per_reading_and_current_wins(spark):
    f = folder("odd")
    clean = ingest.clean_readings(spark, f)
    assert clean.count() == clean.select("row_id").distinct().count()
    raw_ids = spark.read.parquet(f"{f}/sensor_readings.parquet").select(F.col("reading_id").alias("row_id")).distinct()
    legacy_rows = clean.filter("source = 'legacy'")
    assert legacy_rows.join(raw_ids, "row_id").count() == 0


def test_legacy_text_rules(spark):
    rows = [
        (1, "3.0", " 4.5 ", "x", "1,25", "NaN", "inf", "-inf", "", "1e999", "1d", "0x1p3", "+.5", "3.0", "s1", None),
        (2, "1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "1.2E1", "2.5", "", "note"),
        (3, "1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12", "unlabelled", " s3 ", None),
    ]
    cols = "reading_id long, alx string, aly string, alz string, glx string, gly string, glz string, arx string, ary string, arz string, grx string, gry string, grz string, Activity string, subject string, export_note string"
    typed = {r["row_id"]: r for r in type_legacy(spark.createDataFrame(rows, cols)).collect()}
    a = typed[1]
    assert a["al_x"] == 3.0 and a["al_y"] == 4.5
    assert [a[c] for c in ("al_z", "gl_x", "gl_y", "gl_z", "ar_x", "ar_y", "ar_z", "gr_x", "gr_y")] == [None] * 9
    assert a["gr_z"] == 0.5 and a["activity"] == 3 and a["subject"] == "s1"
    assert typed[2]["gr_z"] == 12.0 and typed[2]["activity"] is None and typed[2]["subject"] is None
    assert typed[3]["activity"] is None and typed[3]["subject"] == " s3 "


def test_normalize_rule_is_idempotent(spark):
    names = ["alx", "grz", "Activity", "subject", "al_x", "ALX", "alxx", "arq", "export_note"]
    once = [normalize_column_name(n) for n in names]
    assert once == ["al_x", "gr_z", "Activity", "subject", "al_x", "ALX", "alxx", "arq", "export_note"]
    assert [normalize_column_name(n) for n in once] == once
    out = ingest.normalize_columns(spark, folder("sf0.001")).collect()
    assert out[0]["position"] == 1 and out[1]["original"] == "alx" and out[1]["normalized"] == "al_x"


def test_schema_report_and_required_columns(spark):
    f = folder("sf0.001")
    report = {(r["table_name"], r["column_name"]): r["status"] for r in ingest.validate_schema(spark, f).collect()}
    assert report[("legacy_readings", "activity")] == "present"
    assert report[("legacy_readings", "export_note")] == "extra"
    assert report[("sensor_readings", "firmware")] == "extra"
    broken = spark.read.parquet(f"{f}/legacy_readings.parquet").drop("grz")
    with pytest.raises(quality.ValidationError):
        quality.require_columns({"legacy_readings": broken})


def test_schema_report_matches_sql(spark):
    f = folder("odd")
    assert_matches(ingest.validate_schema(spark, f), duck(f), ingest.VALIDATE_SCHEMA_SQL)


def test_row_count_check_is_strict(spark):
    f = folder("sf0.001")
    n = ingest.clean_readings(spark, f).count()
    assert ingest.row_count_check(spark, f, n).first()["passed"] is False
    assert ingest.row_count_check(spark, f, n - 1).first()["passed"] is True
    with pytest.raises(quality.ValidationError):
        quality.require_row_count(ingest.clean_readings(spark, f), n)


def test_stage_roundtrip_replaces_schema(spark):
    f = folder("sf0.001")
    back = ingest.stage_table_roundtrip(spark, f)
    clean = ingest.clean_readings(spark, f)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in clean.schema]
    assert back.count() == clean.count()


def test_csv_source_keeps_text_as_written(spark, tmp_path):
    from motionlens.sources.csv import read_csv, write_csv

    # Made-up export rows: padded values, an empty value, a null and a note spanning lines.
    rows = [("1", " 4.5 ", "", "a, b\nc"), ("2", "x", None, "plain")]
    df = spark.createDataFrame(rows, "reading_id string, alx string, Activity string, export_note string")
    write_csv(df, str(tmp_path / "out"))
    back = {r["reading_id"]: r for r in read_csv(spark, str(tmp_path / "out")).collect()}
    assert back["1"]["alx"] == " 4.5 " and back["1"]["export_note"] == "a, b\nc"
    assert back["2"]["Activity"] is None and back["1"]["Activity"] in ("", None)


def test_tasks_keep_their_size_when_readings_are_compared(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 50)
    twice = spark.range(1_000).selectExpr("id AS row_id", "id % 3 AS activity")
    kept = quality.prefer_current(twice.unionByName(twice), None)
    sizes = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1_000 and max(sizes) < 100
