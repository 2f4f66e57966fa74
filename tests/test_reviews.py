"""Alarm episodes and the comparison of wearers."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from conftest import assert_matches, duck, folder

from motionlens.plans import episodes, scoring, wearers

SCHEMA = "row_id long, subject string, recorded_at timestamp_ntz, anomaly_score double, is_anomaly boolean"


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_jobs_match_their_reference_sql(spark, sf):
    f = folder(sf)
    assert_matches(episodes.alarm_episodes(spark, f), duck(f), episodes.ALARM_EPISODES_SQL)
    assert_matches(wearers.compare_wearers(spark, f), duck(f), wearers.COMPARE_WEARERS_SQL, rel=1e-7)


def test_every_timed_alarm_is_in_one_episode(spark):
    f = folder("sf0.001")
    flagged, _, _ = scoring.flagged(spark, f, keep=["recorded_at"])
    found = episodes.episodes(flagged).agg({"flagged": "sum"}).first()[0]
    assert found == flagged.where("is_anomaly AND recorded_at IS NOT NULL").count() > 0


def test_episodes_end_only_after_more_than_the_gap(spark):
    start = datetime(2026, 3, 1, 20)
    at = lambda hours, more=0: start + timedelta(hours=hours, microseconds=more)
    rows = [
        (1, "a", at(0), 0.5, True), (2, "a", at(1), 0.1, False), (3, "a", at(6), 0.9, True), (4, "a", at(12), 0.9, True),  # exactly the gap
        (5, "a", at(18, 1), 0.2, True), (6, "a", at(17), 0.1, False),  # just beyond it
        (7, "A", at(0), 0.3, True), (8, "A", at(0), 0.3, True), (9, "A", None, 1.0, True), (10, "b", at(0), 0.1, False),
    ]
    got = sorted(map(tuple, episodes.episodes(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()))
    assert got == [("A", at(0), at(0), 2, 2, 0.3, 7), ("a", at(0), at(12), 3, 4, 0.9, 3), ("a", at(18, 1), at(18, 1), 1, 1, 0.2, 5)]
    assert episodes.episodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_wearer_is_compared_with_others_in_the_same_activity(spark):
    rows = [(1, "a", 1.0, 5.0), (1, "a", 3.0, 5.0), (1, "b", 4.0, 5.0), (1, "c", 8.0, 5.0), (2, "a", 100.0, 5.0)]
    got = {(r.subject, r.feature): tuple(r)[2:5] for r in wearers.compared(spark.createDataFrame(rows, "activity int, subject string, x double, flat double"), ["x", "flat"]).collect()}
    assert got["a", "x"] == (2, 2.0, 6.0) and got["b", "x"] == (1, 4.0, 4.0) and got["c", "flat"] == (1, 5.0, 5.0) and len(got) == 6
