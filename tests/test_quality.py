"""Repeats and versions of raw trips: what counts as equal, and how little of a row is held to find out."""

import datetime as dt

import pytest

from spokestat.operators.predictions import prediction_replays
from spokestat.operators.quality import RAW_COLUMNS, conflicting_ride_versions, quality_report
from spokestat.schemas import RAW_TRIP_SCHEMA

SCHEMA = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in RAW_TRIP_SCHEMA), "source_file string", "file_modified_at timestamp"])
TRIP = {"ride_id": "A", "rideable_type": "classic_bike", "started_at": "2025-01-01 08:00:00", "ended_at": "2025-01-01 08:10:00",
        "start_station_name": "Pier", "start_station_id": "S1", "end_station_name": "Park", "end_station_id": "S2",
        "start_lat": 0.0, "start_lng": 1.5, "end_lat": 2.5, "end_lng": 3.5, "member_casual": "member",
        "source_file": "a.csv", "file_modified_at": dt.datetime(2025, 2, 1)}


def raw_trips(spark, *changes):
    return spark.createDataFrame([tuple((TRIP | change)[c] for c in RAW_COLUMNS) for change in changes], SCHEMA)


def failed(report):
    return {row["rule"]: (row["failed_rows"], row["total_rows"]) for row in report.collect()}


def test_repeats_are_whole_rows(spark):
    # made-up near-copies: values moved to the next column, null beside text that stands for it, and a signed zero
    rows = failed(quality_report(raw_trips(
        spark, {}, {}, {"start_lat": -0.0}, {"start_station_name": None, "start_station_id": "Pier"},
        {"start_station_name": "Pier", "start_station_id": None}, {"start_station_name": "-"}, {"start_station_name": None},
        {"start_station_name": ""}, {"ride_id": "NA"}, {"ride_id": None}, {"ride_id": None})))
    assert rows["exact_repeat"] == (3, 11)
    assert rows["repeated_ride_id"] == (7, 11)
    assert rows["missing_ride_id"] == (3, 11)


def test_report_of_no_rows(spark):
    rows = quality_report(raw_trips(spark, {}).where("false")).collect()
    assert len(rows) == 12
    assert all((r["failed_rows"], r["total_rows"], r["failed_share"]) == (0, 0, None) for r in rows)


def test_versions_of_a_ride(spark):
    later = {"source_file": "b.csv", "file_modified_at": dt.datetime(2025, 3, 1)}
    found = conflicting_ride_versions(raw_trips(
        spark, {}, {}, later | {"end_station_name": None}, later | {"end_station_name": "-"},
        {"ride_id": "same"}, later | {"ride_id": "same", "start_lat": -0.0}, {"ride_id": None}, {"ride_id": None, "end_lat": 9.0}))
    assert [tuple(r) for r in found.collect()] == [("A", 3, 4, 2, "a.csv", "b.csv")]


@pytest.mark.parametrize("report", [quality_report, conflicting_ride_versions])
def test_tasks_do_not_hold_whole_rows(spark, report):
    plan = report(raw_trips(spark, {}))._jdf.queryExecution().executedPlan().toString()
    holding = [line for line in plan.splitlines() if "keys=[" in line or "Exchange hash" in line or "Expand" in line]
    assert holding and not [line for line in holding if "end_station_name" in line]


def test_replays_count_different_predictions(spark):
    schema = ("ride_id string, start_station_id string, end_station_id string, ride_duration double, predicted_duration double, "
              "model_version string, batch_id long, predicted_at timestamp, writer string")
    at = dt.datetime(2025, 1, 1, 8, 0, 0, 1)
    row = lambda minutes, moment=at: ("A", "S1", "S2", 10.0, minutes, "v1", 1, moment, "batch")
    log = spark.createDataFrame([row(9.0), row(9.0), row(None), row(9.0, at.replace(microsecond=2))], schema)
    assert [(r["copies"], r["distinct_rows"]) for r in prediction_replays(log).collect()] == [(4, 3)]
