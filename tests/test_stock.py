"""Station stock: hand-written expectations for made-up readings, the jobs that write, and the live status."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spokestat.operators import stock
from spokestat.plans import stock as jobs
from spokestat.sources.catalog import read_published
from spokestat.streaming.station_status import start_station_status
from spokestat.tables import read_table

READINGS = "station_id string, observed_at timestamp, bikes_available int, docks_available int"
TRIPS = "ride_id string, start_station_id string, started_at timestamp_ntz"


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def readings(spark, *rows):
    return spark.createDataFrame(rows, READINGS)


def test_history_keeps_the_fullest_usable_reading(spark):
    # made-up readings: repeats, a conflict, a missing count and a negative one
    given = readings(spark, ("A", at(1, 8), 3, 5), ("A", at(1, 8), 3, 5), ("A", at(1, 8), 4, 1), ("A", at(1, 8), 4, 2),
                     ("A", at(1, 9), None, 5), ("B", at(1, 9), -1, None), ("a", at(1, 8), 0, 0))
    assert {tuple(r) for r in stock.stock_history(given).collect()} == {("A", at(1, 8), 4, 2), ("a", at(1, 8), 0, 0)}
    assert {(r.station_id, r.reason) for r in stock.unusable_readings(given).collect()} == {
        ("A", "missing_bikes"), ("B", "negative_bikes")}


def outage_readings(spark):
    """Made-up readings with a gap in an outage, one over midnight, one still open and a closed station."""
    return readings(spark, ("A", at(1, 22), 1, 5), ("A", at(1, 23, 30), 0, 6), ("A", at(2, 3), 0, 6), ("A", at(2, 4, 15), 2, 4),
                    ("A", at(2, 5), 0, 6), ("B", at(1, 8), 0, 0), ("B", at(1, 9), 6, 0), ("B", at(1, 10), 0, 6), ("C", at(1, 1), 5, 5))


def test_outages_are_unbroken_runs(spark):
    found = {tuple(r) for r in stock.stock_outages(outage_readings(spark)).collect()}
    assert found == {
        ("A", "empty", at(1, 23, 30), at(2, 3), at(2, 4, 15), 2, 285.0), ("A", "empty", at(2, 5), at(2, 5), None, 1, None),
        ("B", "empty", at(1, 8), at(1, 8), at(1, 9), 1, 60.0), ("B", "empty", at(1, 10), at(1, 10), None, 1, None),
        ("B", "full", at(1, 8), at(1, 9), at(1, 10), 2, 120.0)}


def test_departures_lost_over_midnight(spark):
    # two days of made-up trips: A usually has 1 trip from 23:00, 0.5 from midnight and 2 from 04:00
    trips = [("A", at(1, 23)), ("A", at(2, 23)), ("A", at(1, 0)), ("A", at(1, 4)), ("A", at(1, 4, 1)), ("A", at(2, 4)), ("A", at(2, 4, 2))]
    frame = spark.createDataFrame([(str(i), *t) for i, t in enumerate(trips)], TRIPS)
    outages = stock.stock_outages(outage_readings(spark))
    found = {r.station_id: tuple(r)[1:] for r in stock.lost_departures(outages, frame).collect()}
    assert found == {"A": (2, 285.0, pytest.approx(0.5 * 1 + 0.5 + 0.25 * 2)), "B": (2, 60.0, 0.0)}
    nothing = stock.lost_departures(outages, frame.limit(0)).collect()
    assert {r.station_id: r.lost_departures for r in nothing} == {"A": 0.0, "B": 0.0}


def test_repeated_ingest_adds_no_reading_twice(spark, tiny_dir, scratch):
    feed = read_table(spark, tiny_dir, "bike_stock_snapshots")
    history, quarantine = os.path.join(scratch, "history"), os.path.join(scratch, "quarantine")
    early = feed.where(F.dayofmonth("observed_at") < 20)
    for delivery in (early, feed, early):
        jobs.run_stock_ingest(delivery, history, quarantine)
    columns = list(stock.HISTORY_COLUMNS)
    stored, expected = spark.read.parquet(history).select(columns), stock.stock_history(feed)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
    assert spark.read.parquet(quarantine).count() == stock.unusable_readings(feed).count() > 0


@pytest.mark.parametrize("parts", [2, 5])
def test_live_status_is_the_same_for_any_split_and_after_a_restart(spark, tiny_dir, scratch, parts):
    feed, catalog = read_table(spark, tiny_dir, "bike_stock_snapshots"), read_table(spark, tiny_dir, "bike_stations")
    files, root, state = (os.path.join(scratch, name) for name in ("files", "status", "state"))
    part = F.pmod(F.hash("observed_at", "bikes_available"), F.lit(parts))

    def run():
        stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(files)
        start_station_status(spark, stream, catalog, root, state, {"availableNow": True}).awaitTermination()

    for half in (part < 1, part >= 1):
        feed.where(half).repartition(parts, part).write.mode("append").parquet(files)
        run()
    # a replayed batch changes nothing
    from spokestat.streaming.station_status import merge_status

    merge_status(spark, feed.where(part == 1), catalog, root)
    expected = jobs.live_station_status(spark, tiny_dir)
    stored = read_published(spark, root)
    assert stored.count() == expected.count() > 0
    assert stored.exceptAll(expected).isEmpty()


def test_availability_model_beats_station_means_and_reloads(spark, small_dir, scratch):
    hours = jobs.station_stock_snapshots_report(spark, small_dir)
    scored = jobs.train_availability_model(hours, jobs.ORIGIN, os.path.join(scratch, "model")).cache()
    errors = scored.where("baseline_bikes is not null").agg(
        F.avg(F.abs(F.col("predicted_bikes") - F.col("actual_bikes"))), F.avg(F.abs(F.col("baseline_bikes") - F.col("actual_bikes")))).first()
    assert errors[0] < 0.9 * errors[1]
    catalog = read_table(spark, small_dir, "bike_stations")
    forecasts = jobs.availability_forecasts(hours.select("station_id"), catalog, os.path.join(scratch, "model"),
                                            jobs.MADE_AT, "v1").cache()
    assert forecasts.where("predicted_bikes is null or isnan(predicted_bikes) or predicted_bikes < 0").isEmpty()
    both = forecasts.join(scored, ["station_id", "hour"]).where(F.abs(forecasts.predicted_bikes - scored.predicted_bikes) > 1e-9)
    assert both.isEmpty()
    table = os.path.join(scratch, "forecasts")
    for _ in range(2):
        jobs.append_availability(forecasts, table)
    assert spark.read.parquet(table).count() == forecasts.count() >= 24 * catalog.count()


def test_no_earlier_stock_gives_no_predictions(spark, scratch):
    hours = stock.stock_by_hour(readings(spark, ("A", dt.datetime(2026, 12, 20), 1, 2)),
                                spark.createDataFrame([], "station_id string, capacity int"))
    assert jobs.train_availability_model(hours, jobs.ORIGIN, os.path.join(scratch, "model")).isEmpty()
