"""Warehouse loading jobs: writes, constraint checks and reruns."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokestat.operators.cleaning import clean_trips
from spokestat.plans import ingest
from spokestat.sources.warehouse import create_trip_table, read_trip_table, sole_writer
from spokestat.streaming.ingest import ingest_batch, ingest_rows
from spokestat.tables import read_table

LOAD_TIME = dt.datetime(2027, 1, 5, 2, 30, tzinfo=dt.timezone.utc)


def test_daily_ingest_appends_new_rides_once(spark, tiny_dir, scratch):
    raw = read_table(spark, tiny_dir, "rides_raw")
    warehouse = os.path.join(scratch, "bike_trips")
    cleaned_dir = os.path.join(scratch, "cleaned")
    quarantine = os.path.join(scratch, "quarantine")
    validation = ingest.run_daily_ingest(spark, raw, warehouse, cleaned_dir, quarantine, LOAD_TIME).first()
    table = read_trip_table(spark, warehouse)
    n = table.count()
    assert validation.total_trips == n > 0
    assert table.select("ride_id").distinct().count() == n
    assert table.select("id").distinct().count() == n
    # One cleaned copy per source file, partitioned by file.
    parts = {p for p in os.listdir(cleaned_dir) if p.startswith("source_file=")}
    assert len(parts) == clean_trips(raw).select("source_file").distinct().count()
    # Ids have no gaps, and no staged copy stays behind.
    assert table.agg(F.min("id"), F.max("id")).first() == (1, n)
    assert os.listdir(f"{warehouse}_staging") == []
    # The table is partitioned by year and month.
    assert any(p.startswith("year=") for p in os.listdir(warehouse))
    # The second run appends nothing.
    ingest.run_daily_ingest(spark, raw, warehouse, cleaned_dir, quarantine, LOAD_TIME)
    assert read_trip_table(spark, warehouse).count() == n
    # Rows breaking a length limit are quarantined with the limit broken.
    q = spark.read.parquet(quarantine)
    assert q.where(F.size("broken_limits") == 0).count() == 0


def test_daily_ingest_rows_respect_limits_and_ids(spark, small_dir):
    from spokestat.plans import queries

    rows = queries.daily_ingest(spark, small_dir, LOAD_TIME)
    existing = read_table(spark, small_dir, "bike_trips")
    assert rows.join(existing, "ride_id", "left_semi").count() == 0
    assert rows.agg(F.min("id")).first()[0] > existing.agg(F.max("id")).first()[0]
    assert rows.select("id").distinct().count() == rows.count()
    assert rows.where(F.char_length("member_casual") > 20).count() == 0
    assert rows.where(F.col("created_at") != F.lit(LOAD_TIME)).count() == 0


def test_constrained_load_rejects_and_leaves_table_unchanged(spark, scratch):
    from spokestat.schemas import RAW_TRIP_SCHEMA

    schema = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField("source_file", T.StringType()),
                                                 T.StructField("file_modified_at", T.TimestampType())])
    base = ["classic_bike", "2024-03-05 08:00:00", "2024-03-05 08:10:00", "A", "S1", "B", "S2",
            37.7, -122.5, 37.73, -122.46]
    at = dt.datetime(2024, 4, 1)
    good = [("G1", *base, "member", "f1.csv", at), ("G2", *base, "casual", "f1.csv", at)]
    warehouse = os.path.join(scratch, "wh")
    create_trip_table(spark, warehouse)
    assert ingest.run_constrained_load(spark, spark.createDataFrame(good, schema), warehouse, LOAD_TIME) == 2
    # Made-up bad loads: a repeated key, an already loaded ride, a 21-character rider type.
    later = dt.datetime(2024, 5, 1)
    for bad in ([("X1", *base, "member", "f2.csv", later), ("X1", *base, "member", "f2.csv", later)],
                [("G1", *base, "member", "f2.csv", later)],
                [("X2", *base, "m" * 21, "f2.csv", later)]):
        with pytest.raises(ingest.LoadRejected):
            ingest.run_constrained_load(spark, spark.createDataFrame(good + bad, schema), warehouse, LOAD_TIME)
        assert read_trip_table(spark, warehouse).count() == 2


def test_load_validation_day_bounds(spark, small_dir):
    trips = read_table(spark, small_dir, "bike_trips")
    day = trips.select(F.to_date("created_at").alias("d")).first()["d"]
    got = ingest.load_validation(trips, day).first()
    start = dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)
    expected = trips.where((F.col("created_at") >= F.lit(start))
                           & (F.col("created_at") < F.lit(start + dt.timedelta(days=1)))).count()
    assert got.total_trips == expected > 0
    empty = ingest.load_validation(trips, dt.date(1999, 1, 1)).first()
    assert (empty.total_trips, empty.unique_start_stations, empty.avg_duration) == (0, 0, None)


def test_overlapping_loads_repeat_no_ride_and_no_id(spark, tiny_dir, scratch):
    raw, live = read_table(spark, tiny_dir, "rides_raw"), read_table(spark, tiny_dir, "live_rides")
    path = os.path.join(scratch, "trips")
    load_time = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc)

    def daily(number):
        ingest.run_daily_ingest(spark, raw, path, os.path.join(scratch, f"cleaned{number}"), os.path.join(scratch, f"rest{number}"), load_time)

    def streamed(_):
        with sole_writer(spark, path):
            create_trip_table(spark, path)
            ingest_batch(spark, live, path, f"{path}_ride_index", f"{path}_rejected_rides")

    with ThreadPoolExecutor(3) as pool:
        for run in [pool.submit(job, i) for i, job in enumerate((daily, daily, streamed))]:
            run.result()
    stored = read_trip_table(spark, path).cache()
    nothing = stored.limit(0)
    expected = ingest.daily_ingest_rows(raw, nothing).select("ride_id").union(ingest_rows(live, nothing).select("ride_id")).distinct()
    assert stored.count() == stored.select("ride_id").distinct().count() == stored.select("id").distinct().count() == expected.count()
    assert not os.path.exists(f"{path}_writer")


def test_a_load_left_behind_is_named(spark, scratch):
    path = os.path.join(scratch, "trips")
    with sole_writer(spark, path), pytest.raises(TimeoutError, match="trips_writer"), sole_writer(spark, path, wait_seconds=0):
        pass
