"""Corrected re-deliveries against a ride-by-ride comparison, and the merge into a stored warehouse table."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from spokestat.operators.cleaning import clean_trips
from spokestat.plans.corrections import MERGED_AT, run_corrections_merge, trip_corrections_merge
from spokestat.schemas import LENGTH_LIMITS, TRIP_COLUMNS
from spokestat.sources.warehouse import PARTITION_COLUMNS, read_trip_table
from spokestat.tables import read_table


def test_updated_trips_match_a_ride_by_ride_comparison(spark, small_dir):
    versions = {}
    for row in clean_trips(read_table(spark, small_dir, "rides_raw"), keep=("file_modified_at",)).toLocalIterator():
        newest = versions.get(row.ride_id)
        order = (row.file_modified_at, row.source_file)
        # within one file the earlier start and end win, as in deduplication
        if (newest is None or order > (newest.file_modified_at, newest.source_file)
                or (order == (newest.file_modified_at, newest.source_file)
                    and (row.started_at, row.ended_at) < (newest.started_at, newest.ended_at))):
            versions[row.ride_id] = row
    expected = {}
    for trip in read_table(spark, small_dir, "bike_trips").toLocalIterator():
        new = versions.get(trip.ride_id)
        if (new and new.file_modified_at > trip.updated_at and any(new[c] != trip[c] for c in TRIP_COLUMNS)
                and all(new[c] is None or len(new[c]) <= n for c, n in LENGTH_LIMITS.items())):
            expected[trip.id] = (trip.created_at, new.trip_duration_minutes, *[new[c] for c in TRIP_COLUMNS])
    found = trip_corrections_merge(spark, small_dir).collect()
    assert {r.id: (r.created_at, r.trip_duration_minutes, *[r[c] for c in TRIP_COLUMNS]) for r in found} == expected
    assert len(found) == len(expected) > 0


def test_merge_changes_only_corrected_trips(spark, small_dir, scratch):
    path, quarantine = os.path.join(scratch, "trips"), os.path.join(scratch, "quarantine")
    before = read_table(spark, small_dir, "bike_trips")
    # few enough corrections to leave whole months alone
    some = F.col("ride_id").like("00%")
    raw = read_table(spark, small_dir, "rides_raw").where(some)
    before.write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    expected = trip_corrections_merge(spark, small_dir).where(some)
    ids = [r.id for r in expected.collect()]
    touched = {(r.year, r.month) for frame in (before.where(F.col("id").isin(ids)), expected) for r in frame.collect()}
    files = {f for f in glob.glob(f"{path}/year=*/month=*/*.parquet")
             if not any(f"year={y}/month={m}/" in f for y, m in touched)}
    assert run_corrections_merge(spark, raw, path, quarantine, MERGED_AT) == expected.count()
    stored = read_trip_table(spark, path)
    whole = before.join(expected.select("id"), "id", "left_anti").select(stored.columns).unionByName(expected)
    assert stored.exceptAll(whole).isEmpty() and stored.count() == before.count()
    assert files and all(os.path.exists(f) for f in files)
    assert run_corrections_merge(spark, raw, path, quarantine, MERGED_AT + dt.timedelta(days=1)) == 0


def test_a_month_that_loses_its_last_trip_becomes_empty(spark, scratch):
    # made-up ride that is first delivered with the wrong month and station name
    names = "ride_id rideable_type started_at ended_at start_station_name start_station_id end_station_name end_station_id".split()

    def delivery(start, name, modified):
        row = dict(zip(names, ["R1", "classic_bike", start, start[:11] + "23:00:00", name, "A", "Birch", "B"], strict=True))
        return spark.createDataFrame([row], ", ".join(f"{n} string" for n in names)).selectExpr(
            "*", "1D start_lat", "1D start_lng", "1D end_lat", "1D end_lng", "'member' member_casual",
            f"'{modified}.csv' source_file", f"timestamp'{modified} 00:00:00' file_modified_at")

    from spokestat.plans.ingest import run_daily_ingest

    path, other = os.path.join(scratch, "trips"), os.path.join(scratch, "other")
    first = delivery("2026-01-05 10:00:00", "Ash", "2026-02-01")
    run_daily_ingest(spark, first, path, os.path.join(scratch, "cleaned"), other, dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc))
    second = delivery("2026-03-05 10:00:00", "Ash", "2026-04-01")
    too_long = delivery("2026-03-05 10:00:00", "x" * 256, "2026-05-01")
    quarantine = os.path.join(scratch, "quarantine")
    assert run_corrections_merge(spark, first.unionByName(second).unionByName(too_long), path, quarantine, MERGED_AT) == 0
    assert spark.read.parquet(quarantine).select("broken_limits").collect()[0][0] == ["start_station_name"]
    assert run_corrections_merge(spark, first.unionByName(second), path, quarantine, MERGED_AT) == 1
    assert [(r.id, r.year, r.month) for r in read_trip_table(spark, path).collect()] == [(1, 2026, 3)]
