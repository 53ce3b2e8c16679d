"""Jobs that persist results: CSV line loads, the station catalog, forecasts, thresholds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from spokestat.operators.quality import check_quality, quality_report
from spokestat.operators.cleaning import clean_trips, deduplicate_trips
from spokestat.plans import queries
from spokestat.plans.ingest import write_cleaned_copies
from spokestat.plans.trip_files import load_trip_files, stored_trip_files
from spokestat.schemas import TRIP_COLUMNS
from spokestat.sources.csv_lines import load_csv_lines
from spokestat.tables import read_table

MERGED_AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def test_csv_lines_load_twice_without_duplicates(spark, tiny_dir, scratch):
    lines = read_table(spark, tiny_dir, "trip_csv_lines")
    ok, bad = os.path.join(scratch, "ok"), os.path.join(scratch, "bad")
    load_csv_lines(lines, ok, bad)
    n = spark.read.parquet(ok).count()
    load_csv_lines(lines, ok, bad)
    assert spark.read.parquet(ok).count() == n > 0


def test_the_last_delivery_of_a_trip_file_decides_what_is_stored(spark, scratch):
    # made-up deliveries of two files; the second trip ends before it starts
    header = ",".join(TRIP_COLUMNS)
    trip, backwards = (f"R1,classic_bike,2026-01-05 10:00:00,2026-01-05 {end}:00,Ash,A,Birch,B,1,1,1,1,member"
                       for end in ("10:20", "09:00"))

    def load(**files):
        rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate((header, *lines), 1)]
        load_trip_files(spark.createDataFrame(rows, "file_name string, line_number bigint, line string"), scratch)
        return {r[0]: tuple(r[1:]) for r in stored_trip_files(spark, scratch).collect()}

    assert load(a=[trip, backwards, "cut,short"], b=[trip]) == {"a": (2, 1, 20.0, 1), "b": (1, 1, 20.0, 0)}
    for _ in range(2):
        assert load(a=[trip, trip]) == {"a": (2, 2, 40.0, 0), "b": (1, 1, 20.0, 0)}
    assert load(a=[], b=["cut,short"]) == {"a": (0, 0, 0.0, 0), "b": (0, 0, 0.0, 1)}


def test_a_corrected_file_leaves_no_earlier_rows_or_rejects(spark, scratch):
    # made-up deliveries: the first has a line with too few fields, the second is clean, the third empty
    header = ",".join(TRIP_COLUMNS)
    trip = "R1,classic_bike,2026-01-05 10:00:00,2026-01-05 10:20:00,Ash,A,Birch,B,1,1,1,1,member"
    ok, bad = os.path.join(scratch, "ok"), os.path.join(scratch, "bad")

    def load(*lines):
        rows = [("a b=1.csv", i, line) for i, line in enumerate((header, *lines), 1)]
        load_csv_lines(spark.createDataFrame(rows, "file_name string, line_number bigint, line string"), ok, bad)
        return spark.read.parquet(ok).count(), spark.read.parquet(bad).count()

    assert [load(trip, "cut,short"), load(trip, trip), load(), load()] == [(1, 1), (2, 0), (0, 0), (0, 0)]


def test_a_file_without_clean_trips_gets_an_empty_copy(spark, tiny_dir, scratch):
    raw = read_table(spark, tiny_dir, "rides_raw")
    name = raw.first().source_file
    out = os.path.join(scratch, "cleaned")
    write_cleaned_copies(clean_trips(raw), raw, out)
    others = spark.read.option("header", True).csv(out).where(F.col("source_file") != name).count()
    emptied = raw.where(F.col("source_file") == name).withColumn("ride_id", F.lit(None).cast("string"))
    write_cleaned_copies(clean_trips(emptied), emptied, out)
    assert spark.read.option("header", True).csv(out).count() == others > 0


def test_forecast_append_is_replay_safe(spark, tiny_dir, scratch):
    path = os.path.join(scratch, "forecasts")
    f = queries.demand_forecast(spark, tiny_dir)
    queries.append_forecasts(f, path)
    queries.append_forecasts(queries.demand_forecast(spark, tiny_dir), path)
    assert spark.read.parquet(path).count() == f.count()


def test_quality_thresholds_fail_the_run(spark, tiny_dir):
    report = quality_report(read_table(spark, tiny_dir, "rides_raw"))
    check_quality(report, {"missing_ride_id": 0.5})
    with pytest.raises(ValueError):
        check_quality(report, {"dropped_by_cleaning": 0.0})
