"""Trip CSV files on disk: directory scans, header checks and the newest file.

The CSV rows written here are made up for the tests.
"""

import datetime as dt
import os

import pytest

from spokestat.sources.csv_files import newest_csv_file, read_newest_trip_file, read_trip_directory
from tests.live_files import trip, write_live_file

T0 = dt.datetime(2026, 1, 1, 0, 0)


def test_directory_scan_keeps_file_names_and_nulls_tokens(spark, scratch):
    d = os.path.join(scratch, "raw")
    write_live_file(d, "a.csv", [trip("R1", "2026-01-01 08:00:00", "2026-01-01 08:10:00", start_station_id="NA")], T0)
    write_live_file(d, "b.csv", [trip("R2", "03/01/2026 08:00", "03/01/2026 08:20", member="N/A"),
                                 trip("R3", "2026-01-01 09:00:00", "2026-01-01 09:05:00", station="0412")],
                    T0 + dt.timedelta(hours=1))
    os.makedirs(os.path.join(d, "nested"))
    write_live_file(os.path.join(d, "nested"), "c.csv", [trip("R9", "x", "y")], T0)
    df = read_trip_directory(spark, d)
    rows = {r.ride_id: r for r in df.collect()}
    assert set(rows) == {"R1", "R2", "R3"}
    assert rows["R1"].start_station_id is None and rows["R1"].source_file == "a.csv"
    assert rows["R2"].member_casual is None
    assert rows["R3"].start_station_id == "0412"


def test_reordered_header_raises(spark, scratch):
    d = os.path.join(scratch, "bad")
    cols = ["ride_id", "ended_at", "rideable_type", "started_at", "start_station_name", "start_station_id",
            "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual"]
    write_live_file(d, "x.csv", [trip("R1", "2026-01-01 08:00:00", "2026-01-01 08:10:00")], T0, header=cols)
    with pytest.raises(Exception):
        read_trip_directory(spark, d).collect()


def test_newest_file_only_and_empty_folder(spark, scratch):
    d = os.path.join(scratch, "two")
    write_live_file(d, "old.csv", [trip("O1", "2026-01-01 08:00:00", "2026-01-01 08:10:00")], T0)
    write_live_file(d, "new.csv", [trip("N1", "2026-01-02 08:00:00", "2026-01-02 08:10:00")],
                    T0 + dt.timedelta(days=1))
    assert newest_csv_file(spark, d).endswith("new.csv")
    assert [r.ride_id for r in read_newest_trip_file(spark, d).collect()] == ["N1"]
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert read_newest_trip_file(spark, empty) is None
