"""Writing small live trip files for streaming tests."""

from __future__ import annotations

import csv
import datetime as dt
import os

from spokestat.schemas import TRIP_COLUMNS


def write_live_file(directory: str, name: str, rows: list[dict], arrived_at: dt.datetime,
                    header: list[str] | None = None) -> str:
    """Write one CSV trip file whose modification time is its arrival time."""
    os.makedirs(directory, exist_ok=True)
    path = os.path.join(directory, name)
    cols = header or list(TRIP_COLUMNS)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(cols)
        for r in rows:
            w.writerow(["" if r.get(c) is None else r.get(c) for c in cols])
    ts = arrived_at.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))
    return path


def trip(ride_id, start, end, station="S01", member="member", **over) -> dict:
    row = {"ride_id": ride_id, "rideable_type": "classic_bike", "started_at": start, "ended_at": end,
           "start_station_name": f"Station {station}", "start_station_id": station,
           "end_station_name": "Station S02", "end_station_id": "S02",
           "start_lat": 37.70, "start_lng": -122.50, "end_lat": 37.73, "end_lng": -122.46,
           "member_casual": member}
    row.update(over)
    return row
