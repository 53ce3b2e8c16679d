"""Per-row enrichment of live trips (no cleaning, no filtering)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.functions.features import (
    duration_minutes_whole_seconds, trip_distance_km, weekday_number,
)
from spokestat.functions.once import with_columns_once
from spokestat.functions.timestamps import parse_iso_time
from spokestat.schemas import TRIP_COLUMNS

STREAM_FEATURE_COLUMNS = TRIP_COLUMNS + (
    "file_name", "processing_timestamp", "started_at_ts", "ended_at_ts", "trip_duration_minutes",
    "hour_of_day", "day_of_week", "month", "distance",
)


def stream_features(live: DataFrame, clock: str = "arrived_at") -> DataFrame:
    """Add parsed times, whole-second duration, calendar fields and planar distance.

    ``clock`` names the processing-time column (the file's arrival time),
    which keeps results reproducible; pass ``None`` to stamp rows with the
    micro-batch time instead.  Bad time text gives null, never an error.
    """
    stamped = live.withColumn("processing_timestamp",
                              F.col(clock) if clock else F.current_timestamp())
    parsed = with_columns_once(stamped, {
        "started_at_ts": parse_iso_time("started_at"),
        "ended_at_ts": parse_iso_time("ended_at"),
    })
    return parsed.withColumns({
        "trip_duration_minutes": duration_minutes_whole_seconds("started_at_ts", "ended_at_ts"),
        "hour_of_day": F.hour("started_at_ts"),
        "day_of_week": weekday_number("started_at_ts"),
        "month": F.month("started_at_ts"),
        "distance": trip_distance_km(),
    })
