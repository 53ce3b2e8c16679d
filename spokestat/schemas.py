"""Column lists, schemas and limits shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of a trip record, in file order.
TRIP_COLUMNS = (
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name",
    "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng",
    "member_casual",
)
COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")
TRIP_STRING_COLUMNS = tuple(c for c in TRIP_COLUMNS if c not in COORDINATE_COLUMNS)

# Raw trip file schema: every column nullable, times as text.
RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in COORDINATE_COLUMNS else T.StringType(), True)
     for c in TRIP_COLUMNS])

# Columns the cleaner derives from the start time and the duration.
DERIVED_COLUMNS = ("trip_duration_minutes", "hour", "day_of_week", "month", "year")

# Cleaned trip: the 13 trip columns, the file it came from, then derived ones.
CLEAN_COLUMNS = TRIP_COLUMNS + ("source_file",) + DERIVED_COLUMNS

# Warehouse table bike_trips: serial key, cleaned trip, audit stamps.
WAREHOUSE_COLUMNS = ("id",) + TRIP_COLUMNS + DERIVED_COLUMNS + ("created_at", "updated_at")

WAREHOUSE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("ride_id", T.StringType(), False),
    T.StructField("rideable_type", T.StringType(), True),
    T.StructField("started_at", T.TimestampNTZType(), False),
    T.StructField("ended_at", T.TimestampNTZType(), False),
    T.StructField("start_station_name", T.StringType(), True),
    T.StructField("start_station_id", T.StringType(), False),
    T.StructField("end_station_name", T.StringType(), True),
    T.StructField("end_station_id", T.StringType(), False),
    T.StructField("start_lat", T.DoubleType(), True),
    T.StructField("start_lng", T.DoubleType(), True),
    T.StructField("end_lat", T.DoubleType(), True),
    T.StructField("end_lng", T.DoubleType(), True),
    T.StructField("member_casual", T.StringType(), True),
    T.StructField("trip_duration_minutes", T.DoubleType(), False),
    T.StructField("hour", T.IntegerType(), False),
    T.StructField("day_of_week", T.StringType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("updated_at", T.TimestampType(), False),
])

# Warehouse string limits in characters (VARCHAR sizes of the trip table).
LENGTH_LIMITS = {
    "ride_id": 255,
    "rideable_type": 50,
    "start_station_name": 255,
    "end_station_name": 255,
    "start_station_id": 100,
    "end_station_id": 100,
    "member_casual": 20,
}

# Texts read as a missing value (the default missing-value markers of the
# original pandas loader, matched exactly and case-sensitively).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Prediction log written by both scorers.
PREDICTION_COLUMNS = (
    "ride_id", "start_station_id", "end_station_id", "ride_duration",
    "predicted_duration", "model_version", "batch_id", "predicted_at", "writer",
)

# Model inputs, in the order the feature vector packs them.
FEATURE_COLUMNS = ("hour_of_day", "day_of_week", "month", "distance")

# Live feed: trip columns plus the file and its arrival time.
LIVE_COLUMNS = TRIP_COLUMNS + ("file_name", "arrived_at")
