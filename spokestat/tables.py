"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokestat.session import apply_settings

TABLE_NAMES = (
    "rides_raw", "bike_trips", "live_rides", "duration_predictions",
    "bike_stations", "trip_csv_lines", "bike_stock_snapshots",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Trip times are wall-clock UTC values, so the session's time zone (and the
    other settings the jobs rely on) are applied before planning any query.
    """
    apply_settings(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
