"""Per-station summaries of trips with their predictions, and the top-k report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.operators.predictions import latest_prediction_per_ride

SUMMARY_COLUMNS = ("start_station_id", "start_station_name", "total_trips", "actual_avg_duration",
                   "predicted_avg_duration", "member_trips", "casual_trips")


def summarize_stations(scored: DataFrame, actual: str, predicted: str, stamp: str) -> DataFrame:
    """Trip count, mean durations, rider counts and latest stamp per start station.

    Works on batch and streaming frames alike.  Rider counts match the text
    exactly, so they need not add up to the total.
    """
    return scored.groupBy("start_station_id", "start_station_name").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg(actual).alias("actual_avg_duration"),
        F.avg(predicted).alias("predicted_avg_duration"),
        F.count_if(F.col("member_casual") == "member").alias("member_trips"),
        F.count_if(F.col("member_casual") == "casual").alias("casual_trips"),
        F.max(stamp).alias("last_update"))


def station_summary(trips: DataFrame, log: DataFrame, model_version: str = "rf-2026.02") -> DataFrame:
    """Batch station summary of warehouse trips with their latest predictions."""
    latest = (latest_prediction_per_ride(log.where(F.col("model_version") == model_version))
              .select("ride_id", "predicted_duration"))
    joined = trips.join(latest, "ride_id", "left")
    return summarize_stations(joined, "trip_duration_minutes", "predicted_duration", "created_at")


def top_stations(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest start stations (a top-k report); ties by id, then name, nulls last."""
    return (summary.orderBy(F.desc("total_trips"), F.asc_nulls_last("start_station_id"),
                            F.asc_nulls_last("start_station_name"))
                   .limit(k).select(*SUMMARY_COLUMNS))
