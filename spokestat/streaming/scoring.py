"""Scoring the live feed: rejects, predictions and the live monitoring views.

A row is scorable when it has a ride id and all four model features; other
rows go to a rejects output with the first reason instead of failing the
stream.  Scored rows feed a per-station summary and 5-minute accuracy
windows of processing time; both are keyed aggregates with map-side partial
aggregation, so the state held is one row per station or per window.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestat.functions.features import absolute_error, within_tolerance
from spokestat.ml.baseline import distance_baseline
from spokestat.operators.summaries import SUMMARY_COLUMNS, summarize_stations

PREDICTION_OUTPUT = ("ride_id", "start_station_id", "end_station_id", "ride_duration",
                     "predicted_duration", "model_version", "predicted_at", "writer")
BASELINE_VERSION = "distance-baseline"


def reject_reason() -> Column:
    """First reason a featured live row cannot be scored, or null."""
    return (F.when(F.col("ride_id").isNull(), F.lit("missing_ride_id"))
             .when(F.col("started_at_ts").isNull(), F.lit("unreadable_started_at"))
             .when(F.col("distance").isNull(), F.lit("missing_coordinates")))


def stream_rejects(featured: DataFrame) -> DataFrame:
    """Rows that cannot be scored, with the first reason (repeats kept)."""
    return (featured.withColumn("reason", reject_reason())
                    .where(F.col("reason").isNotNull())
                    .select("file_name", F.col("processing_timestamp").alias("arrived_at"),
                            "ride_id", "reason"))


def scorable(featured: DataFrame) -> DataFrame:
    return featured.where(reject_reason().isNull())


def score(featured: DataFrame, model: PipelineModel | None = None,
          model_version: str = BASELINE_VERSION) -> DataFrame:
    """Scorable rows with ``predicted_duration`` and the prediction-log columns.

    With no model the distance baseline is used.  The station name and rider
    type are kept for the live views.
    """
    rows = scorable(featured)
    if model is None:
        scored = rows.withColumn("predicted_duration", distance_baseline())
    else:
        scored = (model.transform(rows)
                       .withColumn("predicted_duration", F.greatest(F.col("prediction"), F.lit(0.0))))
    return scored.select(
        "ride_id", "start_station_id", "end_station_id",
        F.col("trip_duration_minutes").alias("ride_duration"), "predicted_duration",
        F.lit(model_version).alias("model_version"),
        F.col("processing_timestamp").alias("predicted_at"),
        F.lit("stream").alias("writer"),
        "start_station_name", "member_casual")


def prediction_rows(scored: DataFrame) -> DataFrame:
    return scored.select(*PREDICTION_OUTPUT)


def live_station_summary(scored: DataFrame) -> DataFrame:
    """Per start station: trips, mean actual and predicted duration, rider counts, last update."""
    return summarize_stations(scored, "ride_duration", "predicted_duration", "predicted_at")


def accuracy_windows(scored: DataFrame, window: str = "5 minutes", tolerance: float = 5.0) -> DataFrame:
    """Mean absolute error, count and within-tolerance share per processing-time window."""
    err = absolute_error("predicted_duration", "ride_duration")
    return (scored.groupBy(F.window("predicted_at", window).alias("window"))
                  .agg(F.avg(err).alias("mean_absolute_error"),
                       F.count(F.lit(1)).alias("total_predictions"),
                       F.avg(within_tolerance(err, tolerance).cast("double"))
                        .alias("accuracy_within_5_mins")))


def top_live_stations(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest stations of a live summary (a top-k report)."""
    return (summary.orderBy(F.desc("total_trips"), F.asc_nulls_last("start_station_id"),
                            F.asc_nulls_last("start_station_name"))
                   .limit(k).select(*SUMMARY_COLUMNS))


def recent_accuracy(windows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` latest accuracy windows with flat bounds (a top-k report)."""
    return (windows.orderBy(F.desc(F.col("window.end")))
                   .limit(k)
                   .select(F.col("window.start").alias("start"), F.col("window.end").alias("end"),
                           "mean_absolute_error", "total_predictions", "accuracy_within_5_mins"))


def late_rows(featured: DataFrame, lateness_minutes: float = 60.0) -> DataFrame:
    """Rows that arrived more than ``lateness_minutes`` after the trip ended."""
    late_by = (F.unix_micros(F.col("processing_timestamp")) - F.unix_micros(F.col("ended_at_ts"))) / F.lit(6e7)
    return (featured.where(F.col("ended_at_ts").isNotNull())
                    .withColumn("lateness_minutes", late_by)
                    .where(F.col("lateness_minutes") > F.lit(lateness_minutes))
                    .select("file_name", "ride_id", "ended_at_ts",
                            F.col("processing_timestamp").alias("arrived_at"), "lateness_minutes"))
