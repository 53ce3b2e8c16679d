"""Departures per station in event-time windows with a watermark.

Windows are 15 minutes of trip start time.  The watermark before each file
is the latest start seen in earlier files minus 2 hours; a row whose window
ends at or before it is late and dropped, and state for closed windows is
released.  In a stream with one file per trigger this is exactly Spark's
``withWatermark`` + windowed aggregation; the batch form recomputes the
same watermark per file from running maxima over the per-file table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _window_counts(rows: DataFrame, window: str) -> DataFrame:
    return (rows.groupBy("start_station_id", F.window("started_at_ts", window).alias("window"))
                .agg(F.count(F.lit(1)).alias("departures"),
                     F.count_if(F.col("member_casual") == "member").alias("member_departures")))


def event_time_windows_stream(featured_stream: DataFrame, window: str = "15 minutes",
                              delay: str = "2 hours") -> DataFrame:
    """Streaming windowed departures; emit with append mode once a window closes."""
    return _window_counts(featured_stream.withWatermark("started_at_ts", delay), window)


def event_time_windows(featured: DataFrame, window_minutes: int = 15, delay_minutes: int = 120) -> DataFrame:
    """Batch form: the final state after every file has been processed in arrival order."""
    per_file = (featured.groupBy("file_name")
                        .agg(F.max("processing_timestamp").alias("arrived_at"),
                             F.max("started_at_ts").alias("max_start"))
                        .withColumn("day", F.to_date("arrived_at")))
    # Running maximum over earlier files in two levels: within each arrival day
    # (a window partitioned by day), and over all earlier days (a prefix over
    # the one-row-per-day table), so no window holds every file at once.
    earlier_same_day = (Window.partitionBy("day").orderBy("arrived_at", "file_name")
                        .rowsBetween(Window.unboundedPreceding, -1))
    per_day = per_file.groupBy("day").agg(F.max("max_start").alias("day_max"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = per_day.select("day", F.max("day_max").over(earlier_days).alias("prior_days_max"))
    marks = (per_file.withColumn("same_day_max", F.max("max_start").over(earlier_same_day))
                     .join(before_day, "day")
                     .select("file_name",
                             (F.greatest("same_day_max", "prior_days_max")
                              - F.expr(f"INTERVAL {delay_minutes} MINUTES")).alias("watermark")))
    rows = (featured.where(F.col("started_at_ts").isNotNull())
                    .join(marks, "file_name", "left")
                    .withColumn("_w", F.window("started_at_ts", f"{window_minutes} minutes"))
                    .where(F.col("watermark").isNull() | (F.col("_w.end") > F.col("watermark")))
                    .drop("_w"))
    return _window_counts(rows, f"{window_minutes} minutes")
