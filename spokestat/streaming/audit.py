"""Per-file audit of the live feed: received, scored, rejected and resent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.streaming.dedup import kept_after_dedup
from spokestat.streaming.features import stream_features
from spokestat.streaming.scoring import reject_reason


def stream_file_audit(live: DataFrame, delay_minutes: float = 60.0) -> DataFrame:
    """One row per live file: latest arrival, rows, scored, rejected and dropped repeats."""
    featured = stream_features(live)
    per_file = featured.groupBy("file_name").agg(
        F.max("processing_timestamp").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reject_reason().isNull()).alias("scored"),
        F.count_if(reject_reason().isNotNull()).alias("rejected"),
        F.count("ride_id").alias("_with_id"))
    kept = (kept_after_dedup(live, delay_minutes)
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("_kept")))
    return (per_file.join(kept, "file_name", "left")
                    .select("file_name", "arrived_at", "rows", "scored", "rejected",
                            (F.col("_with_id") - F.coalesce(F.col("_kept"), F.lit(0))).alias("repeats")))
