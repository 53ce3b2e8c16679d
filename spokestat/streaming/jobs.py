"""The live scoring job: one scored stream fanned out to durable and live sinks.

Live files are read, enriched and scored once; the scored rows are written
by the exactly-once Parquet file sink (its commit log makes replays and
restarts add no duplicate rows).  The station summary and the accuracy
windows are complete-mode aggregates that stream from that scored table, so
the model runs once per row however many views there are; rejects go to
their own durable table and scored rows can be echoed to the console.
Every query has its own checkpoint under ``checkpoint_root``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokestat.sources.predictions import replace_predictions
from spokestat.streaming.features import stream_features
from spokestat.streaming.scoring import accuracy_windows, live_station_summary, score, stream_rejects
from spokestat.streaming.source import live_trip_stream

STATION_VIEW = "station_predictions"
ACCURACY_VIEW = "prediction_metrics"


@dataclass
class LiveScoringQueries:
    scoring: StreamingQuery
    rejects: StreamingQuery
    station_summary: StreamingQuery
    accuracy: StreamingQuery
    console: StreamingQuery | None
    predictions: StreamingQuery | None = None

    def all(self) -> list[StreamingQuery]:
        return [q for q in (self.scoring, self.rejects, self.station_summary, self.accuracy,
                            self.console, self.predictions) if q is not None]

    def process_available(self) -> None:
        """Drain the input available now: scoring first, then the views fed by it."""
        for q in (self.scoring, self.rejects, self.console):
            if q is not None:
                q.processAllAvailable()
        for q in (self.station_summary, self.accuracy, self.predictions):
            if q is not None:
                q.processAllAvailable()

    def await_any_termination(self, spark: SparkSession) -> None:
        """Block until any of the queries ends (or fails), then stop the rest."""
        try:
            spark.streams.awaitAnyTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        for q in self.all():
            q.stop()


def _trigger(writer, trigger: dict | None, default: str):
    return writer.trigger(**(trigger or {"processingTime": default}))


def start_live_scoring(spark: SparkSession, source_dir: str, scored_path: str, rejects_path: str,
                       checkpoint_root: str, model: PipelineModel | None = None,
                       model_version: str = "distance-baseline", max_files_per_trigger: int = 1,
                       file_name_prefix: str = "", trigger: dict | None = None,
                       console: bool = False, predictions_path: str | None = None) -> LiveScoringQueries:
    """Start the scoring, rejects, live-view and (optionally) console queries.

    With ``predictions_path``, predictions also go to the log shared with batch scoring.
    """
    live = live_trip_stream(spark, source_dir, max_files_per_trigger, file_name_prefix)
    featured = stream_features(live)
    scored = score(featured, model, model_version)

    scoring = _trigger(scored.writeStream.format("parquet")
                       .option("path", scored_path)
                       .option("checkpointLocation", f"{checkpoint_root}/scoring")
                       .outputMode("append"), trigger, "30 seconds").start()
    rejects = _trigger(stream_rejects(featured).writeStream.format("parquet")
                       .option("path", rejects_path)
                       .option("checkpointLocation", f"{checkpoint_root}/rejects")
                       .outputMode("append"), trigger, "30 seconds").start()
    echo = None
    if console:
        echo = _trigger(scored.writeStream.format("console").option("truncate", False)
                        .option("checkpointLocation", f"{checkpoint_root}/console")
                        .outputMode("append"), trigger, "10 seconds").start()

    if trigger and trigger.get("availableNow"):
        # Run to completion: the views must start after the scored table is written.
        for q in (scoring, rejects, echo):
            if q is not None:
                q.awaitTermination()
    scored_stream = spark.readStream.schema(scored.schema).parquet(scored_path)
    station = _trigger(live_station_summary(scored_stream).writeStream.format("memory")
                       .queryName(STATION_VIEW).outputMode("complete")
                       .option("checkpointLocation", f"{checkpoint_root}/{STATION_VIEW}"),
                       trigger, "30 seconds").start()
    accuracy = _trigger(accuracy_windows(scored_stream).writeStream.format("memory")
                        .queryName(ACCURACY_VIEW).outputMode("complete")
                        .option("checkpointLocation", f"{checkpoint_root}/{ACCURACY_VIEW}"),
                        trigger, "30 seconds").start()
    shared = None
    if predictions_path:
        shared = _trigger(scored_stream.writeStream.foreachBatch(_shared_log_writer(predictions_path, checkpoint_root))
                          .option("checkpointLocation", f"{checkpoint_root}/predictions"), trigger, "30 seconds").start()
    return LiveScoringQueries(scoring, rejects, station, accuracy, echo, shared)


def _shared_log_writer(path: str, checkpoint_root: str) -> Callable[[DataFrame, int], None]:
    """Writes micro-batches to the shared prediction log.

    Micro-batches count from 0 in every checkpoint, so their ids begin with a number for it.
    """
    first = zlib.crc32(checkpoint_root.encode()) << 31

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_predictions(batch.withColumn("batch_id", F.lit(first + batch_id).cast("long")), path)

    return write


def start_event_time_windows(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                             file_name_prefix: str = "", trigger: dict | None = None) -> StreamingQuery:
    """Departures per station in 15-minute start-time windows, written once each window closes.

    Append mode emits a window to the Parquet sink when the watermark (latest
    start seen minus 2 hours) passes its end, and Spark then drops its state.
    """
    from spokestat.streaming.event_time import event_time_windows_stream

    featured = stream_features(live_trip_stream(spark, source_dir, 1, file_name_prefix))
    return _trigger(event_time_windows_stream(featured).writeStream.format("parquet")
                    .option("path", out_path).option("checkpointLocation", checkpoint)
                    .outputMode("append"), trigger, "30 seconds").start()


def start_stream_dedup(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                       delay_minutes: float = 60.0, file_name_prefix: str = "",
                       trigger: dict | None = None) -> StreamingQuery:
    """Live rows without resent copies, appended to a Parquet table."""
    from spokestat.streaming.dedup import dedup_stream

    live = live_trip_stream(spark, source_dir, 1, file_name_prefix)
    return _trigger(dedup_stream(live, delay_minutes).writeStream.format("parquet")
                    .option("path", out_path).option("checkpointLocation", checkpoint)
                    .outputMode("append"), trigger, "30 seconds").start()


def start_accuracy_history(spark: SparkSession, scored_path: str, out_path: str, checkpoint: str,
                           lateness: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Closed 5-minute accuracy windows appended to a Parquet table, for long runs.

    Reads the scored table written by ``start_live_scoring``.  With a
    watermark on the processing time, each window is written once it can no
    longer change and its state is dropped, so state stays bounded however
    long the job runs (the complete-mode live view keeps every window).
    """
    scored_schema = spark.read.parquet(scored_path).schema
    scored = spark.readStream.schema(scored_schema).parquet(scored_path)
    windows = accuracy_windows(scored.withWatermark("predicted_at", lateness))
    return _trigger(windows.writeStream.format("parquet").option("path", out_path)
                    .option("checkpointLocation", checkpoint).outputMode("append"),
                    trigger, "30 seconds").start()
