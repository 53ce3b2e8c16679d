"""Named queries over the recorded live feed.

Each returns what the corresponding streaming job ends with after reading
every recorded live file, built from the same transformation functions the
streaming jobs run (see ``spokestat.streaming``).  The live monitoring views
use the distance baseline estimate so their values are reproducible;
``stream_scoring`` uses the trained forest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokestat.ml.duration_model import load_model
from spokestat.ml.features import trip_features
from spokestat.operators import predictions
from spokestat.plans.scoring import DEFAULT_VERSION, model_for
from spokestat.streaming import audit, dedup, event_time, ingest, scoring
from spokestat.streaming.features import stream_features as _features
from spokestat.tables import read_table


def _live(spark, d):
    return read_table(spark, d, "live_rides")


def stream_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    from spokestat.streaming.features import STREAM_FEATURE_COLUMNS

    return _features(_live(spark, sf_dir)).select(*STREAM_FEATURE_COLUMNS)


def stream_scoring(spark: SparkSession, sf_dir: str, model_version: str = DEFAULT_VERSION,
                   model_path: str | None = None) -> DataFrame:
    model = load_model(model_path or model_for(spark, sf_dir))
    return scoring.prediction_rows(scoring.score(_features(_live(spark, sf_dir)), model, model_version))


def stream_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring.stream_rejects(_features(_live(spark, sf_dir)))


def stream_station_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring.live_station_summary(scoring.score(_features(_live(spark, sf_dir))))


def stream_accuracy_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring.accuracy_windows(scoring.score(_features(_live(spark, sf_dir))))


def live_top_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring.top_live_stations(stream_station_summary(spark, sf_dir))


def live_recent_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring.recent_accuracy(stream_accuracy_windows(spark, sf_dir))


def stream_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring.late_rows(_features(_live(spark, sf_dir)))


def stream_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dedup.kept_after_dedup(_live(spark, sf_dir))


def stream_event_time_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return event_time.event_time_windows(_features(_live(spark, sf_dir)))


def stream_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.stream_file_audit(_live(spark, sf_dir))


def stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest.ingest_rows(_live(spark, sf_dir), read_table(spark, sf_dir, "bike_trips"))


def model_drift_by_feature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error of every model version by hour, weekday and distance, over warehouse and live rides."""
    columns = ["ride_id", "hour_of_day", "day_of_week", "distance"]
    features = (trip_features(read_table(spark, sf_dir, "bike_trips")).select(columns)
                .unionByName(_features(_live(spark, sf_dir)).select(columns)))
    return predictions.model_drift_by_feature(read_table(spark, sf_dir, "duration_predictions"), features)
