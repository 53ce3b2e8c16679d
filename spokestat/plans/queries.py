"""Named batch queries over a folder of the project's tables.

Each function takes a session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame; nothing is collected except
one-row statistics used as literals.  Jobs with side effects (writes,
appends, model files) live in ``plans.ingest``, ``plans.scoring`` and
``streaming``; the queries here return what those jobs compute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.ml.features import scale_features as _scale_features
from spokestat.ml.features import trip_features as _trip_features
from spokestat.ml.features import features_present
from spokestat.operators import cleaning, demand, predictions, quality, routes, summaries
from spokestat.plans import ingest
from spokestat.sources import csv_lines
from spokestat.tables import read_table


def _raw(spark, d):
    return read_table(spark, d, "rides_raw")


def _clean(spark, d):
    return cleaning.clean_trips(_raw(spark, d))


def _dedup(spark, d):
    return cleaning.deduplicate_trips(_clean(spark, d))


# Cleaning and raw files ---------------------------------------------------

def clean_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _clean(spark, sf_dir)


def timestamp_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.timestamp_layouts(_raw(spark, sf_dir))


def deduplicate_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _dedup(spark, sf_dir)


def latest_file_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.latest_file_scan(_raw(spark, sf_dir))


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    return csv_lines.csv_scan(read_table(spark, sf_dir, "trip_csv_lines"))


def csv_line_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return csv_lines.csv_line_rejects(read_table(spark, sf_dir, "trip_csv_lines"))


def file_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.file_quality_report(_raw(spark, sf_dir))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.quality_report(_raw(spark, sf_dir))


def conflicting_ride_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.conflicting_ride_versions(_raw(spark, sf_dir))


# Warehouse loading ---------------------------------------------------------

def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest.load_reconciliation(_raw(spark, sf_dir), read_table(spark, sf_dir, "bike_trips"))


def daily_ingest(spark: SparkSession, sf_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    return ingest.daily_ingest_rows(_raw(spark, sf_dir), read_table(spark, sf_dir, "bike_trips"),
                                    load_time)


def constrained_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    latest = cleaning.clean_trips(quality.latest_file_scan(_raw(spark, sf_dir)))
    return ingest.constrained_load_violations(latest, read_table(spark, sf_dir, "bike_trips"))


def load_validation(spark: SparkSession, sf_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return ingest.load_validation(read_table(spark, sf_dir, "bike_trips"), as_of)


# Model inputs and prediction log ------------------------------------------

def trip_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _trip_features(read_table(spark, sf_dir, "bike_trips"))


def scale_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _scale_features(_trip_features(read_table(spark, sf_dir, "bike_trips")))


def latest_prediction_per_ride(spark: SparkSession, sf_dir: str) -> DataFrame:
    return predictions.latest_prediction_per_ride(read_table(spark, sf_dir, "duration_predictions"))


def accuracy_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return predictions.accuracy_metrics(read_table(spark, sf_dir, "duration_predictions"))


def daily_accuracy_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return predictions.daily_accuracy_trend(read_table(spark, sf_dir, "duration_predictions"))


def accuracy_by_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    return predictions.accuracy_by_station(read_table(spark, sf_dir, "duration_predictions"))


def model_version_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    return predictions.model_version_comparison(read_table(spark, sf_dir, "duration_predictions"))


def unscored_rides(spark: SparkSession, sf_dir: str, model_version: str = "rf-2026.02") -> DataFrame:
    trips = read_table(spark, sf_dir, "bike_trips")
    done = (read_table(spark, sf_dir, "duration_predictions")
            .where(F.col("model_version") == model_version).select("ride_id"))
    return (_trip_features(trips, keep=("created_at",)).join(done, "ride_id", "left_anti")
            .select("ride_id", "created_at", features_present().alias("scorable")))


def prediction_replays(spark: SparkSession, sf_dir: str) -> DataFrame:
    return predictions.prediction_replays(read_table(spark, sf_dir, "duration_predictions"))


def orphan_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return predictions.orphan_predictions(read_table(spark, sf_dir, "duration_predictions"),
                                          read_table(spark, sf_dir, "bike_trips"),
                                          read_table(spark, sf_dir, "live_rides"))


def station_summary(spark: SparkSession, sf_dir: str, model_version: str = "rf-2026.02") -> DataFrame:
    return summaries.station_summary(read_table(spark, sf_dir, "bike_trips"),
                                     read_table(spark, sf_dir, "duration_predictions"), model_version)


def top_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.top_stations(station_summary(spark, sf_dir))


# Stations --------------------------------------------------------------------


# Demand ------------------------------------------------------------------------

def daily_station_departures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return demand.daily_station_departures(_dedup(spark, sf_dir))


def demand_forecast(spark: SparkSession, sf_dir: str, origin: dt.date = dt.date(2026, 6, 30),
                    created_at: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
                    ) -> DataFrame:
    daily = demand.daily_station_departures(_dedup(spark, sf_dir))
    return demand.demand_forecast(daily, origin=origin, created_at=created_at)


def forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return demand.forecast_backtest(demand.daily_station_departures(_dedup(spark, sf_dir)))


# Routes and usage -------------------------------------------------------------------

def od_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return routes.od_flows(_dedup(spark, sf_dir))


def top_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return routes.top_routes(routes.od_flows(_dedup(spark, sf_dir)))


def hourly_net_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    return routes.hourly_net_flow(_dedup(spark, sf_dir))


def peak_hour_by_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    return routes.peak_hour_by_station(_dedup(spark, sf_dir))


def duration_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return routes.duration_quantiles_approx(_dedup(spark, sf_dir))


def distinct_routes_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return routes.distinct_routes_approx(_dedup(spark, sf_dir))


# Learned demand and availability -------------------------------------------------

def demand_model_training(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the station demand model, save it, and report its error by split."""
    from spokestat.ml.demand_model import demand_examples, fit_demand_model
    from spokestat.session import run_dir, shared_dir

    shared_dir(spark)  # checkpoints go to the session's shared folder
    daily = demand.daily_station_departures(_dedup(spark, sf_dir))
    examples = demand_examples(daily, read_table(spark, sf_dir, "bike_stations"))
    model, metrics = fit_demand_model(examples)
    model.write().overwrite().save(model_path or run_dir(spark, "demand-model"))
    return metrics


def bike_availability_forecast(spark: SparkSession, sf_dir: str,
                               origin: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    from spokestat.operators.availability import bike_availability_forecast as forecast

    return forecast(_dedup(spark, sf_dir), read_table(spark, sf_dir, "bike_stations"), origin)


def rebalancing_needs(spark: SparkSession, sf_dir: str, origin: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Bikes and free docks each station needs at opening on the day after ``origin``."""
    from spokestat.operators.availability import rebalancing_needs as needs

    return needs(_dedup(spark, sf_dir), read_table(spark, sf_dir, "bike_stations"), origin)


# Jobs that persist station and forecast tables ---------------------------------------


def append_forecasts(forecasts: DataFrame, table_path: str) -> None:
    """Append forecasts not yet in the table (by forecast_id and model_version)."""
    from spokestat.sources.warehouse import table_exists

    spark = forecasts.sparkSession
    new = forecasts
    if table_exists(spark, table_path):
        existing = spark.read.parquet(table_path).select("forecast_id", "model_version")
        new = forecasts.join(existing, ["forecast_id", "model_version"], "left_anti")
    new.write.mode("append").parquet(table_path)
