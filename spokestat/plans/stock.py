"""Station stock: named queries, the feed's ingest, and the availability model's jobs."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.ml.stock_model import StockModel, fit_stock_model, load_stock_model
from spokestat.operators import stock
from spokestat.operators.cleaning import clean_trips, deduplicate_trips
from spokestat.session import run_dir, shared_dir
from spokestat.sources.warehouse import table_exists
from spokestat.tables import read_table

log = logging.getLogger(__name__)

ORIGIN = dt.datetime(2026, 12, 18, tzinfo=dt.timezone.utc)
MADE_AT = dt.datetime(2026, 12, 18, 12, tzinfo=dt.timezone.utc)
MODEL_VERSION = "stock-2026.12"


def stock_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One usable stock reading per station and moment."""
    return stock.stock_history(read_table(spark, sf_dir, "bike_stock_snapshots"))


def station_stock_snapshots_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bikes and docks available per station and hour."""
    return stock.stock_by_hour(stock_feed_ingest(spark, sf_dir), read_table(spark, sf_dir, "bike_stations"))


def stock_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every period in which a station stood empty or full."""
    return stock.stock_outages(stock_feed_ingest(spark, sf_dir))


def lost_departures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trips that would usually have started while stations stood empty."""
    trips = deduplicate_trips(clean_trips(read_table(spark, sf_dir, "rides_raw")))
    return stock.lost_departures(stock_outages(spark, sf_dir), trips)


def live_station_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest stock and status of every station: what the live status table ends up with."""
    return stock.station_status(stock.latest_stock(read_table(spark, sf_dir, "bike_stock_snapshots")),
                                read_table(spark, sf_dir, "bike_stations"))


def availability_model_training(spark: SparkSession, sf_dir: str, origin: dt.datetime = ORIGIN,
                                model_path: str | None = None) -> DataFrame:
    """Train the availability model on stock before ``origin``, save it, and predict the hours after."""
    return train_availability_model(station_stock_snapshots_report(spark, sf_dir), origin,
                                    model_path or run_dir(spark, MODEL_VERSION))


def availability_scoring(spark: SparkSession, sf_dir: str, made_at: dt.datetime = MADE_AT,
                         model_version: str = MODEL_VERSION, model_path: str | None = None) -> DataFrame:
    """The bikes expected at every station in the 24 hours after ``made_at``.

    Without ``model_path``, a model is trained on the stock before ``ORIGIN`` first.
    """
    if model_path is None:
        model_path = run_dir(spark, model_version)
        availability_model_training(spark, sf_dir, min(ORIGIN, made_at), model_path)
    seen = stock_feed_ingest(spark, sf_dir).where(F.col("observed_at") < F.lit(made_at)).select("station_id").distinct()
    return availability_forecasts(seen, read_table(spark, sf_dir, "bike_stations"), model_path, made_at, model_version)


# Jobs that write ---------------------------------------------------------------------


def _merge_by_day(rows: DataFrame, path: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Combine ``rows`` with those stored under ``path`` for the same days, and replace these days.

    One date per day touched passes the driver, so that only those partitions are read.
    """
    shared_dir(rows.sparkSession)
    rows = rows.withColumn("date", F.to_date("observed_at"))
    known = rows
    if table_exists(rows.sparkSession, path):
        days = [day for (day,) in rows.select("date").distinct().collect()]
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path).where(F.col("date").isin(days))
        known = stored.unionByName(rows)
    # Held in the shared folder first, as the days are read from the table that they replace.
    merged = combine(known.drop("date")).withColumn("date", F.to_date("observed_at")).checkpoint()
    (merged.repartition("date").write.option("partitionOverwriteMode", "dynamic").partitionBy("date")
     .mode("overwrite").parquet(path))


def run_stock_ingest(snapshots: DataFrame, history_path: str, quarantine_path: str) -> None:
    """Add delivered stock readings to the history table, and unusable ones to a quarantine with the reason.

    Both tables are partitioned by day.  Delivering readings again, alone or among others,
    adds none twice.
    """
    _merge_by_day(stock.stock_history(snapshots), history_path, stock.stock_history)
    _merge_by_day(stock.unusable_readings(snapshots), quarantine_path, DataFrame.distinct)


def train_availability_model(hours: DataFrame, origin: dt.datetime, model_path: str) -> DataFrame:
    """Learn from ``stock_by_hour`` rows before ``origin``, save the model, and predict the rows from then on.

    The result has the station's mean before ``origin`` as a baseline; without earlier rows
    it is empty and no model is saved.  The mean errors of both are logged.
    """
    before, after = hours.where(F.col("hour") < F.lit(origin)), hours.where(F.col("hour") >= F.lit(origin))
    model = fit_stock_model(before)
    if model is None:
        return after.limit(0).select("station_id", "hour", F.col("mean_bikes").alias("actual_bikes"),
                                     F.col("mean_bikes").alias("baseline_bikes"), F.col("mean_bikes").alias("predicted_bikes"))
    model.save(model_path)
    saved = load_stock_model(hours.sparkSession, model_path)
    baseline = before.groupBy("station_id").agg(F.avg("mean_bikes").alias("baseline_bikes"))
    scored = (saved.predict(after.select("station_id", "hour", "capacity", "mean_bikes"))
              .join(baseline, "station_id", "left")
              .select("station_id", "hour", F.col("mean_bikes").alias("actual_bikes"), "baseline_bikes", "predicted_bikes"))
    errors = scored.where("baseline_bikes is not null").agg(
        F.avg(F.abs(F.col("predicted_bikes") - F.col("actual_bikes"))),
        F.avg(F.abs(F.col("baseline_bikes") - F.col("actual_bikes")))).first()
    log.info("mean absolute error of the availability model: %s bikes, of station means: %s", *errors)
    return scored


def availability_forecasts(seen: DataFrame, catalog: DataFrame, model_path: str, made_at: dt.datetime,
                           model_version: str) -> DataFrame:
    """Expected bikes in each of the next 24 clock hours, for catalog stations and those in ``seen``."""
    model: StockModel = load_stock_model(catalog.sparkSession, model_path)
    first = made_at.replace(minute=0, second=0, microsecond=0)
    first += dt.timedelta(hours=first < made_at)
    hours = F.explode(F.array(*[F.lit(first + dt.timedelta(hours=i)) for i in range(24)]))
    stations = (seen.select("station_id").unionByName(catalog.select("station_id")).distinct()
                .join(catalog.select("station_id", "capacity"), "station_id", "left"))
    return (model.predict(stations.select("station_id", hours.alias("hour"), "capacity"))
            .select("station_id", "hour", "predicted_bikes", F.lit(model_version).alias("model_version"),
                    F.lit(made_at).alias("made_at")))


def append_availability(forecasts: DataFrame, path: str) -> None:
    """Append forecasts to a table; those of a run that is repeated are not added again."""
    spark, keys = forecasts.sparkSession, ["station_id", "hour", "model_version", "made_at"]
    if table_exists(spark, path):
        forecasts = forecasts.join(spark.read.parquet(path).select(*keys), keys, "left_anti")
    forecasts.write.mode("append").parquet(path)
