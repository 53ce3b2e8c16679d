"""Reports over the append-only prediction log.

The log holds rows from the hourly batch scorer and the stream scorer, with
replays and reruns.  ``latest_prediction_per_ride`` reduces it with a keyed
max-of-struct aggregate (combined map-side); the accuracy reports are keyed
aggregates of absolute error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokestat.functions.digests import row_digest
from spokestat.functions.features import absolute_error, within_tolerance
from spokestat.schemas import PREDICTION_COLUMNS

TOLERANCE_MINUTES = 5.0


def latest_prediction_per_ride(log: DataFrame) -> DataFrame:
    """The latest row per ride and model version (ties: batch_id, writer, estimate)."""
    payload = F.struct(*[F.col(c) for c in PREDICTION_COLUMNS])
    key = F.struct("predicted_at", "batch_id", "writer", "predicted_duration", payload.alias("row"))
    return (log.groupBy("ride_id", "model_version").agg(F.max(key).alias("b"))
               .select(*[F.col(f"b.row.{c}").alias(c) for c in PREDICTION_COLUMNS]))


def _error_aggs(pred: str = "predicted_duration", actual: str = "ride_duration"):
    err = absolute_error(pred, actual)
    return [F.avg(err).alias("mean_absolute_error"),
            F.count(F.lit(1)).alias("total_predictions"),
            F.avg(within_tolerance(err, TOLERANCE_MINUTES).cast("double")).alias("accuracy_within_5_mins")]


def accuracy_metrics(log: DataFrame) -> DataFrame:
    """Mean absolute error, count and within-5-minutes share per version and writer."""
    return log.groupBy("model_version", "writer").agg(*_error_aggs())


def daily_accuracy_trend(log: DataFrame) -> DataFrame:
    """Daily error and within-5-minutes share per model version (UTC days)."""
    mae, total, acc = _error_aggs()
    return (log.groupBy("model_version", F.to_date("predicted_at").alias("day"))
               .agg(total.alias("predictions"), mae, acc))


def accuracy_by_station(log: DataFrame) -> DataFrame:
    """Error of the latest predictions per model version and start station."""
    latest = latest_prediction_per_ride(log).where(F.col("ride_duration").isNotNull())
    err = F.col("predicted_duration") - F.col("ride_duration")
    return latest.groupBy("model_version", "start_station_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err).alias("mean_signed_error"),
        F.avg((F.abs(err) <= TOLERANCE_MINUTES).cast("double")).alias("accuracy_within_5_mins"))


def model_version_comparison(log: DataFrame, version_a: str = "rf-2025.06",
                             version_b: str = "rf-2026.02") -> DataFrame:
    """Both versions' error on the rides both scored, and how often b is closer."""
    latest = latest_prediction_per_ride(
        log.where(F.col("model_version").isin(version_a, version_b)))
    is_a = F.col("model_version") == version_a
    is_b = F.col("model_version") == version_b
    per_ride = latest.groupBy("ride_id").agg(
        F.max(F.when(is_a, F.col("predicted_duration"))).alias("pa"),
        F.max(F.when(is_b, F.col("predicted_duration"))).alias("pb"),
        F.max(F.when(is_b, F.col("ride_duration"))).alias("actual"),
        F.count_if(is_a).alias("na"), F.count_if(is_b).alias("nb"))
    common = per_ride.where((F.col("na") > 0) & (F.col("nb") > 0) & F.col("actual").isNotNull())
    ea = F.abs(F.col("pa") - F.col("actual"))
    eb = F.abs(F.col("pb") - F.col("actual"))
    return common.agg(
        F.count(F.lit(1)).alias("rides"), F.avg(ea).alias("mae_a"), F.avg(eb).alias("mae_b"),
        F.avg((eb < ea).cast("double")).alias("b_better_share")).select(
        F.lit(version_a).alias("version_a"), F.lit(version_b).alias("version_b"),
        "rides", "mae_a", "mae_b", "b_better_share")


def prediction_replays(log: DataFrame) -> DataFrame:
    """Prediction groups written more than once, with their distinct contents."""
    return (log.groupBy("writer", "batch_id", "model_version", "ride_id")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.count_distinct(row_digest(log, PREDICTION_COLUMNS)).alias("distinct_rows"))
               .where(F.col("copies") > 1))


def orphan_predictions(log: DataFrame, warehouse: DataFrame, live: DataFrame) -> DataFrame:
    """Predictions whose ride is neither in the warehouse nor in the live feed."""
    known = (warehouse.select("ride_id").unionByName(live.select("ride_id"))
                      .where(F.col("ride_id").isNotNull()).distinct())
    return (log.join(known, "ride_id", "left_anti")
               .groupBy("ride_id", "model_version")
               .agg(F.count(F.lit(1)).alias("rows"), F.min("predicted_at").alias("first_predicted_at")))


# Upper ends of the distance bands in km; longer rides are in the last band.
DISTANCE_BANDS = ((1, "0-1"), (2, "1-2"), (4, "2-4"), (8, "4-8"))
FARTHEST_BAND = "8+"


def _bands_of_rides(features: DataFrame) -> DataFrame:
    """(ride_id, bands): the distinct (feature, band) of each ride, which the number of bands bounds."""
    distance = F.when(F.col("distance").isNull(), F.lit(None))
    for end, name in DISTANCE_BANDS:
        distance = distance.when(F.col("distance") < end, F.lit(name))
    values = {"hour_of_day": F.col("hour_of_day").cast("string"), "day_of_week": F.col("day_of_week").cast("string"),
              "distance": distance.otherwise(F.lit(FARTHEST_BAND))}
    each = F.array(*[F.struct(F.lit(name).alias("feature"), band.alias("band")) for name, band in values.items()])
    return (features.select("ride_id", F.explode(each).alias("one"))
                    .groupBy("ride_id").agg(F.collect_set("one").alias("bands")))


def model_drift_by_feature(log: DataFrame, features: DataFrame) -> DataFrame:
    """Error of the latest predictions by hour, weekday and distance band, and its change from the version before.

    ``features`` (ride_id, hour_of_day, day_of_week, distance) may hold a ride several times: it
    counts once in each of its bands.  Rides without features or with a null value have band null.
    """
    latest = latest_prediction_per_ride(log).where(F.col("ride_duration").isNotNull())
    unknown = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(None).cast("string").alias("band"))
                        for name in ("hour_of_day", "day_of_week", "distance")])
    error = F.col("predicted_duration") - F.col("ride_duration")
    drift = (latest.join(_bands_of_rides(features), "ride_id", "left")
             .select("model_version", error.alias("error"), F.inline(F.coalesce("bands", unknown)))
             .groupBy("model_version", "feature", "band")
             .agg(F.count(F.lit(1)).alias("rides"), F.avg(F.abs("error")).alias("mean_absolute_error"),
                  F.avg("error").alias("mean_signed_error")))
    # Every version has a row for each feature, so these few rows number all versions.
    numbered = drift.withColumn("version", F.dense_rank().over(Window.partitionBy("feature").orderBy("model_version")))
    earlier = Window.partitionBy("feature", "band").orderBy("version").rangeBetween(-1, -1)
    change = F.col("mean_absolute_error") - F.max("mean_absolute_error").over(earlier)
    return numbered.withColumn("error_change", change).drop("version")
