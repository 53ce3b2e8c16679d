"""Model inputs derived from trips, shared by training and both scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.functions.features import trip_distance_km, weekday_number
from spokestat.schemas import FEATURE_COLUMNS


def trip_features(trips: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project warehouse trips onto the label and the four model features, passing the columns ``keep`` through."""
    return trips.select(
        "ride_id", "start_station_id", "end_station_id",
        F.col("trip_duration_minutes").alias("ride_duration"),
        F.hour("started_at").alias("hour_of_day"),
        weekday_number("started_at").alias("day_of_week"),
        F.month("started_at").alias("month"),
        trip_distance_km().alias("distance"), *keep)


def features_present():
    """True when all four model features are non-null."""
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def scale_features(features: DataFrame) -> DataFrame:
    """Divide each feature by its sample standard deviation, without centring.

    Matches MLlib's ``StandardScaler(withMean=False)``: a feature whose
    deviation is 0 (or undefined for a single row) scales to 0.  The four
    deviations come from one global aggregate, a scalar subquery of the plan.
    """
    rows = features.where(features_present())
    sds = rows.select(F.struct(*[F.stddev_samp(c).alias(c) for c in FEATURE_COLUMNS])).scalar()
    names = {"hour_of_day": "hour_scaled", "day_of_week": "weekday_scaled",
             "month": "month_scaled", "distance": "distance_scaled"}
    out = []
    for c in FEATURE_COLUMNS:
        sd = sds[c]
        usable = sd.isNotNull() & ~F.isnan(sd) & (sd != 0)
        out.append(F.when(usable, F.col(c) / sd).otherwise(F.lit(0.0)).alias(names[c]))
    return rows.select("ride_id", *out)
