"""Forecast of bikes available per station and hour, from trip flows.

Trips show how many bikes leave and arrive, not how many are docked, so the
forecast is a flow model: expected departures and arrivals per hour are the
means over the k latest same weekdays on or before the origin (zero-filled),
and the dock level is simulated hour by hour from an assumed opening level
(a share of capacity, as after overnight rebalancing), never below 0 or
above capacity.  Every station of the trips and the catalog is returned; where no
forecast is possible its values are null and ``reason`` says why.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_flows(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station, date and hour (map-side combined)."""
    dep = trips.select(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("date"),
                       F.hour("started_at").alias("hour"), F.lit(1).alias("d"), F.lit(0).alias("a"))
    arr = trips.select(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("date"),
                       F.hour("ended_at").alias("hour"), F.lit(0).alias("d"), F.lit(1).alias("a"))
    return (dep.unionByName(arr).groupBy("station_id", "date", "hour")
               .agg(F.sum("d").alias("departures"), F.sum("a").alias("arrivals")))


def expected_hourly_flows(trips: DataFrame, catalog: DataFrame, origin: dt.date, horizon: int = 1,
                          k: int = 4) -> DataFrame:
    """Expected departures and arrivals of every station and forecast hour.

    ``reason`` is null where a forecast is possible, else "no recent trips" (the flows are
    null) or "unknown capacity".
    """
    flows = hourly_flows(trips)
    last_day = flows.select(F.max("date")).scalar()
    anchor = F.least(F.lit(origin), last_day)
    first_day = flows.select(F.min("date")).scalar()
    history = flows.where((F.col("date") > F.date_sub(anchor, 7 * k)) & (F.col("date") <= anchor))
    # Days of each weekday in the history window (zero-flow days count too):
    # at most seven rows, one per weekday, so it is broadcast as it is.
    days = (flows.sparkSession.range(1)
            .select(F.explode(F.sequence(F.greatest(F.date_sub(anchor, 7 * k - 1), first_day), anchor)).alias("d"))
            .groupBy(F.dayofweek("d").alias("wd")).agg(F.count(F.lit(1)).alias("m")))
    profile = (history.groupBy("station_id", F.dayofweek("date").alias("wd"), "hour")
                      .agg(F.sum("departures").alias("dep"), F.sum("arrivals").alias("arr"))
                      .join(F.broadcast(days), "wd"))
    capacity = catalog.where(F.col("capacity") > 0).groupBy("station_id").agg(F.max("capacity").alias("capacity"))
    targets = F.array(*[F.lit(origin + dt.timedelta(days=i)) for i in range(1, horizon + 1)])
    recent = profile.select("station_id", F.lit(True).alias("recent")).distinct()
    stations = (flows.select("station_id").union(catalog.select("station_id")).where("station_id is not null").distinct()
                .join(capacity, "station_id", "left").join(recent, "station_id", "left")
                .withColumn("reason", F.when(F.col("recent").isNull(), "no recent trips")
                            .when(F.col("capacity").isNull(), "unknown capacity")))
    grid = (stations.select("station_id", "capacity", "recent", "reason", F.explode(targets).alias("forecast_date"))
                    .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    per_day = lambda total: F.when(F.col("recent"), F.coalesce(total, F.lit(0)) / F.col("m_all"))
    return (grid.withColumn("wd", F.dayofweek("forecast_date"))
                .join(profile, ["station_id", "wd", "hour"], "left")
                .join(F.broadcast(days.withColumnRenamed("m", "m_all")), "wd", "left")
                .select("station_id", "capacity", "reason", "forecast_date", "hour",
                        per_day("dep").alias("expected_departures"), per_day("arr").alias("expected_arrivals")))


def bike_availability_forecast(trips: DataFrame, catalog: DataFrame,
                               origin: dt.date = dt.date(2026, 6, 30), horizon: int = 1, k: int = 4,
                               opening_share: float = 0.5) -> DataFrame:
    """Expected bikes docked at each station for every hour of the forecast days."""
    expected = expected_hourly_flows(trips, catalog, origin, horizon, k)
    # Simulate the dock level over the day's 24 hours (a bounded array per station-day).
    day = (expected.groupBy("station_id", "capacity", "reason", "forecast_date")
                   .agg(F.array_sort(F.collect_list(F.struct("hour", "expected_departures",
                                                             "expected_arrivals"))).alias("hours")))
    start = F.array(F.struct(F.lit(-1).alias("hour"), F.lit(None).cast("double").alias("expected_departures"),
                             F.lit(None).cast("double").alias("expected_arrivals"),
                             (F.col("capacity") * F.lit(opening_share)).alias("level")))

    def step(acc, h):
        prev = F.element_at(acc, -1)["level"]
        level = F.least(F.col("capacity").cast("double"),
                        F.greatest(F.lit(0.0), prev + h["expected_arrivals"] - h["expected_departures"]))
        return F.concat(acc, F.array(F.struct(h["hour"].alias("hour"),
                                              h["expected_departures"].alias("expected_departures"),
                                              h["expected_arrivals"].alias("expected_arrivals"),
                                              level.alias("level"))))

    levels = (day.select("station_id", "capacity", "reason", "forecast_date",
                         F.inline(F.slice(F.aggregate("hours", start, step), 2, 24)))
              .withColumn("level", F.when(F.col("reason").isNull(), F.col("level"))))
    return levels.select("station_id", "forecast_date", "hour", "capacity", "expected_departures",
                         "expected_arrivals", F.col("level").alias("expected_bikes_available"),
                         (F.col("level") < 1).alias("empty_risk"),
                         (F.col("level") > F.col("capacity") - 1).alias("full_risk"), "reason")


def rebalancing_needs(trips: DataFrame, catalog: DataFrame, origin: dt.date = dt.date(2026, 6, 30),
                      horizon: int = 1, k: int = 4) -> DataFrame:
    """Bikes and free docks each station needs at opening to get through the forecast day.

    The running net flow (arrivals minus departures) over the day's hours
    gives its lowest and highest points: the station needs at least
    -lowest bikes at opening never to run empty, and at least highest free
    docks never to fill.  ``feasible`` is false when both cannot hold within
    its capacity.  The running sums are a window over one station-day's 24
    hours.
    """
    expected = expected_hourly_flows(trips, catalog, origin, horizon, k)
    by_hour = (Window.partitionBy("station_id", "forecast_date").orderBy("hour")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = expected.withColumn(
        "net", F.sum(F.col("expected_arrivals") - F.col("expected_departures")).over(by_hour))
    day = running.groupBy("station_id", "forecast_date", "capacity", "reason").agg(
        F.when(F.min("net").isNotNull(), F.least(F.min("net"), F.lit(0.0))).alias("lowest_net"),
        F.when(F.max("net").isNotNull(), F.greatest(F.max("net"), F.lit(0.0))).alias("highest_net"),
        F.sum("expected_departures").alias("expected_departures"),
        F.sum("expected_arrivals").alias("expected_arrivals"))
    bikes = F.ceil(-F.col("lowest_net")).cast("int")
    docks = F.ceil(F.col("highest_net")).cast("int")
    return day.select("station_id", "forecast_date", "capacity", "expected_departures",
                      "expected_arrivals", "lowest_net", "highest_net",
                      bikes.alias("bikes_needed_at_opening"), docks.alias("docks_needed_at_opening"),
                      (bikes + docks <= F.col("capacity")).alias("feasible"), "reason")
