"""Origin-destination flows, busiest routes and hourly station balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestat.functions.features import trip_distance_km


def od_flows(trips: DataFrame) -> DataFrame:
    """Trips, mean duration, mean planar distance and member trips per station pair."""
    return trips.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_minutes").alias("mean_duration"),
        F.avg(trip_distance_km()).alias("mean_distance"),
        F.count_if(F.col("member_casual") == "member").alias("member_trips"))


def top_routes(flows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest routes between two different stations (a top-k report)."""
    return (flows.where(F.col("start_station_id") != F.col("end_station_id"))
                 .orderBy(F.desc("trips"), "start_station_id", "end_station_id")
                 .limit(k)
                 .select("start_station_id", "end_station_id", "trips", "mean_duration"))


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and hour of day."""
    dep = trips.select(F.col("start_station_id").alias("station_id"),
                       F.hour("started_at").alias("hour"), F.lit(1).alias("d"), F.lit(0).alias("a"))
    arr = trips.select(F.col("end_station_id").alias("station_id"),
                       F.hour("ended_at").alias("hour"), F.lit(0).alias("d"), F.lit(1).alias("a"))
    return (dep.unionByName(arr).groupBy("station_id", "hour")
               .agg(F.sum("d").cast("bigint").alias("departures"),
                    F.sum("a").cast("bigint").alias("arrivals"))
               .withColumn("net_flow", F.col("arrivals") - F.col("departures")))


def peak_hour_by_station(trips: DataFrame) -> DataFrame:
    """Busiest start hour per station (ties: earliest hour) and its share."""
    hourly = (trips.groupBy(F.col("start_station_id").alias("station_id"),
                            F.hour("started_at").alias("hour"))
                   .agg(F.count(F.lit(1)).alias("n")))
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return (hourly.groupBy("station_id")
                  .agg(best.alias("b"), F.sum("n").alias("total"))
                  .select("station_id", (-F.col("b.neg_hour")).cast("int").alias("peak_hour"),
                          F.col("b.n").alias("peak_departures"),
                          (F.col("b.n") / F.col("total")).alias("share")))


def distinct_routes_approx(trips: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct destinations per start station and month.

    Uses the DataSketches HyperLogLog sketch: a group with few distinct
    values is held as an exact list of hashed coupons, and only large groups
    switch to 2^k registers (about 0.8% relative standard error at k = 14),
    so small stations are counted exactly and no group holds more than a few
    kilobytes of state.  The sketches merge map-side before the shuffle.
    """
    sketch = F.hll_sketch_agg("end_station_id", lg_config_k)
    return (trips.groupBy(F.col("start_station_id").alias("station_id"),
                          F.year("started_at").alias("year"), F.month("started_at").alias("month"))
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.hll_sketch_estimate(sketch).alias("_d"))
                 .select("station_id", "year", "month", "trips",
                         F.least(F.col("_d"), F.col("trips")).alias("destinations")))


def duration_quantiles_approx(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 duration per start station.

    Greenwald-Khanna summaries merged map-side; the rank error is at most
    1/accuracy of the station's trips (0.1% by default).
    """
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9, 0.99], accuracy)
    return (trips.groupBy(F.col("start_station_id").alias("station_id"))
                 .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
                 .select("station_id", "trips", F.col("q")[0].alias("p50"),
                         F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
