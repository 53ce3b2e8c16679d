"""Bikes and docks at each station over time: cleaning, hourly means, outages and what they cost.

Stations report their stock every few minutes, with gaps, repeats and faulty counts.
``stock_history`` is the cleaned feed that everything else here builds on.  Readings are
grouped by station and moment first, which Spark combines within each task, so repeats
never travel.  Windows run over one station's readings, whose number grows with time and
not with the size of the system.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestat.functions.features import duration_minutes_exact

HISTORY_COLUMNS = ("station_id", "observed_at", "bikes_available", "docks_available")
DAY_MICROS, HOUR_MICROS = 86_400_000_000, 3_600_000_000


def reading_fault() -> Column:
    """Why a reading cannot be used: a count is missing or negative.  Null for a usable one."""
    fault = F.lit(None).cast("string")
    for column, name in (("docks_available", "docks"), ("bikes_available", "bikes")):
        fault = (F.when(F.col(column).isNull(), f"missing_{name}")
                 .when(F.col(column) < 0, f"negative_{name}").otherwise(fault))
    return fault


def unusable_readings(snapshots: DataFrame) -> DataFrame:
    """The readings that ``stock_history`` leaves out, each once, with the reason."""
    return (snapshots.select(*HISTORY_COLUMNS, reading_fault().alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


def stock_history(snapshots: DataFrame) -> DataFrame:
    """One usable reading per station and moment: the one with the most bikes, then the most docks."""
    best = F.max(F.struct("bikes_available", "docks_available"))
    return (snapshots.where(reading_fault().isNull()).groupBy("station_id", "observed_at").agg(best.alias("best"))
            .select("station_id", "observed_at", "best.*"))


def stock_by_hour(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean, smallest and last stock per station and clock hour; hours without a reading are absent."""
    last = F.max(F.struct("observed_at", "bikes_available", "docks_available"))
    hours = history.groupBy("station_id", F.date_trunc("hour", "observed_at").alias("hour")).agg(
        F.count("*").alias("readings"), F.avg("bikes_available").alias("mean_bikes"),
        F.avg("docks_available").alias("mean_docks"), F.min("bikes_available").alias("min_bikes"),
        F.min("docks_available").alias("min_docks"), last.alias("last"))
    return (hours.join(catalog.select("station_id", "capacity"), "station_id", "left")
            .select("station_id", "hour", "readings", "mean_bikes", "mean_docks", "min_bikes", "min_docks",
                    F.col("last.bikes_available").alias("last_bikes"),
                    F.col("last.docks_available").alias("last_docks"), "capacity"))


def stock_outages(history: DataFrame) -> DataFrame:
    """Each unbroken run of readings in which a station was empty (no bikes) or full (no docks).

    A run lasts until the station's next reading, whatever the gap before it; ``ended_at``
    and ``minutes`` are null while there is none.  A station without bikes and docks counts
    as both empty and full.
    """
    by_time = Window.partitionBy("station_id").orderBy("observed_at")
    kinds = {"empty": F.col("bikes_available") == 0, "full": F.col("docks_available") == 0}
    # The readings not of a kind before each reading: the same number throughout a run.
    marked = history.select(
        "station_id", "observed_at", F.lead("observed_at").over(by_time).alias("next_at"),
        F.array(*[F.struct(F.lit(kind).alias("kind"), holds.alias("holds"), F.count_if(~holds).over(by_time).alias("run"))
                  for kind, holds in kinds.items()]).alias("kinds"))
    runs = (marked.select("station_id", "observed_at", "next_at", F.inline("kinds")).where("holds")
            .groupBy("station_id", "kind", "run")
            .agg(F.min("observed_at").alias("started_at"), F.max(F.struct("observed_at", "next_at")).alias("last"),
                 F.count("*").alias("readings")))
    return runs.select("station_id", "kind", "started_at", F.col("last.observed_at").alias("last_reading_at"),
                       F.col("last.next_at").alias("ended_at"), "readings",
                       duration_minutes_exact("started_at", "last.next_at").alias("minutes"))


def _micros_within(hour: Column, moment: Column) -> Column:
    """How much of the time up to ``moment`` fell into one hour of the day."""
    micros = F.unix_micros(moment)
    today = F.pmod(micros, F.lit(DAY_MICROS))
    days = (micros - today) / F.lit(DAY_MICROS)
    return days * HOUR_MICROS + F.greatest(F.lit(0), F.least(F.lit(HOUR_MICROS), today - hour * HOUR_MICROS))


def lost_departures(outages: DataFrame, trips: DataFrame) -> DataFrame:
    """Per station that ever stood empty: for how long, and the departures usual in that time.

    A station's usual rate in an hour of the day is its number of trips starting then, per
    day between the first and the last trip of all.  An outage still open counts up to its
    last reading.  Outages are split over the 24 hours of the day, not over the hours they
    last, so long ones cost no more than short ones.
    """
    empty = (outages.where("kind = 'empty'")
             .select("station_id", "started_at", F.coalesce("ended_at", "last_reading_at").alias("until")))
    hour = F.col("hour_of_day")
    spent = (_micros_within(hour, F.col("until")) - _micros_within(hour, F.col("started_at"))) / 60e6
    by_hour = (empty.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
               .groupBy("station_id", "hour_of_day").agg(F.sum(spent).alias("minutes"), F.count("*").alias("outages")))
    usual = trips.groupBy(F.col("start_station_id").alias("station_id"), F.hour("started_at").alias("hour_of_day"),
                          F.to_date("started_at").alias("date")).agg(F.count("*").alias("trips"))
    days = usual.select(F.datediff(F.max("date"), F.min("date")) + 1).scalar()
    rates = usual.groupBy("station_id", "hour_of_day").agg((F.sum("trips") / days).alias("rate"))
    return (by_hour.join(rates, ["station_id", "hour_of_day"], "left").groupBy("station_id")
            .agg(F.max("outages").alias("outages"), F.sum("minutes").alias("empty_minutes"),
                 F.sum(F.col("minutes") / 60 * F.coalesce("rate", F.lit(0.0))).alias("lost_departures")))


def latest_stock(snapshots: DataFrame) -> DataFrame:
    """Each station's latest usable reading, ties resolved as in ``stock_history``.

    Taking it over some readings and then over the results and others gives the same as
    taking it over all of them, in any order and with repeats.
    """
    latest = F.max(F.struct("observed_at", "bikes_available", "docks_available"))
    return (snapshots.where(reading_fault().isNull()).groupBy("station_id").agg(latest.alias("latest"))
            .select("station_id", "latest.*"))


def station_status(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """``latest_stock`` with station name, capacity and whether the station is open, empty, full or closed."""
    no_bikes, no_docks = F.col("bikes_available") == 0, F.col("docks_available") == 0
    status = (F.when(no_bikes & no_docks, "closed").when(no_bikes, "empty").when(no_docks, "full").otherwise("open"))
    return (latest.join(catalog.select("station_id", "station_name", "capacity"), "station_id", "left")
            .select("station_id", "station_name", "observed_at", "bikes_available", "docks_available", "capacity",
                    status.alias("status")))
