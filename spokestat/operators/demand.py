"""Daily station demand: zero-filled history, weekday-mean forecast, backtest.

The forecast for a date t is the mean of departures on the k latest calendar
dates on or before the origin that share t's weekday, with a prediction
interval μ ± 1.96·s·√(1 + 1/m).  Because the history is zero-filled and has
no gaps, those k dates are exactly the dates in (origin − 7k, origin], so the
history is selected with a range filter and one keyed aggregate; no window
over trip rows is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.96


def daily_station_departures(trips: DataFrame) -> DataFrame:
    """Departures per start station and date, 0 on dates without trips.

    The calendar runs from the earliest to the latest start date over all
    trips; each station's row set is generated from it with ``sequence``.
    """
    counts = (trips.groupBy(F.col("start_station_id").alias("station_id"),
                            F.to_date("started_at").alias("date"))
                   .agg(F.count(F.lit(1)).alias("departures")))
    # Calendar bounds as a scalar subquery over the (reused) daily counts.
    bounds = counts.select(F.struct(F.min("date").alias("a"), F.max("date").alias("b"))).scalar()
    stations = counts.select("station_id").distinct()
    grid = stations.select("station_id", F.explode(F.sequence(bounds["a"], bounds["b"])).alias("date"))
    return (grid.join(counts, ["station_id", "date"], "left")
                .select("station_id", "date",
                        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures")))


def _bounds(mean: Column, sd: Column, m: Column):
    half = F.lit(Z_95) * sd * F.sqrt(F.lit(1.0) + F.lit(1.0) / m)
    lower = F.when(m >= 2, F.greatest(F.lit(0.0), mean - half))
    upper = F.when(m >= 2, mean + half)
    return lower, upper


def demand_forecast(daily: DataFrame, origin: dt.date = dt.date(2026, 6, 30), horizon: int = 7,
                    k: int = 4, model_version: str = "weekday-mean-4",
                    created_at: dt.datetime | None = None) -> DataFrame:
    """Forecast departures per station for origin + 1 .. origin + horizon."""
    created = (F.lit(created_at).cast("timestamp") if created_at is not None
               else F.current_timestamp())
    # The k latest calendar dates of each weekday on or before the origin are
    # the 7k calendar days ending at the origin, or at the calendar's end.
    last_day = daily.select(F.max("date")).scalar()
    anchor = F.least(F.lit(origin), last_day)
    history = (daily.where((F.col("date") > F.date_sub(anchor, 7 * k)) & (F.col("date") <= anchor))
                    .groupBy("station_id", F.dayofweek("date").alias("wd"))
                    .agg(F.count(F.lit(1)).alias("m"), F.avg("departures").alias("mu"),
                         F.stddev_samp("departures").alias("s")))
    targets = [origin + dt.timedelta(days=i) for i in range(1, horizon + 1)]
    target_days = F.array(*[F.lit(t) for t in targets])
    lower, upper = _bounds(F.col("mu"), F.col("s"), F.col("m"))
    return (history.select("*", F.explode(target_days).alias("forecast_date"))
                   .where(F.dayofweek("forecast_date") == F.col("wd"))
                   .select(F.concat_ws("|", "station_id", F.date_format("forecast_date", "yyyy-MM-dd"))
                            .alias("forecast_id"),
                           "station_id", "forecast_date",
                           F.col("mu").cast("double").alias("predicted_demand"),
                           lower.alias("confidence_lower"), upper.alias("confidence_upper"),
                           F.lit(model_version).alias("model_version"),
                           created.alias("created_at")))


def forecast_backtest(daily: DataFrame, first_origin: dt.date = dt.date(2026, 1, 4),
                      last_origin: dt.date = dt.date(2026, 12, 20), every: int = 7,
                      horizon: int = 7, k: int = 4) -> DataFrame:
    """Per-station error, bias and interval coverage of the weekday-mean forecast.

    For a target date t forecast from an origin o with 1 ≤ t − o ≤ 7, the k
    latest same-weekday dates on or before o are t − 7, …, t − 7k, whatever o
    is; so each target's forecast is read from lagged departures of the same
    station (a window over one station's daily rows, bounded by the calendar
    length, never by trip volume).
    """
    if horizon > 7:
        raise ValueError("the backtest supports horizons of at most 7 days")
    n_origins = (last_origin - first_origin).days // every + 1
    per_station = Window.partitionBy("station_id").orderBy("date")
    lags = [F.lag("departures", 7 * j).over(per_station) for j in range(1, k + 1)]
    hist = daily.select("station_id", "date", "departures", F.array(*lags).alias("lags"))
    # Origins covering target t are first + every·i with 1 <= t - origin <= horizon:
    # i runs from ceil((t - horizon - first) / every) to floor((t - 1 - first) / every),
    # clipped to the origin list, so each target yields about one row.
    offset = F.datediff("date", F.lit(first_origin))
    i_lo = F.greatest(F.lit(0), F.ceil((offset - F.lit(horizon)) / F.lit(every)).cast("int"))
    i_hi = F.least(F.lit(n_origins - 1), F.floor((offset - F.lit(1)) / F.lit(every)).cast("int"))
    with_origin = (hist.where(i_lo <= i_hi)
                       .select("*", F.explode(F.sequence(i_lo, i_hi)).alias("origin_index")))
    vals = F.filter("lags", lambda x: x.isNotNull())
    m = F.size(vals)
    mu = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / m
    var = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - mu) * (x - mu)) / (m - 1)
    scored = (with_origin.withColumn("m", m)
                         .where(F.col("m") > 0)
                         .withColumn("mu", mu)
                         .withColumn("s", F.when(F.col("m") >= 2, F.sqrt(var))))
    lower, upper = _bounds(F.col("mu"), F.col("s"), F.col("m"))
    covered = F.coalesce((lower <= F.col("departures")) & (F.col("departures") <= upper), F.lit(False))
    return (scored.groupBy("station_id").agg(
                F.count(F.lit(1)).alias("forecasts"),
                F.avg(F.abs(F.col("departures") - F.col("mu"))).alias("mae"),
                F.avg(F.col("mu") - F.col("departures")).alias("bias"),
                F.avg(covered.cast("double")).alias("coverage")))


