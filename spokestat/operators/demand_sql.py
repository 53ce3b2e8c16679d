"""DuckDB SQL stating what the demand queries return (used by the tests)."""

from __future__ import annotations

from spokestat.operators.cleaning_sql import DEDUPLICATE_TRIPS_SQL

# Zero-filled departures per start station and calendar date.
DAILY_STATION_DEPARTURES_SQL = f"""
WITH d AS ({DEDUPLICATE_TRIPS_SQL}),
c AS (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date, count(*) AS n
      FROM d GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM c),
s AS (SELECT DISTINCT station_id FROM c)
SELECT s.station_id, cal.date, coalesce(c.n, 0) AS departures
FROM s CROSS JOIN cal LEFT JOIN c ON c.station_id = s.station_id AND c.date = cal.date
"""

# Weekday-mean forecast for 2026-07-01 .. 2026-07-07 from the 4 latest same weekdays.
DEMAND_FORECAST_SQL = f"""
WITH daily AS ({DAILY_STATION_DEPARTURES_SQL}),
anchor AS (SELECT least(DATE '2026-06-30', max(date)) AS a FROM daily),
h AS (SELECT station_id, dayofweek(date) AS wd, count(*) AS m, avg(departures) AS mu,
             stddev_samp(departures) AS s
      FROM daily, anchor WHERE date > a - 28 AND date <= a GROUP BY ALL),
t AS (SELECT CAST(DATE '2026-06-30' + CAST(range AS INTEGER) AS DATE) AS forecast_date FROM range(1, 8))
SELECT h.station_id || '|' || strftime(t.forecast_date, '%Y-%m-%d') AS forecast_id, h.station_id,
       t.forecast_date, CAST(mu AS DOUBLE) AS predicted_demand,
       CASE WHEN m >= 2 THEN greatest(0.0, mu - 1.96 * s * sqrt(1 + 1.0 / m)) END AS confidence_lower,
       CASE WHEN m >= 2 THEN mu + 1.96 * s * sqrt(1 + 1.0 / m) END AS confidence_upper,
       'weekday-mean-4' AS model_version, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM h JOIN t ON dayofweek(t.forecast_date) = h.wd
"""

# Backtest over weekly origins 2026-01-04 .. 2026-12-20.
FORECAST_BACKTEST_SQL = f"""
WITH daily AS ({DAILY_STATION_DEPARTURES_SQL}),
l AS (SELECT station_id, date, departures,
             list_filter([lag(departures, 7) OVER w, lag(departures, 14) OVER w,
                          lag(departures, 21) OVER w, lag(departures, 28) OVER w], lambda x: x IS NOT NULL) AS v
      FROM daily WINDOW w AS (PARTITION BY station_id ORDER BY date)),
o AS (SELECT CAST(unnest(generate_series(DATE '2026-01-04', DATE '2026-12-20', INTERVAL 7 DAY)) AS DATE) AS origin),
f AS (SELECT l.*, len(v) AS m, list_avg(v) AS mu,
             CASE WHEN len(v) >= 2 THEN list_stddev_samp(v) END AS s
      FROM l JOIN o ON l.date - o.origin BETWEEN 1 AND 7 WHERE len(v) > 0),
b AS (SELECT *, CASE WHEN m >= 2 THEN greatest(0.0, mu - 1.96 * s * sqrt(1 + 1.0 / m)) END AS lo,
             CASE WHEN m >= 2 THEN mu + 1.96 * s * sqrt(1 + 1.0 / m) END AS hi FROM f)
SELECT station_id, count(*) AS forecasts, avg(abs(departures - mu)) AS mae, avg(mu - departures) AS bias,
       avg(CASE WHEN lo <= departures AND departures <= hi THEN 1.0 ELSE 0.0 END) AS coverage
FROM b GROUP BY station_id
"""
