"""DuckDB SQL stating what the stock queries return (used by the tests)."""

from __future__ import annotations

from spokestat.operators.cleaning_sql import DEDUPLICATE_TRIPS_SQL

# One usable reading per station and moment: most bikes, then most docks.
STOCK_FEED_INGEST_SQL = """
SELECT station_id, observed_at, bikes_available, docks_available FROM bike_stock_snapshots
WHERE bikes_available >= 0 AND docks_available >= 0
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at
                           ORDER BY bikes_available DESC, docks_available DESC) = 1
"""

# Stock per station and clock hour.
STATION_STOCK_SNAPSHOTS_REPORT_SQL = f"""
WITH h AS ({STOCK_FEED_INGEST_SQL})
SELECT h.station_id, date_trunc('hour', observed_at) AS hour, count(*) AS readings, avg(bikes_available) AS mean_bikes,
       avg(docks_available) AS mean_docks, min(bikes_available) AS min_bikes, min(docks_available) AS min_docks,
       arg_max(bikes_available, observed_at) AS last_bikes, arg_max(docks_available, observed_at) AS last_docks,
       any_value(b.capacity) AS capacity
FROM h LEFT JOIN bike_stations b ON b.station_id = h.station_id GROUP BY ALL
"""

# Runs of readings without bikes or without docks; a run's readings share the number of others before them.
STOCK_OUTAGES_SQL = f"""
WITH h AS ({STOCK_FEED_INGEST_SQL}),
n AS (SELECT *, lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS next_at,
             row_number() OVER (PARTITION BY station_id ORDER BY observed_at) AS place FROM h),
k AS (SELECT *, 'empty' AS kind FROM n WHERE bikes_available = 0
      UNION ALL SELECT *, 'full' FROM n WHERE docks_available = 0),
g AS (SELECT *, place - row_number() OVER (PARTITION BY station_id, kind ORDER BY observed_at) AS run FROM k),
o AS (SELECT station_id, kind, min(observed_at) AS started_at, max(observed_at) AS last_reading_at,
             CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS ended_at, count(*) AS readings
      FROM g GROUP BY station_id, kind, run)
SELECT *, date_diff('microsecond', started_at, ended_at) / 60000000.0 AS minutes FROM o
"""

# Empty time per station, and usual departures in it, hour by hour.
LOST_DEPARTURES_SQL = f"""
WITH o AS (SELECT station_id, started_at, coalesce(ended_at, last_reading_at) AS until
           FROM ({STOCK_OUTAGES_SQL}) WHERE kind = 'empty'),
d AS ({DEDUPLICATE_TRIPS_SQL}),
days AS (SELECT date_diff('day', min(CAST(started_at AS DATE)), max(CAST(started_at AS DATE))) + 1 AS n FROM d),
r AS (SELECT start_station_id AS station_id, hour(started_at) AS hour, count(*) / any_value(n) AS rate
      FROM d, days GROUP BY ALL),
p AS (SELECT *, unnest(generate_series(date_trunc('hour', started_at), until, INTERVAL 1 HOUR)) AS clock FROM o),
m AS (SELECT station_id, hour(clock) AS hour, date_diff('microsecond', greatest(clock, started_at),
             least(clock + INTERVAL 1 HOUR, until)) / 60000000.0 AS minutes FROM p),
l AS (SELECT m.station_id, sum(minutes) AS empty_minutes, sum(minutes / 60 * coalesce(rate, 0)) AS lost
      FROM m LEFT JOIN r ON r.station_id = m.station_id AND r.hour = m.hour GROUP BY ALL)
SELECT l.station_id, (SELECT count(*) FROM o WHERE o.station_id = l.station_id) AS outages, empty_minutes,
       lost AS lost_departures FROM l
"""

# Each station's latest usable reading and what it means.
LIVE_STATION_STATUS_SQL = f"""
WITH h AS ({STOCK_FEED_INGEST_SQL})
SELECT h.station_id, b.station_name, observed_at, bikes_available, docks_available, b.capacity,
       CASE WHEN bikes_available = 0 AND docks_available = 0 THEN 'closed' WHEN bikes_available = 0 THEN 'empty'
            WHEN docks_available = 0 THEN 'full' ELSE 'open' END AS status
FROM h LEFT JOIN bike_stations b ON b.station_id = h.station_id
QUALIFY row_number() OVER (PARTITION BY h.station_id ORDER BY observed_at DESC) = 1
"""
