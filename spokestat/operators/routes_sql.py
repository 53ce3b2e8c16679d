"""DuckDB SQL stating what the route reports return (used by the tests)."""

from __future__ import annotations

from spokestat.operators.cleaning_sql import DEDUPLICATE_TRIPS_SQL

# Trips between each station pair.
OD_FLOWS_SQL = f"""
SELECT start_station_id, end_station_id, count(*) AS trips, avg(trip_duration_minutes) AS mean_duration,
       avg(sqrt((end_lat - start_lat) * (end_lat - start_lat)
                + (end_lng - start_lng) * (end_lng - start_lng)) * 111.0) AS mean_distance,
       count(*) FILTER (WHERE member_casual = 'member') AS member_trips
FROM ({DEDUPLICATE_TRIPS_SQL}) GROUP BY start_station_id, end_station_id
"""

# The 20 busiest routes between different stations.
TOP_ROUTES_SQL = f"""
SELECT start_station_id, end_station_id, trips, mean_duration FROM ({OD_FLOWS_SQL})
WHERE start_station_id <> end_station_id
ORDER BY trips DESC, start_station_id, end_station_id LIMIT 20
"""

# Departures, arrivals and net flow per station and hour.
HOURLY_NET_FLOW_SQL = f"""
WITH d AS ({DEDUPLICATE_TRIPS_SQL})
SELECT station_id, hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM (SELECT start_station_id AS station_id, CAST(hour(started_at) AS INTEGER) AS hour, 1 AS dep, 0 AS arr FROM d
      UNION ALL
      SELECT end_station_id, CAST(hour(ended_at) AS INTEGER), 0, 1 FROM d)
GROUP BY ALL
"""

# Busiest start hour per station.
PEAK_HOUR_BY_STATION_SQL = f"""
WITH h AS (SELECT start_station_id AS station_id, CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS n
           FROM ({DEDUPLICATE_TRIPS_SQL}) GROUP BY ALL)
SELECT station_id, first(hour ORDER BY n DESC, hour) AS peak_hour, max(n) AS peak_departures,
       max(n) / sum(n) AS share
FROM h GROUP BY station_id
"""
