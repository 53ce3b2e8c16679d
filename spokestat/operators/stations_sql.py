"""DuckDB SQL stating what the station reports return (used by the tests)."""

from __future__ import annotations

from spokestat.operators.cleaning_sql import DEDUPLICATE_TRIPS_SQL

_OBS = f"""
WITH d AS ({DEDUPLICATE_TRIPS_SQL}),
obs AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, start_lat AS latitude,
         start_lng AS longitude, started_at AS seen_at FROM d
  UNION ALL
  SELECT end_station_id, end_station_name, end_lat, end_lng, ended_at FROM d),
latest AS (
  SELECT station_id,
         max_by(station_name, (seen_at, station_name)) FILTER (WHERE station_name IS NOT NULL) AS station_name,
         max_by((latitude, longitude), (seen_at, station_name IS NOT NULL, station_name, latitude, longitude))
             FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS loc,
         count(*) AS observations, min(seen_at) AS first_seen, max(seen_at) AS last_seen
  FROM obs WHERE station_id IS NOT NULL GROUP BY station_id)
"""

# One row per observed station with latest name and coordinates, catalog capacity.
STATION_DIMENSION_SQL = _OBS + """
SELECT l.station_id, l.station_name, l.loc[1] AS latitude, l.loc[2] AS longitude, b.capacity,
       l.first_seen, l.last_seen
FROM latest l LEFT JOIN bike_stations b ON b.station_id = l.station_id
"""

# Every name each station carried.
STATION_NAME_HISTORY_SQL = _OBS + """
SELECT station_id, station_name, count(*) AS observations, min(seen_at) AS first_seen,
       max(seen_at) AS last_seen
FROM obs WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY ALL
"""

# Stations used by trips but absent from the catalog.
UNKNOWN_STATIONS_SQL = _OBS + """
SELECT station_id, observations AS trip_ends, station_name, first_seen, last_seen
FROM latest WHERE station_id NOT IN (SELECT station_id FROM bike_stations)
"""

# Daily departures, arrivals, net flow and departures per dock.
STATION_UTILIZATION_SQL = f"""
WITH d AS ({DEDUPLICATE_TRIPS_SQL}),
f AS (
  SELECT station_id, date, sum(dep) AS departures, sum(arr) AS arrivals FROM (
    SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date, 1 AS dep, 0 AS arr FROM d
    UNION ALL
    SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM d) GROUP BY ALL)
SELECT f.station_id, f.date, CAST(f.departures AS BIGINT) AS departures,
       CAST(f.arrivals AS BIGINT) AS arrivals, CAST(f.arrivals - f.departures AS BIGINT) AS net_flow,
       b.capacity, CASE WHEN b.capacity <> 0 THEN f.departures / b.capacity END AS departures_per_dock
FROM f LEFT JOIN bike_stations b ON b.station_id = f.station_id
"""

# The station catalog merged with the trip-derived dimension at 2027-01-01 00:00 UTC.
STATION_DIMENSION_MERGE_SQL = f"""
WITH dim AS ({STATION_DIMENSION_SQL}),
j AS (
  SELECT coalesce(c.station_id, d.station_id) AS station_id, c.station_name AS c_name,
         c.latitude AS c_lat, c.longitude AS c_lng, c.capacity, c.created_at, c.updated_at,
         trim(d.station_name) AS d_name, d.latitude AS d_lat, d.longitude AS d_lng,
         c.station_id IS NOT NULL AS in_c, d.station_id IS NOT NULL AS in_d
  FROM bike_stations c FULL JOIN dim d ON c.station_id = d.station_id),
a AS (
  SELECT *,
         CASE WHEN NOT in_c THEN 'insert'
              WHEN in_d AND ((d_name IS NOT NULL AND d_name IS DISTINCT FROM trim(c_name))
                             OR (c_lat IS NULL AND d_lat IS NOT NULL) OR (c_lng IS NULL AND d_lng IS NOT NULL))
              THEN 'update' ELSE 'keep' END AS action
  FROM j)
SELECT station_id,
       CASE action WHEN 'insert' THEN d_name WHEN 'update' THEN coalesce(d_name, trim(c_name))
                   ELSE c_name END AS station_name,
       coalesce(c_lat, d_lat) AS latitude,
       coalesce(c_lng, d_lng) AS longitude,
       CASE WHEN action = 'insert' THEN NULL ELSE capacity END AS capacity,
       CASE WHEN action = 'insert' THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE created_at END AS created_at,
       CASE WHEN action IN ('insert', 'update') THEN TIMESTAMPTZ '2027-01-01 00:00:00+00'
            ELSE updated_at END AS updated_at,
       action
FROM a
"""
