"""DuckDB SQL stating what the loading reports return (used by the tests)."""

from __future__ import annotations

from spokestat.operators.cleaning_sql import CLEAN_TRIPS_SQL, DEDUPLICATE_TRIPS_SQL

_CLEAN_COLS = ("ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, "
               "end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, "
               "member_casual, source_file, trip_duration_minutes, hour, day_of_week, month, year")

# Deduplicated rides per file: new, loaded unchanged, loaded with changes.
LOAD_RECONCILIATION_SQL = f"""
WITH d AS ({DEDUPLICATE_TRIPS_SQL}),
j AS (
  SELECT d.source_file, w.ride_id IS NOT NULL AS loaded,
         d.rideable_type IS NOT DISTINCT FROM w.rideable_type
         AND d.started_at IS NOT DISTINCT FROM w.started_at
         AND d.ended_at IS NOT DISTINCT FROM w.ended_at
         AND d.start_station_id IS NOT DISTINCT FROM w.start_station_id
         AND d.end_station_id IS NOT DISTINCT FROM w.end_station_id
         AND d.member_casual IS NOT DISTINCT FROM w.member_casual AS same
  FROM d LEFT JOIN bike_trips w ON w.ride_id = d.ride_id)
SELECT source_file, count(*) AS rides, count(*) FILTER (WHERE NOT loaded) AS new_rides,
       count(*) FILTER (WHERE loaded AND same) AS same_rides,
       count(*) FILTER (WHERE loaded AND NOT same) AS changed_rides
FROM j GROUP BY source_file
"""

_LIMITS = (("ride_id", 255), ("rideable_type", 50), ("start_station_name", 255),
           ("end_station_name", 255), ("start_station_id", 100), ("end_station_id", 100),
           ("member_casual", 20))

# Constraint violations of the newest file after cleaning.
CONSTRAINED_LOAD_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
latest AS (SELECT * FROM c WHERE source_file = (
  SELECT source_file FROM rides_raw ORDER BY file_modified_at DESC, source_file DESC LIMIT 1))
SELECT 'repeated_key' AS rule, ride_id, count(*) AS rows FROM latest GROUP BY ride_id HAVING count(*) > 1
UNION ALL
SELECT 'already_loaded', ride_id, count(*) FROM latest
WHERE ride_id IN (SELECT ride_id FROM bike_trips) GROUP BY ride_id
""" + "".join(
    f"UNION ALL SELECT 'too_long_{c}', ride_id, count(*) FROM latest WHERE length({c}) > {n} "
    f"GROUP BY ride_id\n" for c, n in _LIMITS)

# One day's load summary (the tests pass the day in place of {as_of}).
LOAD_VALIDATION_SQL_TEMPLATE = """
SELECT count(*) AS total_trips, count(DISTINCT start_station_id) AS unique_start_stations,
       count(DISTINCT end_station_id) AS unique_end_stations,
       avg(trip_duration_minutes) AS avg_duration
FROM bike_trips
WHERE created_at >= TIMESTAMPTZ '{as_of} 00:00:00+00'
  AND created_at < TIMESTAMPTZ '{as_of} 00:00:00+00' + INTERVAL 1 DAY
"""

# The default day is today in UTC.
LOAD_VALIDATION_SQL = LOAD_VALIDATION_SQL_TEMPLATE.replace(
    "TIMESTAMPTZ '{as_of} 00:00:00+00'", "timezone('UTC', CAST(current_date AS TIMESTAMP))")
