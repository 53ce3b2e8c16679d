"""DuckDB SQL stating what the quality reports return (used by the tests)."""

from __future__ import annotations

from spokestat.operators.cleaning_sql import parse_time_sql, token_null_sql

_RAW15 = ("ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, "
          "end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, "
          "source_file, file_modified_at")
_TRIP13 = ("ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, "
           "end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual")

# Raw rows with the cleaner's checks as columns.
FLAGGED_RAW_SQL = f"""
SELECT *, _rid IS NOT NULL AND _s IS NOT NULL AND _e IS NOT NULL AND _ss IS NOT NULL
          AND _es IS NOT NULL AND coalesce(_d > 0, false) AS _kept
FROM (
  SELECT *, (epoch_us(_e) - epoch_us(_s)) / 60000000.0 AS _d
  FROM (
    SELECT *, {token_null_sql("ride_id")} AS _rid,
           {parse_time_sql(token_null_sql("started_at"))} AS _s,
           {parse_time_sql(token_null_sql("ended_at"))} AS _e,
           {token_null_sql("start_station_id")} AS _ss,
           {token_null_sql("end_station_id")} AS _es
    FROM rides_raw))
"""

_RULES = (
    ("missing_ride_id", "count(*) FILTER (WHERE _rid IS NULL)"),
    ("bad_started_at", "count(*) FILTER (WHERE _s IS NULL)"),
    ("bad_ended_at", "count(*) FILTER (WHERE _e IS NULL)"),
    ("missing_start_station", "count(*) FILTER (WHERE _ss IS NULL)"),
    ("missing_end_station", "count(*) FILTER (WHERE _es IS NULL)"),
    ("non_positive_duration", "count(*) FILTER (WHERE _d <= 0)"),
    ("null_coordinates", "count(*) FILTER (WHERE start_lat IS NULL OR start_lng IS NULL "
                         "OR end_lat IS NULL OR end_lng IS NULL)"),
    ("repeated_ride_id", "count(_rid) - count(DISTINCT _rid)"),
    ("exact_repeat", f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_RAW15} FROM rides_raw))"),
    ("unknown_rider_type", "count(*) FILTER (WHERE member_casual IS NULL "
                           "OR member_casual NOT IN ('member', 'casual'))"),
    ("too_long", "count(*) FILTER (WHERE coalesce(length(ride_id) > 255, false) "
                 "OR coalesce(length(rideable_type) > 50, false) "
                 "OR coalesce(length(start_station_name) > 255, false) "
                 "OR coalesce(length(end_station_name) > 255, false) "
                 "OR coalesce(length(start_station_id) > 100, false) "
                 "OR coalesce(length(end_station_id) > 100, false) "
                 "OR coalesce(length(member_casual) > 20, false))"),
    ("dropped_by_cleaning", "count(*) FILTER (WHERE NOT _kept)"),
)

# Rows failing each rule, with the share of all rows.
QUALITY_REPORT_SQL = f"""
WITH f AS ({FLAGGED_RAW_SQL}),
c AS (SELECT count(*) AS total, {", ".join(f"{expr} AS {name}" for name, expr in _RULES)} FROM f)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS rule, CAST({name} AS BIGINT) AS failed_rows, total AS total_rows, "
    f"CASE WHEN total > 0 THEN {name} / total END AS failed_share FROM c" for name, _ in _RULES)

# Per delivered file: rows, rows kept by the cleaner, span of kept starts.
FILE_QUALITY_REPORT_SQL = f"""
WITH f AS ({FLAGGED_RAW_SQL})
SELECT source_file, max(file_modified_at) AS file_modified_at, count(*) AS rows,
       count(*) FILTER (WHERE _kept) AS kept_rows, count(*) FILTER (WHERE NOT _kept) AS dropped_rows,
       count(DISTINCT _rid) AS distinct_ride_ids,
       min(_s) FILTER (WHERE _kept) AS min_started_at, max(_s) FILTER (WHERE _kept) AS max_started_at
FROM f GROUP BY source_file
"""

# Rides delivered with at least two different contents.
CONFLICTING_RIDE_VERSIONS_SQL = f"""
WITH r AS (SELECT * FROM rides_raw WHERE ride_id IS NOT NULL),
v AS (SELECT ride_id, count(*) AS versions FROM (SELECT DISTINCT {_TRIP13} FROM r) GROUP BY ride_id)
SELECT r.ride_id, any_value(v.versions) AS versions, count(*) AS rows,
       count(DISTINCT source_file) AS files,
       first(source_file ORDER BY file_modified_at, source_file) AS first_file,
       first(source_file ORDER BY file_modified_at DESC, source_file DESC) AS last_file
FROM r JOIN v USING (ride_id)
GROUP BY r.ride_id HAVING any_value(v.versions) >= 2
"""

# Rows of the most recently modified file.
LATEST_FILE_SCAN_SQL = f"""
SELECT {_RAW15} FROM rides_raw
WHERE source_file = (SELECT source_file FROM rides_raw
                     ORDER BY file_modified_at DESC, source_file DESC LIMIT 1)
"""
