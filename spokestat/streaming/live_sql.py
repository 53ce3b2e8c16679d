"""DuckDB SQL stating what the live-feed queries return (used by the tests).

The live views use the distance baseline estimate 10 + 1.5 × distance, so
every value is fixed by the recorded feed.
"""

from __future__ import annotations

_ISO = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"


def _iso(c: str) -> str:
    text = (f"CASE length({c}) WHEN 10 THEN {c} || ' 00:00:00' WHEN 16 THEN replace({c}, 'T', ' ') || ':00' "
            f"ELSE replace({c}, 'T', ' ') END")
    return (f"CASE WHEN regexp_full_match({c}, '{_ISO}') "
            f"THEN timezone('UTC', try_cast({text} AS TIMESTAMP)) END")


_TRIP13 = ("ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, "
           "end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual")

# Live rows with parsed times, whole-second duration, calendar fields and distance.
STREAM_FEATURES_SQL = f"""
SELECT {_TRIP13}, file_name, processing_timestamp, started_at_ts, ended_at_ts,
       (floor(epoch(ended_at_ts)) - floor(epoch(started_at_ts))) / 60.0 AS trip_duration_minutes,
       CAST(hour(timezone('UTC', started_at_ts)) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timezone('UTC', started_at_ts)) + 1 AS INTEGER) AS day_of_week,
       CAST(month(timezone('UTC', started_at_ts)) AS INTEGER) AS month,
       sqrt((end_lat - start_lat) * (end_lat - start_lat)
            + (end_lng - start_lng) * (end_lng - start_lng)) * 111.0 AS distance
FROM (SELECT *, arrived_at AS processing_timestamp, {_iso("started_at")} AS started_at_ts,
             {_iso("ended_at")} AS ended_at_ts FROM live_rides)
"""

_REASON = ("CASE WHEN ride_id IS NULL THEN 'missing_ride_id' "
           "WHEN started_at_ts IS NULL THEN 'unreadable_started_at' "
           "WHEN distance IS NULL THEN 'missing_coordinates' END")

# Rows the scorer cannot score, with the first reason.
STREAM_REJECTS_SQL = f"""
SELECT file_name, processing_timestamp AS arrived_at, ride_id, {_REASON} AS reason
FROM ({STREAM_FEATURES_SQL}) WHERE {_REASON} IS NOT NULL
"""

_SCORED = f"""
SELECT *, trip_duration_minutes AS ride_duration, 10.0 + 1.5 * distance AS predicted_duration,
       processing_timestamp AS predicted_at
FROM ({STREAM_FEATURES_SQL}) WHERE {_REASON} IS NULL
"""

# Live per-station summary under the distance baseline.
STREAM_STATION_SUMMARY_SQL = f"""
SELECT start_station_id, start_station_name, count(*) AS total_trips,
       avg(ride_duration) AS actual_avg_duration, avg(predicted_duration) AS predicted_avg_duration,
       count(*) FILTER (WHERE member_casual = 'member') AS member_trips,
       count(*) FILTER (WHERE member_casual = 'casual') AS casual_trips,
       max(predicted_at) AS last_update
FROM ({_SCORED}) GROUP BY start_station_id, start_station_name
"""

_ERR = "abs(predicted_duration - ride_duration)"

# 5-minute processing-time accuracy windows under the distance baseline.
STREAM_ACCURACY_WINDOWS_SQL = f"""
SELECT {{'start': w, 'end': w + INTERVAL 5 MINUTE}} AS window, avg({_ERR}) AS mean_absolute_error,
       count(*) AS total_predictions,
       avg(CASE WHEN {_ERR} <= 5 THEN 1.0 ELSE 0.0 END) AS accuracy_within_5_mins
FROM (SELECT *, to_timestamp(floor(epoch(predicted_at) / 300) * 300) AS w FROM ({_SCORED}))
GROUP BY w
"""

# The ten busiest live stations.
LIVE_TOP_STATIONS_SQL = f"""
SELECT start_station_id, start_station_name, total_trips, actual_avg_duration, predicted_avg_duration,
       member_trips, casual_trips
FROM ({STREAM_STATION_SUMMARY_SQL})
ORDER BY total_trips DESC, start_station_id ASC NULLS LAST, start_station_name ASC NULLS LAST LIMIT 10
"""

# The five latest accuracy windows.
LIVE_RECENT_ACCURACY_SQL = f"""
SELECT struct_extract("window", 'start') AS start, struct_extract("window", 'end') AS "end",
       mean_absolute_error, total_predictions, accuracy_within_5_mins
FROM ({STREAM_ACCURACY_WINDOWS_SQL}) ORDER BY struct_extract("window", 'end') DESC LIMIT 5
"""

# Rows that arrived more than an hour after the trip ended.
STREAM_LATE_ROWS_SQL = f"""
SELECT file_name, ride_id, ended_at_ts, processing_timestamp AS arrived_at,
       (epoch_us(processing_timestamp) - epoch_us(ended_at_ts)) / 60000000.0 AS lateness_minutes
FROM ({STREAM_FEATURES_SQL})
WHERE ended_at_ts IS NOT NULL
  AND (epoch_us(processing_timestamp) - epoch_us(ended_at_ts)) / 60000000.0 > 60
"""

# 15-minute departures per station with a 2-hour watermark advanced file by file.
STREAM_EVENT_TIME_WINDOWS_SQL = f"""
WITH f AS ({STREAM_FEATURES_SQL}),
pf AS (SELECT file_name, max(processing_timestamp) AS arrived_at, max(started_at_ts) AS max_start
       FROM f GROUP BY file_name),
wm AS (SELECT file_name, max(max_start) OVER (ORDER BY arrived_at, file_name
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                         - INTERVAL 2 HOUR AS watermark FROM pf),
r AS (SELECT f.*, wm.watermark, to_timestamp(floor(epoch(started_at_ts) / 900) * 900) AS ws
      FROM f JOIN wm USING (file_name) WHERE started_at_ts IS NOT NULL)
SELECT start_station_id, {{'start': ws, 'end': ws + INTERVAL 15 MINUTE}} AS window,
       count(*) AS departures, count(*) FILTER (WHERE member_casual = 'member') AS member_departures
FROM r WHERE watermark IS NULL OR ws + INTERVAL 15 MINUTE > watermark
GROUP BY start_station_id, ws
"""
