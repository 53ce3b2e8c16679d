"""DuckDB SQL stating what the station summaries return (used by the tests)."""

from __future__ import annotations

from spokestat.operators.predictions_sql import LATEST_PREDICTION_PER_RIDE_SQL

# Warehouse station summary with the latest rf-2026.02 predictions.
STATION_SUMMARY_SQL = f"""
WITH l AS (SELECT ride_id, predicted_duration FROM ({LATEST_PREDICTION_PER_RIDE_SQL})
           WHERE model_version = 'rf-2026.02')
SELECT start_station_id, start_station_name, count(*) AS total_trips,
       avg(trip_duration_minutes) AS actual_avg_duration,
       avg(predicted_duration) AS predicted_avg_duration,
       count(*) FILTER (WHERE member_casual = 'member') AS member_trips,
       count(*) FILTER (WHERE member_casual = 'casual') AS casual_trips,
       max(created_at) AS last_update
FROM bike_trips LEFT JOIN l USING (ride_id)
GROUP BY start_station_id, start_station_name
"""

# The ten busiest start stations.
TOP_STATIONS_SQL = f"""
SELECT start_station_id, start_station_name, total_trips, actual_avg_duration,
       predicted_avg_duration, member_trips, casual_trips
FROM ({STATION_SUMMARY_SQL})
ORDER BY total_trips DESC, start_station_id ASC NULLS LAST, start_station_name ASC NULLS LAST
LIMIT 10
"""
