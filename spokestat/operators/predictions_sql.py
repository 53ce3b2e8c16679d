"""DuckDB SQL stating what the prediction-log reports return (used by the tests)."""

from __future__ import annotations

from spokestat.streaming.live_sql import STREAM_FEATURES_SQL

_COLS = ("ride_id, start_station_id, end_station_id, ride_duration, predicted_duration, "
         "model_version, batch_id, predicted_at, writer")

# Latest row per ride and model version.
LATEST_PREDICTION_PER_RIDE_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id, model_version
      ORDER BY predicted_at DESC, batch_id DESC, writer DESC, predicted_duration DESC,
               start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST,
               ride_duration DESC NULLS LAST) AS rn
  FROM duration_predictions) WHERE rn = 1
"""

_ERR = "abs(predicted_duration - ride_duration)"

# Error, count and within-5-minutes share per version and writer.
ACCURACY_METRICS_SQL = f"""
SELECT model_version, writer, avg({_ERR}) AS mean_absolute_error, count(*) AS total_predictions,
       avg(CASE WHEN {_ERR} <= 5 THEN 1.0 ELSE 0.0 END) AS accuracy_within_5_mins
FROM duration_predictions GROUP BY model_version, writer
"""

# Daily error and within-5-minutes share per version.
DAILY_ACCURACY_TREND_SQL = f"""
SELECT model_version, CAST(timezone('UTC', predicted_at) AS DATE) AS day, count(*) AS predictions,
       avg({_ERR}) AS mean_absolute_error,
       avg(CASE WHEN {_ERR} <= 5 THEN 1.0 ELSE 0.0 END) AS accuracy_within_5_mins
FROM duration_predictions GROUP BY ALL
"""

# Error of the latest predictions per version and start station.
ACCURACY_BY_STATION_SQL = f"""
WITH l AS ({LATEST_PREDICTION_PER_RIDE_SQL})
SELECT model_version, start_station_id, count(*) AS rides, avg({_ERR}) AS mean_absolute_error,
       avg(predicted_duration - ride_duration) AS mean_signed_error,
       avg(CASE WHEN {_ERR} <= 5 THEN 1.0 ELSE 0.0 END) AS accuracy_within_5_mins
FROM l WHERE ride_duration IS NOT NULL GROUP BY ALL
"""

# Two versions compared on the rides both scored.
MODEL_VERSION_COMPARISON_SQL = f"""
WITH l AS ({LATEST_PREDICTION_PER_RIDE_SQL}),
a AS (SELECT ride_id, predicted_duration AS pa FROM l WHERE model_version = 'rf-2025.06'),
b AS (SELECT ride_id, predicted_duration AS pb, ride_duration AS actual FROM l
      WHERE model_version = 'rf-2026.02' AND ride_duration IS NOT NULL),
c AS (SELECT * FROM a JOIN b USING (ride_id))
SELECT 'rf-2025.06' AS version_a, 'rf-2026.02' AS version_b, count(*) AS rides,
       avg(abs(pa - actual)) AS mae_a, avg(abs(pb - actual)) AS mae_b,
       avg(CASE WHEN abs(pb - actual) < abs(pa - actual) THEN 1.0 ELSE 0.0 END) AS b_better_share
FROM c
"""

# Prediction groups written more than once.
PREDICTION_REPLAYS_SQL = f"""
WITH d AS (SELECT writer, batch_id, model_version, ride_id, count(*) AS n
           FROM (SELECT DISTINCT {_COLS} FROM duration_predictions) GROUP BY ALL)
SELECT writer, batch_id, model_version, ride_id, count(*) AS copies, any_value(d.n) AS distinct_rows
FROM duration_predictions JOIN d USING (writer, batch_id, model_version, ride_id)
GROUP BY ALL HAVING count(*) > 1
"""

# Predictions of rides in neither the warehouse nor the live feed.
ORPHAN_PREDICTIONS_SQL = """
SELECT ride_id, model_version, count(*) AS rows, min(predicted_at) AS first_predicted_at
FROM duration_predictions
WHERE ride_id NOT IN (SELECT ride_id FROM bike_trips WHERE ride_id IS NOT NULL)
  AND ride_id NOT IN (SELECT ride_id FROM live_rides WHERE ride_id IS NOT NULL)
GROUP BY ALL
"""

_TRIP_FEATURES = """
SELECT ride_id, start_station_id, end_station_id, trip_duration_minutes AS ride_duration,
       CAST(hour(started_at) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(started_at) + 1 AS INTEGER) AS day_of_week,
       CAST(month(started_at) AS INTEGER) AS month,
       sqrt((end_lat - start_lat) * (end_lat - start_lat)
            + (end_lng - start_lng) * (end_lng - start_lng)) * 111.0 AS distance
FROM bike_trips
"""

# Warehouse trips projected onto the model's label and features.
TRIP_FEATURES_SQL = _TRIP_FEATURES

# Features divided by their sample deviation, without centring.
SCALE_FEATURES_SQL = f"""
WITH f AS (SELECT * FROM ({_TRIP_FEATURES}) WHERE hour_of_day IS NOT NULL AND day_of_week IS NOT NULL
           AND month IS NOT NULL AND distance IS NOT NULL),
s AS (SELECT stddev_samp(hour_of_day) AS sh, stddev_samp(day_of_week) AS sw,
             stddev_samp(month) AS sm, stddev_samp(distance) AS sdd FROM f)
SELECT ride_id,
       CASE WHEN coalesce(sh, 0) = 0 OR isnan(sh) THEN 0.0 ELSE hour_of_day / sh END AS hour_scaled,
       CASE WHEN coalesce(sw, 0) = 0 OR isnan(sw) THEN 0.0 ELSE day_of_week / sw END AS weekday_scaled,
       CASE WHEN coalesce(sm, 0) = 0 OR isnan(sm) THEN 0.0 ELSE month / sm END AS month_scaled,
       CASE WHEN coalesce(sdd, 0) = 0 OR isnan(sdd) THEN 0.0 ELSE distance / sdd END AS distance_scaled
FROM f, s
"""

# Warehouse trips not yet scored by rf-2026.02.
UNSCORED_RIDES_SQL = """
SELECT ride_id, created_at,
       (started_at IS NOT NULL AND start_lat + end_lat + start_lng + end_lng IS NOT NULL) AS scorable
FROM bike_trips
WHERE ride_id NOT IN (SELECT ride_id FROM duration_predictions WHERE model_version = 'rf-2026.02')
"""

# Error by feature band and model version, with the change from the version before.
MODEL_DRIFT_BY_FEATURE_SQL = f"""
WITH latest AS (SELECT * FROM ({LATEST_PREDICTION_PER_RIDE_SQL}) WHERE ride_duration IS NOT NULL),
versions AS (SELECT model_version, lag(model_version) OVER (ORDER BY model_version) AS earlier
             FROM (SELECT DISTINCT model_version FROM latest)),
features AS (SELECT ride_id, hour_of_day, day_of_week, distance FROM ({_TRIP_FEATURES})
             UNION ALL SELECT ride_id, hour_of_day, day_of_week, distance FROM ({STREAM_FEATURES_SQL})),
rides AS (SELECT model_version, latest.ride_id, predicted_duration - latest.ride_duration AS error,
                 hour_of_day, day_of_week, distance
          FROM latest LEFT JOIN features ON features.ride_id = latest.ride_id),
bands AS (SELECT DISTINCT model_version, ride_id, error, 'hour_of_day' AS feature, CAST(hour_of_day AS VARCHAR) AS band FROM rides
          UNION ALL SELECT DISTINCT model_version, ride_id, error, 'day_of_week', CAST(day_of_week AS VARCHAR) FROM rides
          UNION ALL SELECT DISTINCT model_version, ride_id, error, 'distance',
                 CASE WHEN distance < 1 THEN '0-1' WHEN distance < 2 THEN '1-2' WHEN distance < 4 THEN '2-4'
                      WHEN distance < 8 THEN '4-8' WHEN distance >= 8 THEN '8+' END FROM rides),
drift AS (SELECT model_version, feature, band, count(*) AS rides, avg(abs(error)) AS mean_absolute_error,
                 avg(error) AS mean_signed_error FROM bands GROUP BY ALL)
SELECT drift.*, drift.mean_absolute_error - before.mean_absolute_error AS error_change
FROM drift JOIN versions USING (model_version)
LEFT JOIN drift before ON before.model_version = versions.earlier AND before.feature = drift.feature
                      AND before.band IS NOT DISTINCT FROM drift.band
"""
