"""DuckDB SQL stating what the usage summaries return (used by the tests)."""

from __future__ import annotations

from spokestat.operators.cleaning_sql import CLEAN_TRIPS_SQL, DEDUPLICATE_TRIPS_SQL

# Cleaned trips per start hour.
TRIPS_BY_HOUR_SQL = f"SELECT hour, count(*) AS trips FROM ({CLEAN_TRIPS_SQL}) GROUP BY hour"

# Cleaned trips per rider type text, nulls left out.
RIDER_TYPE_COUNTS_SQL = (f"SELECT member_casual, count(*) AS trips FROM ({CLEAN_TRIPS_SQL}) "
                         f"WHERE member_casual IS NOT NULL GROUP BY member_casual")

# Weekday by hour matrix; empty cells are null.
WEEKDAY_HOUR_PIVOT_SQL = (
    "SELECT day_of_week, "
    + ", ".join(f"CASE WHEN count(*) FILTER (WHERE hour = {h}) > 0 "
                f"THEN count(*) FILTER (WHERE hour = {h}) END AS \"{h}\"" for h in range(24))
    + f" FROM ({CLEAN_TRIPS_SQL}) WHERE day_of_week IS NOT NULL AND hour IS NOT NULL GROUP BY day_of_week")

# 50-bin histogram of cleaned durations.
DURATION_HISTOGRAM_SQL = f"""
WITH v AS (SELECT trip_duration_minutes AS x FROM ({CLEAN_TRIPS_SQL}) WHERE trip_duration_minutes IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
b AS (SELECT CAST(CASE WHEN s.hi = s.lo THEN 1 ELSE least(floor((x - s.lo) / s.w) + 1, 50) END AS INTEGER)
             AS bin, count(*) AS trips FROM v, s GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51), s
         WHERE s.n > 0 AND (s.hi <> s.lo OR range = 1))
SELECT bins.bin, s.lo + (bins.bin - 1) * s.w AS low,
       CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + bins.bin * s.w END AS high,
       coalesce(b.trips, 0) AS trips
FROM bins CROSS JOIN s LEFT JOIN b ON b.bin = bins.bin
"""

# Gaussian kernel density of cleaned durations on 200 points.
DURATION_DENSITY_SQL = f"""
WITH v AS (SELECT trip_duration_minutes AS x FROM ({CLEAN_TRIPS_SQL}) WHERE trip_duration_minutes IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd,
             stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(range AS INTEGER) AS point, s.lo + (range - 1) * (s.hi - s.lo) / 199 AS gx
      FROM range(1, 201), s WHERE s.n >= 2 AND s.sd > 0),
k AS (SELECT g.point, any_value(g.gx) AS gx,
             sum(exp(-((g.gx - v.x) * (g.gx - v.x)) / (2 * s.h * s.h))) / (any_value(s.n) * any_value(s.h)
                 * sqrt(2 * pi())) AS density
      FROM g, v, s GROUP BY g.point)
SELECT point, gx AS x, density, density * s.n * (s.hi - s.lo) / 50 AS scaled_count FROM k, s
"""

# Per rider type: trips, share, durations, weekend and round-trip shares.
RIDER_BEHAVIOR_SQL = f"""
WITH d AS (SELECT lower(trim(member_casual)) AS rider_type, * FROM ({DEDUPLICATE_TRIPS_SQL}))
SELECT rider_type, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share,
       avg(trip_duration_minutes) AS mean_duration, median(trip_duration_minutes) AS median_duration,
       avg(CASE WHEN day_of_week IN ('Saturday', 'Sunday') THEN 1.0 ELSE 0.0 END) AS weekend_share,
       avg(CASE WHEN start_station_id = end_station_id THEN 1.0 ELSE 0.0 END) AS round_trip_share
FROM d GROUP BY rider_type
"""

# Monthly trips and mean duration without gaps, with the change from the month before.
SEASONAL_TRENDS_SQL = f"""
WITH d AS ({DEDUPLICATE_TRIPS_SQL}),
m AS (SELECT CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month,
             count(*) AS trips, avg(trip_duration_minutes) AS mean_duration FROM d GROUP BY 1, 2),
cal AS (SELECT CAST(year(x) AS INTEGER) AS year, CAST(month(x) AS INTEGER) AS month
        FROM (SELECT unnest(generate_series(date_trunc('month', min(started_at)),
                                            date_trunc('month', max(started_at)), INTERVAL 1 MONTH)) AS x
              FROM d))
SELECT cal.year, cal.month, coalesce(m.trips, 0) AS trips, m.mean_duration,
       coalesce(m.trips, 0) - lag(coalesce(m.trips, 0)) OVER (ORDER BY cal.year, cal.month) AS trips_change
FROM cal LEFT JOIN m USING (year, month)
"""

# Trips per bike type and month, with the share of the month.
RIDEABLE_MIX_MONTHLY_SQL = f"""
SELECT year, month, rideable_type, trips, trips / sum(trips) OVER (PARTITION BY year, month) AS share
FROM (SELECT CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month,
             rideable_type, count(*) AS trips
      FROM ({DEDUPLICATE_TRIPS_SQL}) GROUP BY ALL)
"""
