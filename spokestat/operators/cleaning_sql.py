"""DuckDB SQL stating what the cleaning operators return.

Each constant reads the tables as views named after them and is used by the
test suite to check the Spark operators against an independent engine.  The
layout rules are written with regular expressions and a validating cast, so
impossible dates read as null exactly as in Spark.
"""

from __future__ import annotations

_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')"

_D = r"(\d{1,2})"
# (regex, group numbers for year, month, day, hour, minute, second, fraction)
# in the cleaner's layout order; 0 means "absent".
_LAYOUTS = (
    (rf"^(\d{{4}})-{_D}-{_D} {_D}:{_D}:{_D}$", (1, 2, 3, 4, 5, 6, 0)),
    (rf"^(\d{{4}})-{_D}-{_D} {_D}:{_D}:{_D}\.(\d{{1,9}})$", (1, 2, 3, 4, 5, 6, 7)),
    (rf"^(\d{{4}})-{_D}-{_D} {_D}:{_D}$", (1, 2, 3, 4, 5, 0, 0)),
    (rf"^(\d{{4}})-{_D}-{_D}$", (1, 2, 3, 0, 0, 0, 0)),
    (rf"^{_D}/{_D}/(\d{{4}}) {_D}:{_D}:{_D}$", (3, 1, 2, 4, 5, 6, 0)),
    (rf"^{_D}/{_D}/(\d{{4}}) {_D}:{_D}$", (3, 1, 2, 4, 5, 0, 0)),
    (rf"^{_D}/{_D}/(\d{{4}}) {_D}:{_D}:{_D}$", (3, 2, 1, 4, 5, 6, 0)),
    (rf"^{_D}/{_D}/(\d{{4}}) {_D}:{_D}$", (3, 2, 1, 4, 5, 0, 0)),
    (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?$", (1, 2, 3, 4, 5, 6, 7)),
)


def _layout_sql(v: str, regex: str, groups: tuple[int, ...]) -> str:
    def g(i: int, width: int = 2) -> str:
        if i == 0:
            return "'00'"
        return f"lpad(regexp_extract({v}, '{regex}', {i}), {width}, '0')"
    y, mo, d, h, mi, s, f = groups
    frac = (f"CASE WHEN regexp_extract({v}, '{regex}', {f}) <> '' THEN "
            f"'.' || left(regexp_extract({v}, '{regex}', {f}), 6) ELSE '' END") if f else "''"
    text = (f"{g(y, 4)} || '-' || {g(mo)} || '-' || {g(d)} || ' ' || {g(h)} || ':' || "
            f"{g(mi)} || ':' || {g(s)} || {frac}")
    return f"CASE WHEN regexp_full_match({v}, '{regex}') THEN try_cast({text} AS TIMESTAMP) END"


def parse_time_sql(v: str) -> str:
    """SQL reading text ``v`` under the cleaner's layout order."""
    return "coalesce(" + ", ".join(_layout_sql(v, r, g) for r, g in _LAYOUTS) + ")"


def layout_number_sql(v: str) -> str:
    """SQL giving the 1-based number of the first layout reading ``v``."""
    whens = " ".join(f"WHEN ({_layout_sql(v, r, g)}) IS NOT NULL THEN {i}"
                     for i, (r, g) in enumerate(_LAYOUTS, start=1))
    return f"CASE {whens} END"


def token_null_sql(c: str) -> str:
    """SQL giving ``c``, or null when it is a missing-value token."""
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


_tok = token_null_sql


_STRING_TRIP_COLUMNS = ("ride_id", "rideable_type", "start_station_name", "start_station_id",
                        "end_station_name", "end_station_id", "member_casual")

# The cleaned rows of rides_raw (see operators.cleaning.clean_trips).
CLEAN_TRIPS_SQL = f"""
WITH t AS (
  SELECT {", ".join(f"{_tok(c)} AS {c}" for c in _STRING_TRIP_COLUMNS)},
         {parse_time_sql(_tok("started_at"))} AS started_at,
         {parse_time_sql(_tok("ended_at"))} AS ended_at,
         start_lat, start_lng, end_lat, end_lng, source_file
  FROM rides_raw
), d AS (
  SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS trip_duration_minutes
  FROM t
  WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
    AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
)
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       source_file, trip_duration_minutes,
       CAST(hour(started_at) AS INTEGER) AS hour, dayname(started_at) AS day_of_week,
       CAST(month(started_at) AS INTEGER) AS month, CAST(year(started_at) AS INTEGER) AS year
FROM d WHERE trip_duration_minutes > 0
"""

# One row per ride: earliest start, then end, file, then the other columns nulls last.
DEDUPLICATE_TRIPS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY started_at, ended_at, source_file,
      rideable_type NULLS LAST, start_station_name NULLS LAST, start_station_id NULLS LAST,
      end_station_name NULLS LAST, end_station_id NULLS LAST, start_lat NULLS LAST,
      start_lng NULLS LAST, end_lat NULLS LAST, end_lng NULLS LAST, member_casual NULLS LAST) AS rn
  FROM c) WHERE rn = 1
"""

# Each distinct time text with the value and layout the cleaner reads.
TIMESTAMP_LAYOUTS_SQL = f"""
WITH v AS (
  SELECT DISTINCT value FROM (
    SELECT started_at AS value FROM rides_raw UNION ALL SELECT ended_at FROM rides_raw)
  WHERE value IS NOT NULL
)
SELECT value, {parse_time_sql(_tok("value"))} AS parsed,
       CAST({layout_number_sql(_tok("value"))} AS INTEGER) AS layout
FROM v
"""
