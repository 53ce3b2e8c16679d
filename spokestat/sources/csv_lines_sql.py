"""DuckDB SQL stating what the CSV line parser returns (used by the tests)."""

from __future__ import annotations

_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')"
_COLS = ("ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
         "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng",
         "member_casual")
_COORDS = ("start_lat", "start_lng", "end_lat", "end_lng")
_FIELD = r',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)'
_QUOTED = r'^"((?:[^"]|"")*)"?(.*)$'

_SPLIT = (f"list_transform(regexp_extract_all(',' || text, '{_FIELD}', 1), "
          f"lambda x: CASE WHEN starts_with(x, '\"') THEN replace(regexp_extract(x, '{_QUOTED}', 1), "
          f"'\"\"', '\"') || regexp_extract(x, '{_QUOTED}', 2) ELSE x END)")

_PARSED = f"""
WITH t0 AS (
  SELECT file_name, line_number,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM trip_csv_lines
), t AS (
  SELECT file_name, line_number,
         CASE WHEN line_number = 1 AND starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS text
  FROM t0
), h AS (
  SELECT file_name, {_SPLIT} AS header FROM t WHERE line_number = 1
), hp AS (
  SELECT file_name, len(header) AS header_fields,
         {", ".join(f"coalesce(list_position(header, '{c}'), 0) AS p_{c}" for c in _COLS)}
  FROM h
), p AS (
  SELECT t.file_name, t.line_number, t.text, {_SPLIT} AS fields, hp.*
  FROM t JOIN hp USING (file_name)
  WHERE t.line_number > 1 AND t.text <> ''
)
"""

_COMPLETE = " AND ".join(f"p_{c} > 0" for c in _COLS)


def _value(c: str) -> str:
    v = f"CASE WHEN fields[p_{c}] IN {_TOKENS} THEN NULL ELSE fields[p_{c}] END"
    return f"TRY_CAST({v} AS DOUBLE)" if c in _COORDS else v


# Trip rows of every accepted data line, mapped by header name.
CSV_SCAN_SQL = _PARSED + f"""
SELECT file_name, line_number, {", ".join(f"{_value(c)} AS {c}" for c in _COLS)}
FROM p WHERE {_COMPLETE} AND len(fields) = header_fields
"""

# Non-blank data lines the parser cannot read, with the reason.
CSV_LINE_REJECTS_SQL = _PARSED + f"""
SELECT file_name, line_number,
       CASE WHEN NOT ({_COMPLETE}) THEN 'header' ELSE 'field_count' END AS reason,
       CAST(len(fields) AS INTEGER) AS fields, text AS line
FROM p WHERE NOT ({_COMPLETE}) OR len(fields) <> header_fields
"""
