"""Column-level functions: time parsing, missing values and trip features."""

from spokestat.functions.features import (
    absolute_error, duration_minutes_exact, duration_minutes_whole_seconds,
    planar_distance_km, weekday_name, weekday_number, within_tolerance,
)
from spokestat.functions.missing import null_if_missing, null_missing_tokens
from spokestat.functions.timestamps import (
    TIME_LAYOUTS, layout_number, parse_iso_time, parse_mixed_time,
)

__all__ = [
    "TIME_LAYOUTS", "absolute_error", "duration_minutes_exact",
    "duration_minutes_whole_seconds", "layout_number", "null_if_missing",
    "null_missing_tokens", "parse_iso_time", "parse_mixed_time",
    "planar_distance_km", "weekday_name", "weekday_number", "within_tolerance",
]
