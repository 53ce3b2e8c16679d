"""Trip features: durations, calendar fields, distance and error measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree in the planar distance the model was designed with.
KM_PER_DEGREE = 111.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes_exact(start: Column | str, end: Column | str) -> Column:
    """End minus start in minutes, keeping fractions of a second."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def duration_minutes_whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Difference of whole epoch seconds divided by 60 (each end cut to the second)."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(60.0)


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, e.g. 'Tuesday'."""
    return F.date_format(_col(ts), "EEEE")


def weekday_number(ts: Column | str) -> Column:
    """Weekday number, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(ts))


def planar_distance_km(start_lat, start_lng, end_lat, end_lng) -> Column:
    """111 × √(Δlat² + Δlng²) km; null when any coordinate is null.

    A flat-earth approximation kept for compatibility with the trained
    models, not a great-circle distance.
    """
    dlat = _col(end_lat) - _col(start_lat)
    dlng = _col(end_lng) - _col(start_lng)
    return F.sqrt(dlat * dlat + dlng * dlng) * F.lit(KM_PER_DEGREE)


def trip_distance_km() -> Column:
    """Planar distance between a trip's start and end coordinates."""
    return planar_distance_km("start_lat", "start_lng", "end_lat", "end_lng")


def absolute_error(predicted: Column | str, actual: Column | str) -> Column:
    """|predicted − actual|; null when either is null."""
    return F.abs(_col(predicted) - _col(actual))


def within_tolerance(error: Column | str, tolerance: float = 5.0) -> Column:
    """1 when the error is at most ``tolerance``, else 0 (a null error is 0)."""
    return F.when(_col(error) <= F.lit(tolerance), F.lit(1)).otherwise(F.lit(0))
