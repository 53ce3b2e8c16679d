"""Reading trip times written in mixed layouts.

Trip files carry times in several layouts.  The cleaner tries a fixed list of
Spark datetime patterns in order and keeps the first that reads the whole
text; impossible dates (30 February) match nothing.  An ambiguous date such as
03/05/2025 therefore reads month first, and day first only when month first
fails.  All parsing is done by built-in expressions, so it runs inside
whole-stage code generation; ``coalesce`` stops at the first layout that
matches, so the common layout costs one shape test and one cast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the batch cleaner, in priority order (Spark datetime patterns):
# 1 date and time, 2 with a fraction of 1 to 9 digits (kept to microseconds),
# 3 without seconds, 4 date only, 5-6 month first, 7-8 day first,
# 9 ISO with 'T' and an optional fraction.
TIME_LAYOUTS: tuple[str, ...] = (
    "yyyy-M-d H:m:s",
    "yyyy-M-d H:m:s.SSSSSSSSS",
    "yyyy-M-d H:m",
    "yyyy-M-d",
    "M/d/yyyy H:m:s",
    "M/d/yyyy H:m",
    "d/M/yyyy H:m:s",
    "d/M/yyyy H:m",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]",
)

# Shape of text each layout can possibly read (digits of any width, the
# layout's separators).  A layout's parser is only tried on text of its
# shape: a failed parse raises and catches an exception inside Spark, which
# costs far more than a regular-expression test.  Each shape accepts a
# superset of what its pattern reads, so results are unchanged.
LAYOUT_SHAPES: tuple[str, ...] = (
    r"^\d+-\d+-\d+ \d+:\d+:\d+\z",
    r"^\d+-\d+-\d+ \d+:\d+:\d+\.\d+\z",
    r"^\d+-\d+-\d+ \d+:\d+\z",
    r"^\d+-\d+-\d+\z",
    r"^\d+/\d+/\d+ \d+:\d+:\d+\z",
    r"^\d+/\d+/\d+ \d+:\d+\z",
    r"^\d+/\d+/\d+ \d+:\d+:\d+\z",
    r"^\d+/\d+/\d+ \d+:\d+\z",
    r"^\d+-\d+-\d+[Tt]\d+:\d+:\d+(\.\d+)?\z",
)

# Text on which a plain cast to timestamp_ntz reads exactly what the layout's
# pattern reads (4-digit year, 1-2 digit fields, a fraction cut to
# microseconds); the cast is about ten times cheaper than pattern parsing.
# Other text of the layout's shape still goes through the pattern.  None:
# no cast equivalent (the slash layouts).
CAST_SHAPES: tuple[str | None, ...] = (
    r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\z",
    r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,9}\z",
    r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}\z",
    r"^\d{4}-\d{1,2}-\d{1,2}\z",
    None,
    None,
    None,
    None,
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z",
)

# The stream scorer's stricter reading: zero-padded date, optional
# space- or 'T'-separated HH:mm, optional :ss and a fraction of up to 6 digits.
ISO_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _try_parse(c: Column, pattern: str) -> Column:
    # try_to_timestamp yields null instead of raising under ANSI mode; the
    # session runs in UTC, so the cast to timestamp_ntz keeps the wall clock.
    return F.try_to_timestamp(c, F.lit(pattern)).cast("timestamp_ntz")


def _attempt(c: Column, pattern: str, shape: str | None, cast_shape: str | None) -> Column:
    parsed = _try_parse(c, pattern)
    if shape is None:
        return parsed
    if cast_shape is None:
        return F.when(c.rlike(shape), parsed)
    return (F.when(c.rlike(cast_shape), c.try_cast("timestamp_ntz"))
             .when(c.rlike(shape), parsed))


def _attempts(c: Column, layouts: Sequence[str], shapes: Sequence[str] | None) -> list[Column]:
    standard = tuple(layouts) == TIME_LAYOUTS
    if shapes is None:
        shapes = LAYOUT_SHAPES if standard else (None,) * len(layouts)
    casts = CAST_SHAPES if standard else (None,) * len(layouts)
    return [_attempt(c, p, shape, cast) for p, shape, cast in zip(layouts, shapes, casts)]


def parse_mixed_time(col: Column | str, layouts: Sequence[str] = TIME_LAYOUTS,
                     shapes: Sequence[str] | None = None) -> Column:
    """Wall-clock time of the first layout that reads ``col``, else null.

    ``shapes`` are optional regular expressions, one per layout, that any
    text the layout reads must match; they default to ``LAYOUT_SHAPES`` for
    the standard layouts.
    """
    return F.coalesce(*_attempts(_col(col), layouts, shapes))


def layout_number(col: Column | str, layouts: Sequence[str] = TIME_LAYOUTS,
                  shapes: Sequence[str] | None = None) -> Column:
    """1-based index of the first layout that reads ``col``, else null."""
    attempts = _attempts(_col(col), layouts, shapes)
    expr = F.lit(None).cast("int")
    for i in range(len(attempts), 0, -1):
        expr = F.when(attempts[i - 1].isNotNull(), F.lit(i)).otherwise(expr)
    return expr


def parse_iso_time(col: Column | str) -> Column:
    """The stream scorer's reading of a time text, as a UTC timestamp.

    Only zero-padded ``yyyy-MM-dd[( |T)HH:mm[:ss[.ffffff]]]`` is read; any
    other text gives null, never an error.  On text of that shape Spark's
    cast reads exactly this, in the session time zone (UTC).
    """
    c = _col(col)
    return F.when(c.rlike(ISO_TIME_REGEX), c.try_cast("timestamp"))
