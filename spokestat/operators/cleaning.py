"""Batch trip cleaning, deduplication and the time-layout report.

``clean_trips`` is a narrow transformation (no shuffle): it parses the two
time columns, drops incomplete or non-positive trips and derives the duration
and calendar fields.  It works on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokestat.functions.features import duration_minutes_exact, weekday_name
from spokestat.functions.missing import null_missing_tokens
from spokestat.functions.once import with_columns_once
from spokestat.functions.timestamps import layout_number, parse_mixed_time
from spokestat.operators.ordering import nulls_last
from spokestat.schemas import CLEAN_COLUMNS, TRIP_COLUMNS, TRIP_STRING_COLUMNS

REQUIRED_COLUMNS = ("ride_id", "started_at", "ended_at", "start_station_id", "end_station_id")


def parse_trip_times(df: DataFrame) -> DataFrame:
    """Null out missing-value tokens and read both time columns (each parsed once)."""
    tokens_cleared = null_missing_tokens(df, [c for c in TRIP_STRING_COLUMNS if c in df.columns])
    return with_columns_once(tokens_cleared, {
        "started_at": parse_mixed_time("started_at"),
        "ended_at": parse_mixed_time("ended_at"),
    })


def add_trip_fields(df: DataFrame) -> DataFrame:
    """Derive duration (exact minutes) and calendar fields from the start."""
    return df.withColumns({
        "trip_duration_minutes": duration_minutes_exact("started_at", "ended_at"),
        "hour": F.hour("started_at"),
        "day_of_week": weekday_name("started_at"),
        "month": F.month("started_at"),
        "year": F.year("started_at"),
    })


def clean_trips(raw: DataFrame, source_column: str = "source_file", keep: tuple[str, ...] = ()) -> DataFrame:
    """The batch cleaner: one row per surviving raw row, repeats kept.

    Drops rows missing ride_id, either time or either station id, and rows
    whose duration is not strictly positive.  ``source_column`` names the
    column that identifies the delivering file; it is output as source_file.
    The columns ``keep`` are passed through.
    """
    parsed = parse_trip_times(raw)
    if source_column != "source_file":
        parsed = parsed.withColumn("source_file", F.col(source_column))
    complete = parsed.dropna(subset=list(REQUIRED_COLUMNS))
    derived = add_trip_fields(complete)
    return (derived.where(F.col("trip_duration_minutes") > 0)
                   .select(*CLEAN_COLUMNS, *keep))


def dedup_order(columns=CLEAN_COLUMNS):
    """Tie order of deduplicate_trips: start, end, file, then the rest, nulls last."""
    first = ("started_at", "ended_at", "source_file")
    order = [F.col(c) for c in first]
    for c in columns:
        if c not in first and c != "ride_id":
            order.extend(nulls_last(c))
    return order


def deduplicate_trips(cleaned: DataFrame) -> DataFrame:
    """One cleaned row per ride_id: the earliest start, ties broken deterministically.

    Exact copies are removed first by a hash aggregate over all columns,
    which Spark combines map-side, so a row delivered many times never
    reaches one task as many rows.  The few distinct versions of each ride
    are then ranked in a window partitioned by ride_id.
    """
    by_ride = Window.partitionBy("ride_id").orderBy(*dedup_order())
    return (cleaned.select(*CLEAN_COLUMNS).dropDuplicates()
                   .withColumn("_rank", F.row_number().over(by_ride))
                   .where(F.col("_rank") == 1)
                   .drop("_rank"))


def timestamp_layouts(raw: DataFrame) -> DataFrame:
    """Each distinct raw time text with the value and layout the cleaner reads.

    Distinct values are taken first (a partial aggregate), so each text is
    parsed once however often it occurs.
    """
    values = (raw.select(F.explode(F.array("started_at", "ended_at")).alias("value"))
                 .where(F.col("value").isNotNull())
                 .distinct())
    token_free = null_missing_tokens(values.withColumn("_v", F.col("value")), ["_v"])
    return token_free.select(
        "value",
        parse_mixed_time("_v").alias("parsed"),
        layout_number("_v").alias("layout"),
    )


def trip_columns_only(df: DataFrame) -> DataFrame:
    return df.select(*TRIP_COLUMNS)
