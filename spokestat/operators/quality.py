"""Data-quality reports over raw trip deliveries.

The cleaner's rules are evaluated as flags instead of filters, so every rule
is counted in the same scan.  Repeats and versions are counted over digests of
the rows, first by identical copies, which keeps the tasks that read large
files small.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestat.functions.digests import row_digest
from spokestat.functions.features import duration_minutes_exact
from spokestat.functions.missing import null_if_missing
from spokestat.functions.once import with_columns_once
from spokestat.functions.timestamps import parse_mixed_time
from spokestat.schemas import COORDINATE_COLUMNS, LENGTH_LIMITS, TRIP_COLUMNS

log = logging.getLogger(__name__)

RAW_COLUMNS = TRIP_COLUMNS + ("source_file", "file_modified_at")


def with_rule_flags(raw: DataFrame) -> DataFrame:
    """Add the cleaner's per-row checks as columns, keeping every raw row."""
    start = parse_mixed_time(null_if_missing("started_at"))
    end = parse_mixed_time(null_if_missing("ended_at"))
    flagged = with_columns_once(raw, {"_start": start, "_end": end}).withColumns({
        "_ride_id": null_if_missing("ride_id"),
        "_start_station": null_if_missing("start_station_id"),
        "_end_station": null_if_missing("end_station_id"),
    })
    duration = duration_minutes_exact("_start", "_end")
    complete = (F.col("_ride_id").isNotNull() & F.col("_start").isNotNull() & F.col("_end").isNotNull()
                & F.col("_start_station").isNotNull() & F.col("_end_station").isNotNull())
    return flagged.withColumns({
        "_duration": duration,
        "_kept": complete & F.coalesce(duration > 0, F.lit(False)),
    })


def _too_long() -> Column:
    checks = [F.coalesce(F.char_length(c) > F.lit(n), F.lit(False)) for c, n in LENGTH_LIMITS.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def _repeat_counts(raw: DataFrame) -> DataFrame:
    """One row: all rows, and how many repeat a ride_id or a whole row."""
    copies = (raw.select(null_if_missing("ride_id").alias("_ride_id"), row_digest(raw, RAW_COLUMNS).alias("_row"))
                 .groupBy("_ride_id", "_row").agg(F.count(F.lit(1)).alias("_copies")))
    total = F.coalesce(F.sum("_copies"), F.lit(0))
    with_id = F.coalesce(F.sum(F.when(F.col("_ride_id").isNotNull(), F.col("_copies"))), F.lit(0))
    return copies.agg(
        total.alias("total"),
        (with_id - F.count_distinct("_ride_id")).alias("repeated_ride_id"),
        (total - F.count(F.lit(1))).alias("exact_repeat"),
    )


def _rule_rows(counts: DataFrame) -> DataFrame:
    """One row per rule from the one row of counts."""
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("failed_rows"))
                     for r in counts.columns if r != "total"])
    return counts.select(F.inline(rows), F.col("total").alias("total_rows"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Rows failing each data-quality rule, with the share of all rows."""
    f = with_rule_flags(raw)
    null_coords = F.lit(False)
    for c in COORDINATE_COLUMNS:
        null_coords = null_coords | F.col(c).isNull()
    counts = f.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_ride_id").isNull()).alias("missing_ride_id"),
        F.count_if(F.col("_start").isNull()).alias("bad_started_at"),
        F.count_if(F.col("_end").isNull()).alias("bad_ended_at"),
        F.count_if(F.col("_start_station").isNull()).alias("missing_start_station"),
        F.count_if(F.col("_end_station").isNull()).alias("missing_end_station"),
        F.count_if(F.col("_duration") <= 0).alias("non_positive_duration"),
        F.count_if(null_coords).alias("null_coordinates"),
        F.count_if(~F.coalesce(F.col("member_casual").isin("member", "casual"), F.lit(False)))
         .alias("unknown_rider_type"),
        F.count_if(_too_long()).alias("too_long"),
        F.count_if(~F.col("_kept")).alias("dropped_by_cleaning"),
    )
    return (_rule_rows(counts).unionByName(_rule_rows(_repeat_counts(raw)))
            .withColumn("failed_share",
                        F.when(F.col("total_rows") > 0,
                               F.col("failed_rows") / F.col("total_rows"))))


def check_quality(report: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Raise when a rule's failed share exceeds its threshold; else return the report.

    The report has one row per rule, so collecting it is bounded.
    """
    if thresholds:
        failures = []
        for row in report.select("rule", "failed_share").collect():
            limit = thresholds.get(row["rule"])
            if limit is not None and row["failed_share"] is not None and row["failed_share"] > limit:
                failures.append(f"{row['rule']}: {row['failed_share']:.4f} > {limit}")
        if failures:
            raise ValueError("data quality thresholds exceeded: " + "; ".join(failures))
    return report


def file_quality_report(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows kept by the cleaner and the span of starts."""
    f = with_rule_flags(raw)
    kept_start = F.when(F.col("_kept"), F.col("_start"))
    return (f.groupBy("source_file").agg(
                F.max("file_modified_at").alias("file_modified_at"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_kept")).alias("kept_rows"),
                F.count_distinct("_ride_id").alias("distinct_ride_ids"),
                F.min(kept_start).alias("min_started_at"),
                F.max(kept_start).alias("max_started_at"))
             .select("source_file", "file_modified_at", "rows", "kept_rows",
                     (F.col("rows") - F.col("kept_rows")).alias("dropped_rows"),
                     "distinct_ride_ids", "min_started_at", "max_started_at"))


def conflicting_ride_versions(raw: DataFrame) -> DataFrame:
    """Rides delivered with at least two different contents."""
    copies = (raw.where(F.col("ride_id").isNotNull())
                 .select("ride_id", row_digest(raw, TRIP_COLUMNS).alias("_version"), "source_file", "file_modified_at")
                 .groupBy("ride_id", "_version", "source_file", "file_modified_at")
                 .agg(F.count(F.lit(1)).alias("_copies")))
    # A ride needs two different deliveries to have two versions; most have one and are done here.
    several = copies.groupBy("ride_id").count().where(F.col("count") > 1)
    file_at = F.struct("file_modified_at", "source_file")
    return (copies.join(several, "ride_id", "left_semi").groupBy("ride_id").agg(
                F.count_distinct("_version").alias("versions"),
                F.sum("_copies").alias("rows"),
                F.count_distinct("source_file").alias("files"),
                F.min(file_at)["source_file"].alias("first_file"),
                F.max(file_at)["source_file"].alias("last_file"))
            .where(F.col("versions") >= 2))


def latest_file_scan(raw: DataFrame) -> DataFrame:
    """Rows of the most recently modified file (ties: greatest name).

    A one-row aggregate finds the file; the rows are then selected with a
    literal filter, which Spark pushes down into the Parquet scan.
    """
    newest = raw.agg(F.max(F.struct("file_modified_at", "source_file")).alias("m")).first()["m"]
    if newest is None:
        log.warning("latest_file_scan: no input files, nothing to load")
        return raw.where(F.lit(False)).select(*RAW_COLUMNS)
    return raw.where(F.col("source_file") == F.lit(newest["source_file"])).select(*RAW_COLUMNS)
