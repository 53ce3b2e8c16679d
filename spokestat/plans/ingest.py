"""Daily ingest and loading of cleaned trips into the warehouse table.

``daily_ingest_rows`` and ``constrained_load_violations`` are pure plans
(DataFrame in, DataFrame out).  ``run_daily_ingest`` and
``run_constrained_load`` perform the writes: a cleaned copy per source file,
the warehouse table (created if absent, partitioned by year and month), a
quarantine of rows breaking a length limit, and the append.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.operators.cleaning import clean_trips, deduplicate_trips
from spokestat.operators.quality import latest_file_scan
from spokestat.schemas import CLEAN_COLUMNS, WAREHOUSE_COLUMNS
from spokestat.sources.per_file import replace_per_file
from spokestat.sources.warehouse import (
    append_trips, create_trip_table, fits_limits, max_id, read_trip_table, sole_writer, stamp, staged_with_ids,
    too_long_columns, with_new_ids,
)

log = logging.getLogger(__name__)


def daily_ingest_rows(raw: DataFrame, warehouse: DataFrame, load_time=None) -> DataFrame:
    """Warehouse rows to append: new rides of the deduplicated clean trips that fit the limits."""
    fresh = (deduplicate_trips(clean_trips(raw))
             .join(warehouse.select("ride_id"), "ride_id", "left_anti")
             .where(fits_limits()))
    return with_new_ids(stamp(fresh, load_time), max_id(warehouse)).select(*WAREHOUSE_COLUMNS)


def length_quarantine(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows breaking a length limit, with the names of the broken limits."""
    return (cleaned.withColumn("broken_limits", too_long_columns())
                   .where(F.size("broken_limits") > 0))


def load_validation(warehouse: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Row count, distinct stations and mean duration of one day's load (UTC).

    The day is a half-open range on created_at, which Spark pushes into the
    scan as two comparisons.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    start = dt.datetime.combine(as_of, dt.time(0), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    day = warehouse.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))
    return day.agg(F.count(F.lit(1)).alias("total_trips"),
                   F.count_distinct("start_station_id").alias("unique_start_stations"),
                   F.count_distinct("end_station_id").alias("unique_end_stations"),
                   F.avg("trip_duration_minutes").alias("avg_duration"))


def load_reconciliation(raw: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per file: deduplicated rides that are new, already loaded unchanged, or changed."""
    compared = ("rideable_type", "started_at", "ended_at", "start_station_id", "end_station_id",
                "member_casual")
    loaded = warehouse.select("ride_id", *[F.col(c).alias(f"w_{c}") for c in compared],
                              F.lit(True).alias("_loaded"))
    rides = deduplicate_trips(clean_trips(raw)).join(loaded, "ride_id", "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"w_{c}"))
    is_loaded = F.col("_loaded").isNotNull()
    return rides.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(~is_loaded).alias("new_rides"),
        F.count_if(is_loaded & same).alias("same_rides"),
        F.count_if(is_loaded & ~same).alias("changed_rides"))


def constrained_load_violations(latest_cleaned: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Constraint violations of one cleaned file against the warehouse; empty means accept."""
    repeated = (latest_cleaned.groupBy("ride_id").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(F.lit("repeated_key").alias("rule"), "ride_id", "rows"))
    loaded = (latest_cleaned.join(warehouse.select("ride_id").distinct(), "ride_id", "left_semi")
              .groupBy("ride_id").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("already_loaded").alias("rule"), "ride_id", "rows"))
    too_long = (latest_cleaned.select("ride_id", F.explode(too_long_columns()).alias("col"))
                .groupBy(F.concat(F.lit("too_long_"), F.col("col")).alias("rule"), "ride_id")
                .agg(F.count(F.lit(1)).alias("rows")))
    return repeated.unionByName(loaded).unionByName(too_long)


def write_cleaned_copies(cleaned: DataFrame, raw: DataFrame, out_dir: str) -> None:
    """One cleaned CSV copy per source file of ``raw``, with header, replacing an earlier copy.

    The copies of other files stay.  A file that no longer has clean rows gets an empty copy.
    """
    replace_per_file(cleaned.select(*CLEAN_COLUMNS), raw, out_dir, "source_file", "csv", header=True)


def run_daily_ingest(spark: SparkSession, raw: DataFrame, warehouse_path: str, cleaned_dir: str,
                     quarantine_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Clean every file, keep one row per ride and append new rides to the warehouse.

    Returns the load_validation row of the load day.  Running it twice on the
    same input appends nothing the second time.
    """
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    cleaned = clean_trips(raw).persist()
    try:
        write_cleaned_copies(cleaned, raw, cleaned_dir)
        # Keyed by load and replaced as a unit: a retried load does not double it, and
        # another load of the same day keeps its own rows.
        (length_quarantine(cleaned).withColumns({
            "load_date": F.to_date(F.lit(load_time)), "load": F.lit(f"{load_time:%H%M%S%f}")})
            .write.option("partitionOverwriteMode", "dynamic").partitionBy("load_date", "load")
            .mode("overwrite").parquet(quarantine_dir))
        with sole_writer(spark, warehouse_path):
            create_trip_table(spark, warehouse_path)
            warehouse = read_trip_table(spark, warehouse_path)
            fresh = (deduplicate_trips(cleaned)
                     .join(warehouse.select("ride_id"), "ride_id", "left_anti")
                     .where(fits_limits()))
            with staged_with_ids(stamp(fresh, load_time), warehouse_path, max_id(warehouse)) as rows:
                n = append_trips(rows, warehouse_path)
        log.info("daily ingest appended %d rides", n)
    finally:
        cleaned.unpersist()
    as_of = load_time.astimezone(dt.timezone.utc).date() if load_time.tzinfo else load_time.date()
    return load_validation(read_trip_table(spark, warehouse_path), as_of)


class LoadRejected(Exception):
    """A load broke a warehouse constraint; the table was left unchanged."""


def run_constrained_load(spark: SparkSession, raw: DataFrame, warehouse_path: str,
                         load_time: dt.datetime | None = None) -> int:
    """Load the newest raw file after cleaning, only if it breaks no constraint.

    Returns the number of rows inserted; raises ``LoadRejected`` (leaving the
    table unchanged) when any violation is found.
    """
    with sole_writer(spark, warehouse_path):
        create_trip_table(spark, warehouse_path)
        warehouse = read_trip_table(spark, warehouse_path)
        latest = clean_trips(latest_file_scan(raw))
        violations = constrained_load_violations(latest, warehouse)
        if not violations.isEmpty():
            report = f"{warehouse_path.rstrip('/')}_rejected/{uuid.uuid4().hex}"
            violations.write.parquet(report)
            counts = spark.read.parquet(report).groupBy("rule").count().orderBy("rule").collect()
            raise LoadRejected(f"load rejected: {', '.join(f'{r[0]}: {r[1]}' for r in counts)}; all violations are in {report}")
        with staged_with_ids(stamp(latest, load_time), warehouse_path, max_id(warehouse)) as rows:
            return append_trips(rows, warehouse_path)
