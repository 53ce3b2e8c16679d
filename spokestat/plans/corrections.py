"""Corrected re-deliveries of trips that are already in the warehouse.

A ride that comes again in a later file replaces what was loaded.  Only the partitions
that hold an updated trip, before or after the change, are rewritten.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokestat.operators.cleaning import clean_trips, dedup_order
from spokestat.schemas import CLEAN_COLUMNS, TRIP_COLUMNS, WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from spokestat.session import shared_dir
from spokestat.sources.warehouse import PARTITION_COLUMNS, fits_limits, read_trip_table, sole_writer, too_long_columns
from spokestat.tables import read_table

log = logging.getLogger(__name__)

MERGED_AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def latest_versions(raw: DataFrame) -> DataFrame:
    """Each ride's cleaned row from the file modified last, with ``file_modified_at``.

    Exact copies are removed before the ranking, so a row delivered very often does not
    reach one task as many rows.
    """
    newest = Window.partitionBy("ride_id").orderBy(F.desc("file_modified_at"), F.desc("source_file"), *dedup_order())
    return (clean_trips(raw, keep=("file_modified_at",)).dropDuplicates([*CLEAN_COLUMNS, "file_modified_at"])
            .withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank"))


def changed_trips(raw: DataFrame, warehouse: DataFrame, merged_at: dt.datetime) -> DataFrame:
    """Warehouse rows as they should be, for rides whose latest version is newer than the row and differs.

    Versions that break a length limit are among them.
    """
    fields = [c for c in TRIP_COLUMNS if c != "ride_id"]
    loaded = warehouse.select("id", "ride_id", "created_at", F.col("updated_at").alias("loaded_at"),
                              F.struct(*fields).alias("loaded"))
    differs = reduce(Column.__or__, [~F.col(c).eqNullSafe(F.col(f"loaded.{c}")) for c in fields])
    return (latest_versions(raw).join(loaded, "ride_id").where((F.col("file_modified_at") > F.col("loaded_at")) & differs)
            .withColumn("updated_at", F.lit(merged_at).cast("timestamp")))


def trip_corrections_merge(spark: SparkSession, sf_dir: str, merged_at: dt.datetime = MERGED_AT) -> DataFrame:
    """The warehouse trips that corrected deliveries update, with their new contents."""
    changed = changed_trips(read_table(spark, sf_dir, "rides_raw"), read_table(spark, sf_dir, "bike_trips"), merged_at)
    return changed.where(fits_limits()).select(*WAREHOUSE_COLUMNS)


def run_corrections_merge(spark: SparkSession, raw: DataFrame, warehouse_path: str, quarantine_path: str,
                          merged_at: dt.datetime) -> int:
    """Write corrected trips back to the warehouse table; return how many rows were updated.

    Latest versions that break a length limit are added to the quarantine with the limits
    they break, and their trips stay as they were.  Running the merge again updates nothing.
    The new contents of a partition are complete in the shared folder before it is replaced.
    """
    shared_dir(spark)
    with sole_writer(spark, warehouse_path):
        warehouse = read_trip_table(spark, warehouse_path)
        changed = changed_trips(raw, warehouse, merged_at).withColumn("old_month", F.struct(
            F.year("loaded.started_at").alias("year"), F.month("loaded.started_at").alias("month"))).checkpoint()
        (changed.where(~fits_limits()).select(*TRIP_COLUMNS, "source_file", "file_modified_at", too_long_columns().alias("broken_limits"),
                                              F.date_format("updated_at", "yyyyMMdd'T'HHmmss").alias("merge"))
         .write.option("partitionOverwriteMode", "dynamic").partitionBy("merge").mode("overwrite").parquet(quarantine_path))
        updates = changed.where(fits_limits())
        months = sorted({(m.year, m.month) for (m,) in updates.select(F.explode(F.array(
            "old_month", F.struct("year", "month")))).distinct().collect()})
        if not months:
            log.info("no trip was corrected")
            return 0
        in_months = reduce(Column.__or__, [(F.col("year") == y) & (F.col("month") == m) for y, m in months])
        merged = (warehouse.where(in_months).join(updates.select("id"), "id", "left_anti")
                  .unionByName(updates.select(*WAREHOUSE_COLUMNS)).select(*WAREHOUSE_COLUMNS).checkpoint())
        (merged.repartition(*PARTITION_COLUMNS, F.pmod("id", F.lit(8))).write.option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITION_COLUMNS).mode("overwrite").parquet(warehouse_path))
        # A month that lost its last trip gets no new files, so it is replaced by an empty one.
        left = {(row.year, row.month) for row in merged.select("year", "month").distinct().collect()}
        stored = [f for f in WAREHOUSE_SCHEMA if f.name not in PARTITION_COLUMNS]
        for year, month in set(months) - left:
            (spark.createDataFrame([], type(WAREHOUSE_SCHEMA)(stored)).write.mode("overwrite")
             .parquet(f"{warehouse_path.rstrip('/')}/year={year}/month={month}"))
        count = updates.count()
        log.info("%d trips corrected in %d months", count, len(months))
        return count
