"""Streaming ingest of live trips into the warehouse table.

Rule: live rows are cleaned like trip files (the file name standing for the
source file); of a ride's cleaned rows only the first to arrive is a
candidate (ties within a file broken as in deduplicate_trips).  The candidate
is appended unless the ride is already in the warehouse or a value breaks a
length limit.

The stream job processes each micro-batch with ``foreachBatch``: it picks the
first row per ride in the batch and drops rides already seen, appended or
rejected earlier.  Seen rides are kept outside the stream, in a ride-id index
partitioned by a hash bucket of the id (plus a table of rejected rides), so a
batch reads only the buckets of its own rides instead of the whole
warehouse, and no per-ride state grows inside the stream.  The index is
brought up to date from the warehouse by id before each batch, so a batch
replayed after a failure finds its rides already present and appends
nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.operators.cleaning import (
    REQUIRED_COLUMNS, add_trip_fields, dedup_order, parse_trip_times,
)
from spokestat.operators.ordering import pick_first
from spokestat.schemas import CLEAN_COLUMNS, WAREHOUSE_COLUMNS
from spokestat.sources.warehouse import (
    append_trips, create_trip_table, fits_limits, max_id, read_trip_table, sole_writer, staged_with_ids, stamp,
    table_exists, with_new_ids,
)

log = logging.getLogger(__name__)


def cleaned_live(live: DataFrame) -> DataFrame:
    """Live rows under the trip cleaner's rules, keeping their arrival time."""
    parsed = parse_trip_times(live).withColumn("source_file", F.col("file_name"))
    derived = add_trip_fields(parsed.dropna(subset=list(REQUIRED_COLUMNS)))
    return (derived.where(F.col("trip_duration_minutes") > 0)
                   .select(*CLEAN_COLUMNS, "arrived_at"))


def candidates(live: DataFrame) -> DataFrame:
    """One cleaned row per ride: the first to arrive."""
    order = [F.col("arrived_at"), F.col("source_file")] + dedup_order()
    return pick_first(cleaned_live(live), ["ride_id"], order, list(CLEAN_COLUMNS) + ["arrived_at"])


def ingest_rows(live: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Batch form: every ride the stream appends, over the whole recorded feed."""
    fresh = (candidates(live).join(warehouse.select("ride_id"), "ride_id", "left_anti")
                             .where(fits_limits()))
    return with_new_ids(stamp(fresh, F.col("arrived_at")), max_id(warehouse)).select(*WAREHOUSE_COLUMNS)


# Ride ids already loaded are kept in an index partitioned by a hash bucket of
# the id, so a micro-batch reads only the buckets its own rides fall in.
INDEX_BUCKETS = 1024


def ride_bucket(col: str = "ride_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(INDEX_BUCKETS)).cast("int")


INDEX_SCHEMA = "ride_id string, id bigint, bucket int"
REJECTED_SCHEMA = "ride_id string, bucket int"


def _read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else None


def catch_up_index(spark: SparkSession, warehouse_path: str, index_path: str) -> int:
    """Add warehouse rows newer than the index to it; return the warehouse's highest id.

    Ids only grow, so the rows above the index's highest id are exactly those
    appended since it was last brought up to date (even by a batch that
    failed before updating the index).  The id filter is pushed into the
    Parquet scan, where row-group statistics skip older files' data.
    """
    index = _read_if_present(spark, index_path, INDEX_SCHEMA)
    high = (index.agg(F.max("id")).first()[0] if index is not None else None)
    high = -1 if high is None else high
    newer = read_trip_table(spark, warehouse_path).where(F.col("id") > F.lit(high))
    fresh = newer.select("ride_id", "id", ride_bucket().alias("bucket"))
    top = fresh.agg(F.max("id")).first()[0]
    if top is not None:
        fresh.write.partitionBy("bucket").mode("append").parquet(index_path)
        high = top
    return high


def ingest_batch(spark: SparkSession, batch: DataFrame, warehouse_path: str, index_path: str,
                 rejected_path: str) -> int:
    """Append one micro-batch's new rides; return the count appended."""
    high = catch_up_index(spark, warehouse_path, index_path)
    first = candidates(batch).withColumn("bucket", ride_bucket()).persist()
    try:
        buckets = [r[0] for r in first.select("bucket").distinct().collect()]
        if not buckets:
            return 0
        seen = None
        for path, schema in ((index_path, INDEX_SCHEMA), (rejected_path, REJECTED_SCHEMA)):
            table = _read_if_present(spark, path, schema)
            if table is not None:
                ids = table.where(F.col("bucket").isin(buckets)).select("ride_id")
                seen = ids if seen is None else seen.unionByName(ids)
        fresh = first if seen is None else first.join(seen, "ride_id", "left_anti")
        (fresh.where(~fits_limits()).select("ride_id", "bucket")
              .write.partitionBy("bucket").mode("append").parquet(rejected_path))
        # The ids follow those of the table being appended to, so the batch is staged first.
        with staged_with_ids(stamp(fresh.where(fits_limits()), F.col("arrived_at")), warehouse_path, high) as rows:
            return append_trips(rows, warehouse_path)
    finally:
        first.unpersist()


def start_stream_ingest(spark: SparkSession, live_stream: DataFrame, warehouse_path: str,
                        checkpoint: str, trigger: dict | None = None):
    """Start the ingest query; returns the ``StreamingQuery``."""
    with sole_writer(spark, warehouse_path):
        create_trip_table(spark, warehouse_path)
    index_path = f"{warehouse_path.rstrip('/')}_ride_index"
    rejected_path = f"{warehouse_path.rstrip('/')}_rejected_rides"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        with sole_writer(spark, warehouse_path):
            n = ingest_batch(spark, batch, warehouse_path, index_path, rejected_path)
        log.info("stream ingest batch %d appended %d rides", batch_id, n)

    writer = (live_stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": "30 seconds"}))
    return writer.start()
