"""The live status of every station, kept in a small durable table.

Each micro-batch is reduced to the latest reading per station and merged with the table,
which is then replaced in one commit.  Taking the latest is the same in any order and any
number of times, so late rows, replayed batches and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokestat.operators.stock import HISTORY_COLUMNS, latest_stock, station_status
from spokestat.sources.catalog import current_version, publish, read_published, withdraw


def merge_status(spark: SparkSession, readings: DataFrame, catalog: DataFrame, root: str) -> str:
    """Bring the status table under ``root`` up to date with ``readings``; return its new folder."""
    known = readings.select(*HISTORY_COLUMNS)
    if current_version(spark, root) is not None:
        known = latest_stock(known).unionByName(read_published(spark, root).select(*HISTORY_COLUMNS))
    return publish(spark, station_status(latest_stock(known), catalog).coalesce(1), root)


def start_station_status(spark: SparkSession, readings: DataFrame, catalog: DataFrame, root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the status table under ``root`` up to date from a stream of stock readings.

    Read it with ``sources.catalog.read_published``.  Of the versions that this run writes,
    the last two stay, so that a reader can finish with the one before.
    """
    written: list[str] = []

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        written.append(merge_status(spark, batch, catalog, root))
        if len(written) > 2:
            withdraw(spark, written.pop(0))

    return (readings.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
