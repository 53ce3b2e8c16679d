"""Reading and appending trip tables over JDBC.

Reads are split into ``num_partitions`` parallel range queries on a numeric
column (the warehouse's serial ``id``), so a large table is never pulled
through one connection; times are read as wall-clock values
(``preferTimestampNTZ``).  Appends batch rows per statement and declare
column types, because string columns default to types some databases cannot
filter on.  The caller supplies the driver jar and connection options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokestat.schemas import LENGTH_LIMITS

WAREHOUSE_COLUMN_TYPES = ", ".join(
    [f"{c} VARCHAR({n})" for c, n in LENGTH_LIMITS.items()] + ["day_of_week VARCHAR(20)"])


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = "id", num_partitions: int = 64) -> DataFrame:
    """Read ``table`` in parallel slices of ``partition_column`` (a numeric key)."""
    reader = spark.read.option("preferTimestampNTZ", True)
    if partition_column is None:
        return reader.jdbc(url, table, properties=properties)
    bounds = (reader.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                               f"FROM {table}) b", properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return reader.jdbc(url, table, properties=properties)
    return reader.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                       upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                       properties=properties)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                column_types: str = WAREHOUSE_COLUMN_TYPES, batch_size: int = 10_000,
                num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table``, creating it with ``column_types`` if absent.

    Each partition commits on its own connection; callers make the append
    replay-safe by anti-joining the keys already in the table first.
    """
    out = df if num_partitions is None else df.coalesce(num_partitions)
    types = ", ".join(t for t in column_types.split(", ") if t.split(" ")[0] in df.columns)
    (out.write.mode("append").option("batchsize", batch_size)
        .option("createTableColumnTypes", types).jdbc(url, table, properties=properties))


def new_rides_only(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ride_id is not yet in ``existing`` (replay-safe appends)."""
    return df.join(existing.select("ride_id").where(F.col("ride_id").isNotNull()), "ride_id", "left_anti")


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str], model_version: str):
    """A ``foreachBatch`` function appending stream predictions to a database table.

    A replayed batch appends only the rows that its first run did not get to:
    the table's rows of the same model version, writer and batch are subtracted,
    copy by copy, so rides that were sent twice keep both rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # creates a missing table, so that any error in reading it is a real one
        append_jdbc(rows.limit(0), url, table, properties)
        same_batch = (F.col("batch_id") == batch_id) & (F.col("model_version") == model_version)
        keys = [c for c in ("ride_id", "writer", "batch_id") if c in rows.columns]
        written = spark.read.jdbc(url, table, properties=properties).where(same_batch).groupBy(*keys).count()
        numbered = rows.withColumn("_copy", F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)))
        rows = (numbered.join(written, keys, "left").where(F.col("_copy") > F.coalesce("count", F.lit(0)))
                .select(*rows.columns))
        append_jdbc(rows, url, table, properties,
                    column_types="ride_id VARCHAR(255), start_station_id VARCHAR(100), "
                                 "end_station_id VARCHAR(100), model_version VARCHAR(50), writer VARCHAR(20)")
    return write
