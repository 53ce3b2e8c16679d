"""The warehouse trip table: creation, constraint checks and appends.

The table is stored as Parquet partitioned by year and month, so loads and
date-bounded reports prune whole partitions.  Parquet has no key
constraints, so the loader checks them before writing: a ride id must not
repeat within the load or already be in the table, and strings must fit the
column limits.  Appends carry new unique ids above the table's current
maximum, assigned without a shuffle.
"""

from __future__ import annotations

import logging
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.schemas import LENGTH_LIMITS, WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("year", "month")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _created_alone(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists, also when others try at the same moment."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(file.getParent())
    if fs.getUri().getScheme() == "file":  # Hadoop's local files check and create in two steps
        try:
            os.close(os.open(file.toUri().getPath(), os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        fs.create(file, False).close()
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in str(error.java_exception):
            raise
        return False
    return True


@contextmanager
def sole_writer(spark: SparkSession, table_path: str, wait_seconds: float = 3600) -> Iterator[None]:
    """Keep other loads from writing the table, after waiting for one that does.

    Loads compare their rides and ids with the table before they append, so only one may be
    between the two.  The file ``<table>_writer`` stands for it.  A load whose process is
    killed leaves the file behind; then the next ones stop with an error that names it.
    """
    path = f"{table_path.rstrip('/')}_writer"
    give_up = time.monotonic() + wait_seconds
    while not _created_alone(spark, path):
        if time.monotonic() > give_up:
            raise TimeoutError(f"another load is writing {table_path}; if it has died, remove {path}")
        time.sleep(0.5)
    try:
        yield
    finally:
        file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(file, False)


def create_trip_table(spark: SparkSession, path: str) -> None:
    """Create an empty warehouse table at ``path`` unless one exists there."""
    if not table_exists(spark, path):
        (spark.createDataFrame([], WAREHOUSE_SCHEMA).write
              .partitionBy(*PARTITION_COLUMNS).mode("ignore").parquet(path))


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WAREHOUSE_SCHEMA).parquet(path).select(*WAREHOUSE_COLUMNS)


def too_long_columns() -> Column:
    """Array of the names of columns whose value exceeds its length limit."""
    return F.filter(
        F.array(*[F.when(F.char_length(c) > F.lit(n), F.lit(c)) for c, n in LENGTH_LIMITS.items()]),
        lambda x: x.isNotNull())


def fits_limits() -> Column:
    cond = F.lit(True)
    for c, n in LENGTH_LIMITS.items():
        cond = cond & F.coalesce(F.char_length(c) <= F.lit(n), F.lit(True))
    return cond


def with_new_ids(rows: DataFrame, current_max_id: int | None) -> DataFrame:
    """Add ``id``: unique, increasing within each partition, above ``current_max_id``.

    ``monotonically_increasing_id`` is computed per task without a shuffle.
    """
    base = int(current_max_id or 0) + 1
    return rows.withColumn("id", F.monotonically_increasing_id() + F.lit(base))


@contextmanager
def staged_with_ids(rows: DataFrame, table_path: str, current_max_id: int | None) -> Iterator[DataFrame]:
    """``rows`` with ids that follow ``current_max_id`` without gaps, written once beside the table.

    Appends read the table they write, so they need rows that no longer depend on it.  Each
    row is stored with its task and its place there; only one count per task passes the
    driver.  The copy lies in a new folder of its own, which is removed afterwards.
    """
    spark = rows.sparkSession
    path = f"{table_path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    place = F.monotonically_increasing_id()
    rows.withColumns({"_task": F.shiftright(place, 33), "_place": place.bitwiseAND(F.lit((1 << 33) - 1))}).write.parquet(path)
    try:
        staged = spark.read.parquet(path)
        first, firsts = int(current_max_id or 0) + 1, []
        for task, count in staged.groupBy("_task").agg(F.max("_place") + 1).orderBy("_task").collect():
            firsts.append((task, first))
            first += count
        starts = spark.createDataFrame(firsts, "_task long, _first long")
        yield staged.join(starts, "_task").withColumn("id", F.col("_first") + F.col("_place")).drop("_task", "_place", "_first")
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stamp(rows: DataFrame, load_time) -> DataFrame:
    at = load_time if isinstance(load_time, Column) else (
        F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp"))
    return rows.withColumns({"created_at": at, "updated_at": at})


def max_id(table: DataFrame) -> int | None:
    return table.agg(F.max("id")).first()[0]


def append_trips(rows: DataFrame, path: str) -> int:
    """Append warehouse rows to the table at ``path``; return the row count.

    The count is taken with an observation during the write itself, so the
    data is scanned once.
    """
    from pyspark.sql import Observation

    obs = Observation("append_trips")
    (rows.select(*WAREHOUSE_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.partitionBy(*PARTITION_COLUMNS).mode("append").parquet(path))
    n = int(obs.get.get("rows", 0))
    log.info("appended %d rows to %s", n, path)
    return n
