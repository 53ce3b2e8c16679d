"""Small tables replaced in one commit: the station catalog and the live station status.

Each replacement writes a complete new version folder, then publishes it by
renaming a one-line pointer file over ``CURRENT``: readers see the old
version or the new one, never a half-written mix.  Old versions are kept,
so a bad change can be rolled back by pointing at the previous folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

CATALOG_COLUMNS = ("station_id", "station_name", "latitude", "longitude", "capacity",
                   "created_at", "updated_at")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the published version, or None before the first one."""
    jvm, pointer, fs = _fs(spark, f"{root.rstrip('/')}/CURRENT")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def read_published(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return spark.read.parquet(version)


def publish(spark: SparkSession, rows: DataFrame, root: str) -> str:
    """Write ``rows`` as a new version of the table and publish it atomically; return its folder."""
    root = root.rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    version = f"{root}/v={stamp}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(version)
    jvm, pointer, fs = _fs(spark, f"{root}/CURRENT")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/.CURRENT-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    # One atomic step: readers see the old version or the new one.
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(tmp, pointer, options)
    return version


def withdraw(spark: SparkSession, version: str) -> None:
    """Remove the folder of a version that the caller published and has since replaced."""
    _, folder, fs = _fs(spark, version)
    fs.delete(folder, True)


def read_station_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root)


def replace_station_catalog(spark: SparkSession, rows: DataFrame, root: str) -> str:
    """Publish ``rows`` as the station catalog; return the folder of the new version."""
    return publish(spark, rows.select(*CATALOG_COLUMNS), root)
