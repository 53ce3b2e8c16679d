"""Trip CSV files on a file system: single files, directories, the newest file.

Files are read with the fixed trip schema (times stay text for the cleaner)
and a header that must match it: ``enforceSchema=false`` makes a file whose
header reorders the columns fail instead of loading mislabelled values.
Missing-value tokens become null after the scan.  The file each row came
from and that file's modification time come from Spark's hidden
``_metadata`` column, so one scan covers a whole directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.functions.missing import null_missing_tokens
from spokestat.schemas import RAW_TRIP_SCHEMA, TRIP_COLUMNS, TRIP_STRING_COLUMNS

log = logging.getLogger(__name__)


def read_trip_csv(spark: SparkSession, path: str | list[str], infer: bool = False) -> DataFrame:
    """Trip rows of the CSV file(s) at ``path`` with their source file and its time.

    ``infer=True`` lets Spark infer column types instead of using the trip
    schema (values then depend on the data, as with a generic CSV reader).
    """
    reader = spark.read.option("header", True).option("pathGlobFilter", "*.csv")
    reader = (reader.option("inferSchema", True) if infer
              else reader.schema(RAW_TRIP_SCHEMA).option("enforceSchema", False))
    df = reader.csv(path)
    df = df.select(*df.columns,
                   F.col("_metadata.file_name").alias("source_file"),
                   F.col("_metadata.file_modification_time").alias("file_modified_at"))
    strings = [c for c in TRIP_STRING_COLUMNS if c in df.columns and dict(df.dtypes)[c] == "string"]
    return null_missing_tokens(df, strings)


def read_trip_directory(spark: SparkSession, directory: str) -> DataFrame:
    """Every ``*.csv`` directly in ``directory`` (not in sub-folders), as one frame."""
    return read_trip_csv(spark, directory).select(*TRIP_COLUMNS, "source_file", "file_modified_at")


def newest_csv_file(spark: SparkSession, directory: str) -> str | None:
    """Path of the most recently modified ``*.csv`` in ``directory`` (ties: greatest path).

    Lists the files with the binary-file source without reading their
    content; only the chosen path comes back to the driver.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
               .load(directory).select("path", "modificationTime"))
    newest = listing.agg(F.max(F.struct("modificationTime", "path")).alias("m")).first()["m"]
    return None if newest is None else newest["path"]


def read_newest_trip_file(spark: SparkSession, directory: str) -> DataFrame | None:
    """Rows of the newest trip file in ``directory``; ``None`` with a warning when there is none."""
    try:
        path = newest_csv_file(spark, directory)
    except Exception as exc:  # an empty or missing folder has nothing to load
        log.warning("no trip files in %s: %s", directory, exc)
        return None
    if path is None:
        log.warning("no trip files in %s", directory)
        return None
    return read_trip_directory(spark, path)
