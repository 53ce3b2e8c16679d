"""The live trip file source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.schemas import LIVE_COLUMNS, RAW_TRIP_SCHEMA


def live_trip_stream(spark: SparkSession, directory: str, max_files_per_trigger: int = 1,
                     file_name_prefix: str = "") -> DataFrame:
    """Stream the trip CSV files landing in ``directory``.

    Files are read with the fixed 13-column schema and a header that must
    match it (a reordered header fails the query instead of mislabelling
    columns), oldest file first, ``max_files_per_trigger`` per micro-batch.
    ``file_name`` is the file's name (after ``file_name_prefix``) and
    ``arrived_at`` its modification time, i.e. when it landed.
    """
    raw = (spark.readStream.schema(RAW_TRIP_SCHEMA)
           .option("header", True).option("enforceSchema", False)
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .csv(directory))
    return raw.select(
        *RAW_TRIP_SCHEMA.fieldNames(),
        F.concat(F.lit(file_name_prefix), F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    ).select(*LIVE_COLUMNS)
