"""The prediction log that the batch scorer and the live scorer share.

It is partitioned by writer and batch.  The batch scorer appends rides that the log does not
have yet; a live micro-batch is written as a whole, so a replay replaces it and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokestat.schemas import PREDICTION_COLUMNS

_TYPES = {"ride_duration": "double", "predicted_duration": "double", "batch_id": "bigint", "predicted_at": "timestamp"}
PREDICTION_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in PREDICTION_COLUMNS)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(path).select(*PREDICTION_COLUMNS)


def append_predictions(rows: DataFrame, path: str) -> None:
    rows.select(*PREDICTION_COLUMNS).write.partitionBy("writer", "batch_id").mode("append").parquet(path)


def replace_predictions(rows: DataFrame, path: str) -> None:
    """Store whole batches of predictions, in place of any of the same writers and batches."""
    (rows.select(*PREDICTION_COLUMNS).write.option("partitionOverwriteMode", "dynamic")
     .partitionBy("writer", "batch_id").mode("overwrite").parquet(path))
