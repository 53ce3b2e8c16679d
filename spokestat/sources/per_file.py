"""Outputs kept per delivered file, replaced when the file is delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokestat.sources.warehouse import table_exists


def replace_per_file(rows: DataFrame, delivered: DataFrame, path: str, file_column: str, file_format: str,
                     **options: object) -> None:
    """Write ``rows`` partitioned by file, in place of what is stored for the files of ``delivered``.

    A file that has no rows any more loses its earlier ones: its partition is overwritten
    with an empty one.  Of the delivery, only names of files without rows reach the driver.
    """
    spark = rows.sparkSession
    (rows.write.format(file_format).options(**options).option("partitionOverwriteMode", "dynamic")
     .partitionBy(file_column).mode("overwrite").save(path))
    without_rows = delivered.select(file_column).distinct().join(rows.select(file_column).distinct(), file_column, "left_anti")
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for (name,) in without_rows.where(f"{file_column} is not null").collect():
        stored = f"{path.rstrip('/')}/{file_column}={escape(name)}"
        if table_exists(spark, stored):
            spark.createDataFrame([], rows.drop(file_column).schema).write.format(file_format).options(**options).mode("overwrite").save(stored)
