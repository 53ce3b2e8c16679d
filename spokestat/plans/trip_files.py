"""Loading delivered trip files, again and again: each delivery of a file replaces all that the one before left.

A store folder holds, per file, the accepted rows, the rejected lines with their reason, a
cleaned CSV copy, and an entry in the list of loaded files.  The list is written last, so a
file whose load was interrupted is either missing from it or is put right by loading again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.operators.cleaning import clean_trips
from spokestat.plans.ingest import write_cleaned_copies
from spokestat.schemas import CLEAN_COLUMNS
from spokestat.sources.csv_lines import csv_scan, load_csv_lines
from spokestat.sources.per_file import replace_per_file


def load_trip_files(lines: DataFrame, store: str) -> None:
    """Load whole files, given as (file_name, line_number, line), into ``store``."""
    spark, files = lines.sparkSession, lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    load_csv_lines(lines, f"{store}/accepted", f"{store}/rejected")
    accepted = spark.read.schema(csv_scan(lines).schema).parquet(f"{store}/accepted")
    delivered = accepted.join(files.select("file_name"), "file_name", "left_semi")
    write_cleaned_copies(clean_trips(delivered, "file_name"), files.select(F.col("file_name").alias("source_file")), f"{store}/cleaned")
    replace_per_file(files, files, f"{store}/loaded", "file_name", "parquet")


def stored_trip_files(spark: SparkSession, store: str) -> DataFrame:
    """What ``store`` holds of every loaded file: accepted and cleaned rows, minutes ridden, rejected lines."""
    text = ", ".join(f"{name} string" for name in CLEAN_COLUMNS)
    cleaned = spark.read.schema(text).csv(f"{store}/cleaned", header=True, enforceSchema=False)
    count = F.count(F.lit(1))
    parts = [
        spark.read.schema("ride_id string, file_name string").parquet(f"{store}/accepted")
        .groupBy("file_name").agg(count.alias("accepted_rows")),
        cleaned.groupBy(F.col("source_file").alias("file_name"))
        .agg(count.alias("cleaned_rows"), F.sum(F.col("trip_duration_minutes").cast("double")).alias("total_minutes")),
        spark.read.schema("reason string, file_name string").parquet(f"{store}/rejected")
        .groupBy("file_name").agg(count.alias("rejected_lines")),
    ]
    report = spark.read.schema("lines long, file_name string").parquet(f"{store}/loaded").select("file_name")
    for part in parts:
        report = report.join(part, "file_name", "left")
    return report.na.fill(0)
