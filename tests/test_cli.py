"""The command-line runner lists and runs named queries."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from spokestat.__main__ import main
from spokestat.plans.scoring import train_and_save
from spokestat.schemas import TRIP_COLUMNS
from spokestat.tables import read_table


def test_list_names_every_query():
    out = subprocess.run([sys.executable, "-m", "spokestat", "list"], capture_output=True, text=True,
                         check=True, timeout=300).stdout.split()
    assert {"clean_trips", "top_stations", "stream_scoring", "demand_forecast"} <= set(out)
    assert len(out) == len(set(out)) >= 60


def test_unknown_query_is_an_error():
    res = subprocess.run([sys.executable, "-m", "spokestat", "run", "no_such_query", "/nowhere"],
                         capture_output=True, text=True, timeout=300)
    assert res.returncode == 2


def test_ingest_and_score_commands(spark, tiny_dir, scratch):
    files, warehouse, predictions, model = (os.path.join(scratch, name) for name in ("files", "trips", "predictions", "model"))
    read_table(spark, tiny_dir, "rides_raw").select(*TRIP_COLUMNS).write.option("header", True).csv(files)
    assert main(["ingest", files, warehouse, "--cleaned", os.path.join(scratch, "cleaned"),
                 "--quarantine", os.path.join(scratch, "quarantine")]) == 0
    train_and_save(read_table(spark, tiny_dir, "bike_trips"), model)
    assert main(["score", warehouse, predictions, model, "--version", "made-up"]) == 0
    scored = spark.read.parquet(predictions)
    assert 0 < scored.count() <= spark.read.parquet(warehouse).count()
    assert scored.where(F.col("model_version") != "made-up").count() == 0
