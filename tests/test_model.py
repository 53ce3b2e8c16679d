"""The trip-duration model: hold-out error, save and load, replay-safe scoring."""

import datetime as dt
import os

from pyspark.sql import functions as F

from spokestat.ml.duration_model import fit_duration_model, load_model, predict, save_model, training_rows
from spokestat.plans.scoring import run_batch_scoring
from spokestat.tables import read_table


def test_model_beats_mean_and_round_trips(spark, small_dir, scratch):
    trips = read_table(spark, small_dir, "bike_trips")
    model, metrics = fit_duration_model(trips)
    m = {r.split: r for r in metrics.collect()}
    assert set(m) == {"train", "test"}
    assert m["train"].rows + m["test"].rows == training_rows(trips).count()
    assert m["test"].mae < m["test"].baseline_mae
    path = os.path.join(scratch, "model")
    save_model(model, path)
    feats = training_rows(trips)
    a = predict(model, feats).select("ride_id", "predicted_duration")
    b = predict(load_model(path), feats).select("ride_id", F.col("predicted_duration").alias("p2"))
    j = a.join(b, "ride_id")
    assert j.where(F.abs(F.col("predicted_duration") - F.col("p2")) > 1e-9).count() == 0
    assert a.where(F.col("predicted_duration") < 0).count() == 0
    # The split depends on the ride id alone.
    _, again = fit_duration_model(trips)
    assert {r.split: r.rows for r in again.collect()} == {k: v.rows for k, v in m.items()}


def test_batch_scoring_second_run_adds_nothing(spark, tiny_dir, scratch):
    trips = read_table(spark, tiny_dir, "bike_trips")
    model, _ = fit_duration_model(trips)
    path = os.path.join(scratch, "model")
    save_model(model, path)
    preds = os.path.join(scratch, "predictions")
    at = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    first = run_batch_scoring(spark, trips, preds, path, "rf-test", 1, at)
    assert first > 0
    assert run_batch_scoring(spark, trips, preds, path, "rf-test", 2, at) == 0
    log = spark.read.parquet(preds)
    assert log.select("ride_id").distinct().count() == log.count() == first
    # A ride's estimate does not depend on the other rows scored with it.
    one = predict(load_model(path), training_rows(trips).limit(1)).first()
    all_rows = predict(load_model(path), training_rows(trips)).where(F.col("ride_id") == one.ride_id).first()
    assert abs(one.predicted_duration - all_rows.predicted_duration) < 1e-9
