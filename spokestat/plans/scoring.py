"""Training the duration model and the hourly batch scoring job."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestat.ml.duration_model import fit_duration_model, load_model, save_model, score_unscored
from spokestat.session import run_dir
from spokestat.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_VERSION = "rf-2026.02"


def train_and_save(trips: DataFrame, model_path: str, **params) -> DataFrame:
    """Fit the model, save scaler and forest together at ``model_path``; return metrics."""
    model, metrics = fit_duration_model(trips, **params)
    save_model(model, model_path)
    log.info("saved duration model to %s", model_path)
    return metrics


_trained: dict[tuple[int, str], str] = {}


def model_for(spark: SparkSession, sf_dir: str) -> str:
    """Path of a model trained on ``sf_dir``'s warehouse trips in this session."""
    key = (id(spark), sf_dir)
    if key not in _trained:
        path = f"{run_dir(spark, 'models')}/{DEFAULT_VERSION}"
        train_and_save(read_table(spark, sf_dir, "bike_trips"), path)
        _trained[key] = path
    return _trained[key]


def train_duration_model(spark: SparkSession, sf_dir: str, model_path: str | None = None,
                         model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Train on the warehouse trips, save the model under its version, return per-split error."""
    path = model_path or f"{run_dir(spark, 'models')}/{model_version}"
    metrics = train_and_save(read_table(spark, sf_dir, "bike_trips"), path)
    _trained[(id(spark), sf_dir)] = path
    return metrics


def batch_scoring(spark: SparkSession, sf_dir: str, model_version: str = DEFAULT_VERSION,
                  batch_id: int | None = None, scored_at: dt.datetime | None = None,
                  model_path: str | None = None) -> DataFrame:
    """Predictions for warehouse trips that ``model_version`` has not scored yet."""
    trips = read_table(spark, sf_dir, "bike_trips")
    log_df = read_table(spark, sf_dir, "duration_predictions")
    model = load_model(model_path or model_for(spark, sf_dir))
    if batch_id is None:
        batch_id = (log_df.agg(F.max("batch_id")).first()[0] or 0) + 1
    return score_unscored(model, trips, log_df, model_version, batch_id,
                          scored_at or dt.datetime.now(dt.timezone.utc))


def run_batch_scoring(spark: SparkSession, trips: DataFrame, predictions_path: str, model_path: str,
                      model_version: str, batch_id: int, scored_at: dt.datetime) -> int:
    """Score unscored trips and append them to the prediction table at ``predictions_path``.

    Returns the number of rows appended; a second run appends nothing.
    """
    from pyspark.sql import Observation

    from spokestat.sources.predictions import PREDICTION_SCHEMA, append_predictions, read_predictions
    from spokestat.sources.warehouse import table_exists

    log_df = (read_predictions(spark, predictions_path) if table_exists(spark, predictions_path)
              else spark.createDataFrame([], PREDICTION_SCHEMA))
    rows = score_unscored(load_model(model_path), trips, log_df, model_version, batch_id, scored_at)
    obs = Observation("batch_scoring")
    append_predictions(rows.observe(obs, F.count(F.lit(1)).alias("n")), predictions_path)
    n = int(obs.get.get("n", 0))
    log.info("batch scoring appended %d predictions", n)
    return n
