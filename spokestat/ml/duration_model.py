"""Training and applying the trip-duration random forest.

The fitted pipeline holds the feature assembler, the scaler (divide by the
training split's sample deviation, no centring) and the forest, so every
scorer applies exactly the training-time scaling: a ride's estimate never
depends on the other rows being scored.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestat.ml.features import features_present, trip_features
from spokestat.schemas import FEATURE_COLUMNS

log = logging.getLogger(__name__)

TEST_BUCKETS = 5  # one ride in five is held out


def is_test_ride(ride_id="ride_id"):
    """Deterministic hold-out: a hash of the ride id alone picks about 1 in 5 rides."""
    return F.pmod(F.xxhash64(F.col(ride_id)), F.lit(TEST_BUCKETS)) == 0


def training_rows(trips: DataFrame) -> DataFrame:
    """Feature rows with all features and a positive label."""
    return (trip_features(trips)
            .where(features_present() & F.col("ride_duration").isNotNull()
                   & (F.col("ride_duration") > 0)))


def duration_pipeline(num_trees: int = 30, max_depth: int = 8, seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features",
                            withMean=False, withStd=True)
    forest = RandomForestRegressor(featuresCol="scaled_features", labelCol="ride_duration",
                                   predictionCol="prediction", numTrees=num_trees,
                                   maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, scaler, forest])


def fit_duration_model(trips: DataFrame, **params) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split; return the model and the per-split metrics."""
    rows = training_rows(trips).withColumn("_test", is_test_ride())
    train = rows.where(~F.col("_test"))
    model = duration_pipeline(**params).fit(train)
    mean_label = train.agg(F.avg("ride_duration")).first()[0]
    scored = model.transform(rows)
    err = F.col("prediction") - F.col("ride_duration")
    metrics = (scored.groupBy(F.when(F.col("_test"), "test").otherwise("train").alias("split"))
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.avg(F.abs(err)).alias("mae"),
                          F.sqrt(F.avg(err * err)).alias("rmse"),
                          F.avg(F.abs(F.col("ride_duration") - F.lit(mean_label))).alias("baseline_mae")))
    return model, metrics


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_duration``; rows must have all four features."""
    scored = model.transform(features)
    return scored.withColumn("predicted_duration", F.greatest(F.col("prediction"), F.lit(0.0))) \
                 .drop("features", "scaled_features", "prediction")


def score_unscored(model: PipelineModel, trips: DataFrame, log_df: DataFrame,
                   model_version: str, batch_id: int, scored_at) -> DataFrame:
    """Score warehouse trips that ``model_version`` has not scored yet.

    A left anti join on ride_id against the log skips rides already scored,
    so a rerun after appending the result adds nothing.  Rows missing a
    feature are counted and left out.
    """
    done = log_df.where(F.col("model_version") == model_version).select("ride_id")
    candidates = trip_features(trips).join(done, "ride_id", "left_anti")
    unscorable = candidates.where(~features_present()).count()
    if unscorable:
        log.warning("batch scoring: %d rides lack a feature and are not scored", unscorable)
    at = scored_at if isinstance(scored_at, Column) else F.lit(scored_at).cast("timestamp")
    scored = predict(model, candidates.where(features_present()))
    return scored.select("ride_id", "start_station_id", "end_station_id", "ride_duration",
                         "predicted_duration", F.lit(model_version).alias("model_version"),
                         F.lit(batch_id).cast("bigint").alias("batch_id"),
                         at.alias("predicted_at"), F.lit("batch").alias("writer"))
