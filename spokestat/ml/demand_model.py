"""A learned daily demand model per station (random forest).

Each (station, date) row of the zero-filled departure history becomes a
training example: departures on the same weekday 1 to 4 weeks earlier, the
mean of the previous 7 days, weekday, month and the station's dock count.
The lags are read with a window over one station's daily rows, whose length
is the calendar, never the trip volume.  The model is evaluated on the last
fifth of the calendar, against the weekday-mean forecast on the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEMAND_FEATURES = ("lag_7", "lag_14", "lag_21", "lag_28", "prev_week_mean", "weekday", "month",
                   "capacity_or_zero", "has_capacity")


def demand_examples(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Feature rows for every station and date with four weeks of history."""
    w = Window.partitionBy("station_id").orderBy("date")
    prev_week = w.rowsBetween(-7, -1)
    capacity = catalog.select("station_id", "capacity")
    rows = (daily.select(
                "station_id", "date", F.col("departures").cast("double").alias("departures"),
                *[F.lag("departures", 7 * j).over(w).cast("double").alias(f"lag_{7 * j}") for j in range(1, 5)],
                F.avg("departures").over(prev_week).alias("prev_week_mean"))
            .where(F.col("lag_28").isNotNull())
            .join(capacity, "station_id", "left")
            .withColumns({
                "weekday": F.dayofweek("date").cast("double"),
                "month": F.month("date").cast("double"),
                "capacity_or_zero": F.coalesce(F.col("capacity"), F.lit(0)).cast("double"),
                "has_capacity": F.col("capacity").isNotNull().cast("double"),
                "weekday_mean": (F.col("lag_7") + F.col("lag_14") + F.col("lag_21") + F.col("lag_28")) / 4,
            }))
    return rows


def demand_pipeline(num_trees: int = 20, max_depth: int = 5, seed: int = 11) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(DEMAND_FEATURES), outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="departures",
                                   predictionCol="prediction", numTrees=num_trees,
                                   maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, forest])


def fit_demand_model(examples: DataFrame, test_share: float = 0.2, **params
                     ) -> tuple[PipelineModel, DataFrame]:
    """Fit on the earlier dates; return the model and per-split errors.

    The split is by time: the last ``test_share`` of the calendar is held
    out, so the model is never scored on days it saw or that preceded its
    training data.  The examples are checkpointed to the shared folder first:
    they are read by the split, the fit and the evaluation, and their
    lineage runs back through trip cleaning.
    """
    examples = examples.checkpoint(eager=True)
    span = examples.select(F.struct(F.min("date").alias("a"), F.max("date").alias("b"))).first()[0]
    days = (span["b"] - span["a"]).days
    cutoff = span["b"] - dt.timedelta(days=int(days * test_share))
    tagged = examples.withColumn("split", F.when(F.col("date") > F.lit(cutoff), "test").otherwise("train"))
    model = demand_pipeline(**params).fit(tagged.where(F.col("split") == "train"))
    scored = model.transform(tagged).withColumn("prediction", F.greatest(F.col("prediction"), F.lit(0.0)))
    err = F.col("prediction") - F.col("departures")
    metrics = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(F.col("weekday_mean") - F.col("departures"))).alias("weekday_mean_mae"),
        F.sqrt(F.avg(F.pow(F.col("weekday_mean") - F.col("departures"), 2))).alias("weekday_mean_rmse"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return model, metrics
