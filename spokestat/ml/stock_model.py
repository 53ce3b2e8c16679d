"""A learned estimate of the bikes available at a station in a given hour.

Stock follows the time of day, differently on weekends, and each station has its own
rhythm.  The model knows each station's usual stock per hour of the day on working days and
on weekends, and a linear regression weighs that against coarser means, which are steadier
where there is little history.  The weights are learnt on the last quarter of the history
from means of the part before it, so they tell how well such means hold up on later days.
A station without history gets the usual share of its docks, or the overall mean.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEANS = ("slot_mean", "hour_mean", "station_mean", "typical")


def _slots(hours: DataFrame) -> DataFrame:
    return hours.withColumns({"weekend": F.dayofweek("hour").isin(1, 7), "hour_of_day": F.hour("hour")})


def usual_stock(hours: DataFrame) -> DataFrame:
    """Summed ``mean_bikes`` and number of hours per station, kind of day and hour of the day."""
    return (_slots(hours).groupBy("station_id", "capacity", "weekend", "hour_of_day")
            .agg(F.sum("mean_bikes").alias("bikes"), F.count("*").alias("n")))


def with_means(hours: DataFrame, usual: DataFrame) -> DataFrame:
    """``hours`` (station_id, hour, capacity) with the means of ``usual`` that the regression weighs."""
    def mean(name: str, *keys: str) -> DataFrame:
        return usual.groupBy(*keys).agg((F.sum("bikes") / F.sum("n")).alias(name))

    docked = usual.where("capacity > 0").groupBy("weekend", "hour_of_day").agg(
        (F.sum("bikes") / F.sum(F.col("n") * F.col("capacity"))).alias("share"))
    overall = usual.select(F.sum("bikes") / F.sum("n")).scalar()
    typical = F.coalesce(F.col("capacity") * F.col("share"), overall)
    found = (_slots(hours).join(docked, ["weekend", "hour_of_day"], "left")
             .join(mean("station_mean", "station_id"), "station_id", "left")
             .join(mean("hour_mean", "station_id", "hour_of_day"), ["station_id", "hour_of_day"], "left")
             .join(mean("slot_mean", "station_id", "weekend", "hour_of_day"), ["station_id", "weekend", "hour_of_day"], "left")
             .withColumn("typical", typical))
    coarser = dict(zip(MEANS, MEANS[1:]))
    for name in ("station_mean", "hour_mean", "slot_mean"):
        found = found.withColumn(name, F.coalesce(name, coarser[name]))
    return found.select(*hours.columns, *MEANS)


@dataclass
class StockModel:
    weights: LinearRegressionModel
    usual: DataFrame

    def predict(self, hours: DataFrame) -> DataFrame:
        """``hours`` (station_id, hour, capacity) with ``predicted_bikes``: finite and never negative."""
        packed = VectorAssembler(inputCols=list(MEANS), outputCol="features").transform(with_means(hours, self.usual))
        return (self.weights.transform(packed).withColumn("predicted_bikes", F.greatest(F.lit(0.0), "prediction"))
                .select(*hours.columns, "predicted_bikes"))

    def save(self, path: str) -> None:
        self.usual.write.parquet(f"{path}/usual_stock")
        self.weights.save(f"{path}/weights")


def load_stock_model(spark: SparkSession, path: str) -> StockModel:
    return StockModel(LinearRegressionModel.load(f"{path}/weights"), spark.read.parquet(f"{path}/usual_stock"))


def fit_stock_model(hours: DataFrame) -> StockModel | None:
    """Learn from hourly stock (station_id, hour, mean_bikes, capacity); None if there is none."""
    span = hours.select(F.min("hour"), F.max("hour")).first()
    if span[0] is None:
        return None
    split = span[1] - dt.timedelta(hours=(span[1] - span[0]) // dt.timedelta(hours=4))
    earlier, later = hours.where(F.col("hour") < F.lit(split)), hours.where(F.col("hour") >= F.lit(split))
    if span[0] == span[1]:
        earlier = later
    packed = VectorAssembler(inputCols=list(MEANS), outputCol="features").transform(with_means(later, usual_stock(earlier)))
    regression = LinearRegression(featuresCol="features", labelCol="mean_bikes", regParam=0.01)
    return StockModel(regression.fit(packed), usual_stock(hours))
