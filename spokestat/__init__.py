"""spokestat: bike-share trip analytics on Apache Spark.

The package cleans raw trip files, loads a validated warehouse table,
summarises usage by station, rider type and time, trains and applies a
trip-duration model, forecasts station demand and scores live trip streams.
Every job is a DataFrame plan: Spark SQL, MLlib and Structured Streaming do
the work, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
