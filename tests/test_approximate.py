"""Approximate per-station statistics stay within their stated error."""

from pyspark.sql import functions as F

from spokestat.operators.cleaning import clean_trips, deduplicate_trips
from spokestat.operators.routes import distinct_routes_approx, duration_quantiles_approx
from spokestat.tables import read_table


def _trips(spark, d):
    return deduplicate_trips(clean_trips(read_table(spark, d, "rides_raw")))


def test_distinct_destinations_within_five_percent(spark, small_dir):
    trips = _trips(spark, small_dir)
    exact = (trips.groupBy(F.col("start_station_id").alias("station_id"), F.year("started_at").alias("year"),
                           F.month("started_at").alias("month"))
                  .agg(F.count_distinct("end_station_id").alias("exact")))
    got = distinct_routes_approx(trips).join(exact, ["station_id", "year", "month"])
    bad = got.where((F.abs(F.col("destinations") - F.col("exact")) > 0.05 * F.col("exact"))
                    | (F.col("destinations") > F.col("trips")))
    assert bad.count() == 0
    assert got.count() == exact.count()


def test_quantiles_have_bounded_rank_error(spark, small_dir):
    trips = _trips(spark, small_dir)
    q = duration_quantiles_approx(trips).collect()
    values = {}
    for r in trips.select("start_station_id", "trip_duration_minutes").collect():
        values.setdefault(r.start_station_id, []).append(r.trip_duration_minutes)
    for r in q:
        vs = values[r.station_id]
        n = len(vs)
        assert r.trips == n
        assert r.p50 <= r.p90 <= r.p99
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (qq - 0.01) * n
            assert sum(x < v for x in vs) <= (qq + 0.01) * n
