"""Queries without DuckDB SQL, checked against direct Python computations.

The trips built here are made up for the tests.
"""

import datetime as dt
import math

from pyspark.sql import functions as F

from spokestat.operators.availability import bike_availability_forecast
from spokestat.plans import live
from spokestat.streaming.audit import stream_file_audit
from spokestat.streaming.dedup import kept_after_dedup
from spokestat.tables import read_table


def test_file_audit_adds_up(spark, small_dir):
    raw = read_table(spark, small_dir, "live_rides")
    audit = {r.file_name: r for r in stream_file_audit(raw).collect()}
    rows = raw.collect()
    per_file = {}
    for r in rows:
        per_file.setdefault(r.file_name, []).append(r)
    kept = {}
    for r in kept_after_dedup(raw).collect():
        kept[r.file_name] = kept.get(r.file_name, 0) + 1
    rejected = {}
    for r in live.stream_rejects(spark, small_dir).collect():
        rejected[r.file_name] = rejected.get(r.file_name, 0) + 1
    assert set(audit) == set(per_file)
    for name, file_rows in per_file.items():
        a = audit[name]
        assert a.rows == len(file_rows)
        assert a.scored + a.rejected == a.rows
        assert a.rejected == rejected.get(name, 0)
        with_id = sum(1 for r in file_rows if r.ride_id is not None)
        assert a.repeats == with_id - kept.get(name, 0)
        assert a.arrived_at == max(r.arrived_at for r in file_rows)


def _trips(spark, rows):
    schema = ("ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
              "start_station_id string, end_station_id string")
    return spark.createDataFrame(rows, schema)


def test_availability_simulation(spark):
    origin = dt.date(2026, 6, 30)  # a Tuesday; forecast day is Wednesday 1 July
    rows, n = [], 0
    # Made-up history: on each of the last four Wednesdays, 3 bikes leave S1 at 08:xx
    # and 1 arrives at 18:xx; on one of them 2 more arrive at 09:xx.
    for week in range(1, 5):
        day = dt.datetime(2026, 7, 1) - dt.timedelta(days=7 * week)
        for i in range(3):
            n += 1
            rows.append((f"d{n}", day.replace(hour=8, minute=i), day.replace(hour=8, minute=30 + i), "S1", "S2"))
        n += 1
        rows.append((f"a{n}", day.replace(hour=17, minute=50), day.replace(hour=18, minute=5), "S2", "S1"))
        if week == 2:
            for i in range(2):
                n += 1
                rows.append((f"b{n}", day.replace(hour=9, minute=i), day.replace(hour=9, minute=20 + i), "S3", "S1"))
    catalog = spark.createDataFrame([("S1", 4), ("S2", 10), ("S3", None)], "station_id string, capacity int")
    out = bike_availability_forecast(_trips(spark, rows), catalog, origin=origin)
    got = {(r.station_id, r.hour): r for r in out.collect()}
    assert {k[0] for k in got} == {"S1", "S2", "S3"}
    # without a known capacity there is no forecast, but a reason
    assert all(got["S3", hour].expected_bikes_available is None and got["S3", hour].reason for hour in range(24))
    level, cap = 2.0, 4
    for hour in range(24):
        dep = 3.0 if hour == 8 else 0.0
        arr = (1 if hour == 18 else 0) + (2 / 4 if hour == 9 else 0)
        level = min(cap, max(0.0, level + arr - dep))
        r = got[("S1", hour)]
        assert math.isclose(r.expected_departures, dep) and math.isclose(r.expected_arrivals, arr)
        assert math.isclose(r.expected_bikes_available, level), hour


def test_rebalancing_needs_from_running_net_flow(spark):
    from spokestat.operators.availability import rebalancing_needs

    # Made-up history: every Wednesday 5 bikes leave S1 at 07:xx and 2 return at 12:xx.
    rows, n = [], 0
    for week in range(1, 5):
        day = dt.datetime(2026, 7, 1) - dt.timedelta(days=7 * week)
        for i in range(5):
            n += 1
            rows.append((f"d{n}", day.replace(hour=7, minute=i), day.replace(hour=7, minute=20 + i), "S1", "S2"))
        for i in range(2):
            n += 1
            rows.append((f"r{n}", day.replace(hour=11, minute=50 + i), day.replace(hour=12, minute=5), "S2", "S1"))
    catalog = spark.createDataFrame([("S1", 6), ("S2", 3)], "station_id string, capacity int")
    got = {r.station_id: r for r in rebalancing_needs(_trips(spark, rows), catalog).collect()}
    s1, s2 = got["S1"], got["S2"]
    assert (s1.bikes_needed_at_opening, s1.docks_needed_at_opening, s1.feasible) == (5, 0, True)
    assert math.isclose(s1.lowest_net, -5.0) and math.isclose(s1.highest_net, 0.0)
    # S2 gains 5 (at 07:xx) before losing 2 at 11:xx: needs 5 free docks, over its 3 docks.
    assert (s2.bikes_needed_at_opening, s2.docks_needed_at_opening, s2.feasible) == (0, 5, False)


def test_demand_model_training_reports_both_splits(spark, tiny_dir):
    from spokestat.plans.queries import demand_model_training

    m = {r.split: r for r in demand_model_training(spark, tiny_dir).collect()}
    assert set(m) == {"train", "test"}
    assert m["train"].last_date < m["test"].first_date
    assert all(r.mae >= 0 and r.rmse >= r.mae - 1e-12 for r in m.values())


def test_stream_scoring_uses_the_model_and_rejects_unscorable_rows(spark, small_dir):
    scored = live.stream_scoring(spark, small_dir)
    rejects = live.stream_rejects(spark, small_dir)
    total = read_table(spark, small_dir, "live_rides").count()
    assert scored.count() + rejects.count() == total
    bad = scored.where(F.col("predicted_duration").isNull() | F.isnan("predicted_duration")
                       | (F.col("predicted_duration") < 0))
    assert bad.count() == 0
    assert scored.where(F.col("writer") != "stream").count() == 0
