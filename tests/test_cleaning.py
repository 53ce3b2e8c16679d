"""The batch cleaner on hand-written edge rows (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokestat.operators.cleaning import clean_trips, deduplicate_trips, timestamp_layouts
from spokestat.schemas import RAW_TRIP_SCHEMA

BASE = {"rideable_type": "classic_bike", "start_station_name": "Station S01", "start_station_id": "S01",
        "end_station_name": "Station S02", "end_station_id": "S02", "start_lat": 37.70,
        "start_lng": -122.50, "end_lat": 37.73, "end_lng": -122.46, "member_casual": "member"}

# (id, started_at, ended_at, overrides, expected minutes or None when dropped, weekday)
EDGE_ROWS = [
    ("r01", "2024-03-05 08:15:30", "2024-03-05 08:27:30", {}, 12, "Tuesday"),
    ("r02", "2024-03-05 08:15:30.900", "2024-03-05 08:15:31.100", {}, 0.2 / 60, "Tuesday"),
    ("r03", "2024-03-05 08:15", "2024-03-05 08:45", {}, 30, "Tuesday"),
    ("r04", "2024-03-05", "2024-03-06", {}, 1440, "Tuesday"),
    ("r05", "03/05/2024 08:15:30", "03/05/2024 08:20:30", {}, 5, "Tuesday"),
    ("r06", "3/5/2024 8:15", "3/5/2024 8:25", {}, 10, "Tuesday"),
    ("r07", "25/03/2024 08:15:30", "25/03/2024 08:30:30", {}, 15, "Monday"),
    ("r08", "25/03/2024 23:50", "26/03/2024 00:10", {}, 20, "Monday"),
    ("r09", "12/03/2024 23:50", "13/03/2024 00:10", {}, None, None),
    ("r10", "2024-03-05T08:15:30", "2024-03-05T08:21:30", {}, 6, "Tuesday"),
    ("r11", "2024-02-30 08:00:00", "2024-03-01 08:10:00", {}, None, None),
    ("r12", "2024-03-05 09:00:00", "2024-03-05 09:00:00", {}, None, None),
    ("r13", "2024-03-05 09:10:00", "2024-03-05 09:00:00", {}, None, None),
    ("r14", "2024-03-05 09:00:00", "2024-03-05 09:10:00", {"ride_id": ""}, None, None),
    ("r15", "2024-03-05 09:00:00", "2024-03-05 09:10:00", {"end_station_id": ""}, None, None),
    ("r16", "2024-03-05 09:00:00", "2024-03-05 09:10:00", {"start_station_id": "NA"}, None, None),
    ("r17", "2024-03-05 09:00:00", "2024-03-05 09:10:00", {"end_lat": None}, 10, "Tuesday"),
    ("r18", "2024-03-05 08:15:30", "2024-03-05 08:27:30", {"ride_id": "r01"}, 12, "Tuesday"),
    ("r19", "2024-03-10 01:50:00", "2024-03-10 03:10:00", {}, 80, "Sunday"),
    ("r20", "2023-12-31 23:55:00", "2024-01-01 00:05:00", {}, 10, "Sunday"),
    ("r21", "2024-03-05 09:00:00", "2024-03-05 09:10:00", {"member_casual": "Member"}, 10, "Tuesday"),
    ("r22", "2024-03-05 09:00:00", "2024-03-05 09:10:00", {"start_station_id": "007"}, 10, "Tuesday"),
]


def _raw(spark):
    rows = []
    for rid, start, end, over, _, _ in EDGE_ROWS:
        r = dict(BASE, ride_id=rid, started_at=start, ended_at=end)
        r.update(over)
        rows.append(tuple(r.get(c) for c in RAW_TRIP_SCHEMA.fieldNames()) + ("edge.csv",))
    schema = T.StructType(RAW_TRIP_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
    return spark.createDataFrame(rows, schema)


def test_edge_rows(spark):
    cleaned = clean_trips(_raw(spark)).withColumn("rid", F.col("ride_id"))
    out = {r.rid if r.rid != "r01" or r.trip_duration_minutes else r.rid: r for r in cleaned.collect()}
    assert cleaned.count() == 15
    kept = [e for e in EDGE_ROWS if e[4] is not None]
    assert len(kept) == 15
    by_start = {(r.ride_id, r.started_at, r.end_station_id): r for r in cleaned.collect()}
    assert len(by_start) == 14  # r18 repeats r01 exactly
    for rid, _, _, over, minutes, weekday in kept:
        key_id = over.get("ride_id", rid)
        matches = [r for r in cleaned.collect() if r.ride_id == key_id]
        assert any(abs(r.trip_duration_minutes - minutes) < 1e-9 and r.day_of_week == weekday
                   for r in matches), rid
    r20 = [r for r in cleaned.collect() if r.ride_id == "r20"][0]
    assert (r20.year, r20.month, r20.hour) == (2023, 12, 23)
    assert [r for r in cleaned.collect() if r.ride_id == "r22"][0].start_station_id == "007"
    assert [r for r in cleaned.collect() if r.ride_id == "r05"][0].started_at == dt.datetime(2024, 3, 5, 8, 15, 30)
    assert deduplicate_trips(clean_trips(_raw(spark))).count() == 14
    assert out


def test_layout_numbers(spark):
    df = spark.createDataFrame([(v,) for v in ["2024-03-05 08:15:30", "03/05/2024 08:15:30",
                                               "25/03/2024 08:15", "2024-03-05T08:15:30.5", "NA",
                                               "2024-02-30 08:00:00", " 2024-03-05"]],
                               "started_at string").withColumn("ended_at", F.lit(None).cast("string"))
    got = {r.value: (r.layout, r.parsed) for r in timestamp_layouts(df).collect()}
    assert got["2024-03-05 08:15:30"][0] == 1
    assert got["03/05/2024 08:15:30"] == (5, dt.datetime(2024, 3, 5, 8, 15, 30))
    assert got["25/03/2024 08:15"][0] == 8
    assert got["2024-03-05T08:15:30.5"] == (9, dt.datetime(2024, 3, 5, 8, 15, 30, 500000))
    assert got["NA"] == (None, None)
    assert got["2024-02-30 08:00:00"] == (None, None)
    assert got[" 2024-03-05"] == (None, None)


def test_cleaner_adds_no_shuffle(spark):
    plan = clean_trips(_raw(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _random_time_texts(n=4000, seed=7):
    import random

    rnd = random.Random(seed)

    def num(lo, hi, pad):
        v = rnd.randint(lo, hi)
        return f"{v:0{pad}d}" if rnd.random() < 0.7 else str(v)

    out = []
    for _ in range(n):
        y, mo, d = num(1990, 2030, 4), num(0, 13, 2), num(0, 32, 2)
        h, mi, s = num(0, 25, 2), num(0, 61, 2), num(0, 61, 2)
        frac = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 10)))
        kind = rnd.randint(0, 9)
        out.append([f"{y}-{mo}-{d} {h}:{mi}:{s}", f"{y}-{mo}-{d} {h}:{mi}:{s}.{frac}", f"{y}-{mo}-{d} {h}:{mi}",
                    f"{y}-{mo}-{d}", f"{mo}/{d}/{y} {h}:{mi}:{s}", f"{d}/{mo}/{y} {h}:{mi}",
                    f"{y}-{mo}-{d}T{h}:{mi}:{s}", f"{y}-{mo}-{d}t{h}:{mi}:{s}.{frac}",
                    f"0{y}-{mo}-{d} {h}:{mi}:{s}", f" {y}-{mo}-{d}"][kind])
    return out


def test_fast_paths_read_exactly_what_the_patterns_read(spark):
    from spokestat.functions.timestamps import TIME_LAYOUTS, parse_mixed_time

    df = spark.createDataFrame([(v,) for v in _random_time_texts()], "v string")
    patterns_only = F.coalesce(*[F.try_to_timestamp("v", F.lit(p)).cast("timestamp_ntz") for p in TIME_LAYOUTS])
    diff = df.select("v", parse_mixed_time("v").alias("fast"), patterns_only.alias("slow")) \
             .where(~F.col("fast").eqNullSafe(F.col("slow")))
    assert diff.count() == 0, diff.take(5)
    assert df.where(parse_mixed_time("v").isNotNull()).count() > 1000
