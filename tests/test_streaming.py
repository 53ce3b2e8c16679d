"""Structured Streaming jobs end where one batch over the same input ends.

The live files below are made up for the tests: a handful of trips with
repeats, resends, unreadable times and missing coordinates.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spokestat.operators.predictions import accuracy_metrics
from spokestat.schemas import LIVE_COLUMNS
from spokestat.sources.predictions import read_predictions, replace_predictions
from spokestat.streaming import dedup, event_time, ingest
from spokestat.streaming.features import stream_features
from spokestat.streaming.jobs import ACCURACY_VIEW, STATION_VIEW, start_live_scoring
from spokestat.streaming.scoring import accuracy_windows, live_station_summary, prediction_rows, score, stream_rejects
from spokestat.streaming.source import live_trip_stream
from tests.compare import normalized_rows, spark_frame
from tests.live_files import trip, write_live_file

T0 = dt.datetime(2026, 12, 20, 10, 0, 0)


def _files():
    """(name, arrival, rows) in arrival order."""
    return [
        ("20261220-100000.csv", T0, [
            trip("A1", "2026-12-20 09:40:00", "2026-12-20 09:55:00"),
            trip("A2", "2026-12-20 09:45:00", "2026-12-20 09:58:30", member="casual"),
            trip("A2", "2026-12-20 09:45:00", "2026-12-20 09:58:30", member="casual"),
            trip(None, "2026-12-20 09:45:00", "2026-12-20 09:58:00"),
        ]),
        ("20261220-100030.csv", T0 + dt.timedelta(seconds=30), [
            trip("A3", "2026-12-20T09:50:00", "2026-12-20T10:00:10", station="S03"),
            trip("A4", "not a date", "2026-12-20 10:00:00"),
            trip("A5", "2026-12-20 09:30:00", "2026-12-20 09:59:00", end_lat=None),
        ]),
        ("20261220-103000.csv", T0 + dt.timedelta(minutes=30), [
            trip("A1", "2026-12-20 09:40:00", "2026-12-20 09:55:00"),
            trip("A6", "2026-12-20 10:20:00", "2026-12-20 10:29:59", member="Member"),
        ]),
        ("20261220-130000.csv", T0 + dt.timedelta(hours=3), [
            trip("A1", "2026-12-20 09:40:00", "2026-12-20 09:55:00"),
            trip("A7", "2026-12-20 12:40:00", "2026-12-20 12:55:00"),
            trip("A8", "2026-12-20 07:00:00", "2026-12-20 07:10:00"),
        ]),
    ]


@pytest.fixture()
def live_dir(scratch):
    src = os.path.join(scratch, "live")
    for name, arrived, rows in _files():
        write_live_file(src, name, rows, arrived)
    return src


def _batch_read(spark, src):
    from spokestat.schemas import RAW_TRIP_SCHEMA

    return (spark.read.schema(RAW_TRIP_SCHEMA).option("header", True).csv(src)
                 .select(*RAW_TRIP_SCHEMA.fieldNames(),
                         F.concat(F.lit("live/"), F.col("_metadata.file_name")).alias("file_name"),
                         F.col("_metadata.file_modification_time").alias("arrived_at"))
                 .select(*LIVE_COLUMNS))


def _same(a, b):
    assert normalized_rows(spark_frame(a)) == normalized_rows(spark_frame(b))


def test_live_scoring_equals_batch_and_survives_restart(spark, live_dir, scratch):
    scored_path = os.path.join(scratch, "scored")
    rejects_path = os.path.join(scratch, "rejects")
    ck = os.path.join(scratch, "ck")
    run = start_live_scoring(spark, live_dir, scored_path, rejects_path, ck,
                             file_name_prefix="live/", trigger={"availableNow": True}, console=True,
                             predictions_path=os.path.join(scratch, "predictions"))
    for q in run.all():
        q.awaitTermination()
    batch_featured = stream_features(_batch_read(spark, live_dir))
    batch_scored = score(batch_featured)
    shared = read_predictions(spark, os.path.join(scratch, "predictions"))
    _same(shared.drop("batch_id"), prediction_rows(batch_scored))
    # the same reports read both scorers' rows; a replayed batch adds none
    assert accuracy_metrics(shared).select("writer").collect() == [("stream",)]
    batch_id, before = shared.first().batch_id, shared.count()
    replayed = spark.createDataFrame(shared.where(shared.batch_id == batch_id).collect(), shared.schema)
    replace_predictions(replayed, os.path.join(scratch, "predictions"))
    assert read_predictions(spark, os.path.join(scratch, "predictions")).count() == before
    streamed = spark.read.parquet(scored_path)
    _same(streamed, batch_scored)
    _same(spark.read.parquet(rejects_path), stream_rejects(batch_featured))
    _same(spark.table(STATION_VIEW), live_station_summary(batch_scored))
    _same(spark.table(ACCURACY_VIEW), accuracy_windows(batch_scored))
    assert streamed.count() == 9

    # A new file after a restart from the same checkpoints: no row lost or repeated.
    write_live_file(live_dir, "20261220-140000.csv", [trip("B1", "2026-12-20 13:40:00", "2026-12-20 13:50:00")],
                    T0 + dt.timedelta(hours=4))
    live = live_trip_stream(spark, live_dir, 1, "live/")
    q = (score(stream_features(live)).writeStream.format("parquet").option("path", scored_path)
         .option("checkpointLocation", os.path.join(ck, "scoring")).trigger(availableNow=True).start())
    q.awaitTermination()
    after = spark.read.parquet(scored_path)
    assert after.count() == 10
    assert after.where("ride_id = 'B1'").count() == 1


def test_accuracy_history_writes_closed_windows_once(spark, live_dir, scratch):
    from spokestat.streaming.jobs import start_accuracy_history

    scored_path = os.path.join(scratch, "scored")
    run = start_live_scoring(spark, live_dir, scored_path, os.path.join(scratch, "rej"),
                             os.path.join(scratch, "ck"), file_name_prefix="live/",
                             trigger={"availableNow": True})
    for q in run.all():
        q.awaitTermination()
    out = os.path.join(scratch, "history")
    q = start_accuracy_history(spark, scored_path, out, os.path.join(scratch, "ck-hist"),
                               trigger={"availableNow": True})
    q.awaitTermination()
    final = {r.window.start: r for r in accuracy_windows(spark.read.parquet(scored_path)).collect()}
    written = spark.read.parquet(out).collect()
    assert written and len({r.window.start for r in written}) == len(written)
    for r in written:
        f = final[r.window.start]
        assert (r.total_predictions, r.accuracy_within_5_mins) == (f.total_predictions, f.accuracy_within_5_mins)


def test_reordered_header_fails_the_stream(spark, scratch):
    src = os.path.join(scratch, "bad")
    cols = ["ride_id", "rideable_type", "ended_at", "started_at", "start_station_name", "start_station_id",
            "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual"]
    write_live_file(src, "x.csv", [trip("Z1", "2026-12-20 09:40:00", "2026-12-20 09:55:00")], T0, header=cols)
    q = (live_trip_stream(spark, src).writeStream.format("parquet")
         .option("path", os.path.join(scratch, "out")).option("checkpointLocation", os.path.join(scratch, "c"))
         .trigger(availableNow=True).start())
    with pytest.raises(Exception):
        q.awaitTermination()


def _brute_force_dedup(rows, delay):
    kept, last = [], {}
    order = sorted(rows, key=lambda r: (r["arrived_at"], r["file_name"]))
    seen_file = set()
    for r in order:
        if r["ride_id"] is None:
            continue
        key = (r["ride_id"], r["file_name"])
        if key in seen_file:
            continue
        seen_file.add(key)
        prev = last.get(r["ride_id"])
        if prev is None or r["arrived_at"] - prev > delay:
            kept.append((r["ride_id"], r["file_name"]))
            last[r["ride_id"]] = r["arrived_at"]
    return sorted(kept)


def test_stream_dedup_matches_batch_rule_and_brute_force(spark, live_dir, scratch):
    live = _batch_read(spark, live_dir)
    batch = dedup.kept_after_dedup(live, 60)
    got = sorted((r.ride_id, r.file_name) for r in batch.collect())
    assert got == _brute_force_dedup([r.asDict() for r in live.collect()], dt.timedelta(minutes=60))
    # A1 arrives at 10:00, again at 10:30 (dropped) and at 13:00 (kept again).
    assert [f for rid, f in got if rid == "A1"] == ["live/20261220-100000.csv", "live/20261220-130000.csv"]

    stream = dedup.dedup_stream(live_trip_stream(spark, live_dir, 1, "live/"), 60)
    out = os.path.join(scratch, "dedup")
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(scratch, "ck-dedup")).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = sorted((r.ride_id, r.file_name) for r in spark.read.parquet(out).collect())
    assert streamed == got


def test_event_time_windows_stream_equals_batch(spark, live_dir, scratch):
    featured = stream_features(live_trip_stream(spark, live_dir, 1, "live/"))
    agg = event_time.event_time_windows_stream(featured)
    final = {}

    def keep(batch, _):
        for r in batch.collect():
            final[(r.start_station_id, r.window.start)] = (r.departures, r.member_departures)

    q = (agg.writeStream.outputMode("update").foreachBatch(keep)
         .option("checkpointLocation", os.path.join(scratch, "ck-ev")).trigger(availableNow=True).start())
    q.awaitTermination()
    batch = event_time.event_time_windows(stream_features(_batch_read(spark, live_dir)))
    expected = {(r.start_station_id, r.window.start): (r.departures, r.member_departures)
                for r in batch.collect()}
    assert final == expected
    # A8 starts at 07:00, more than 2 hours before the latest start seen: late, dropped.
    assert all(k[1].hour != 7 for k in expected)


def test_closed_windows_are_written_once(spark, live_dir, scratch):
    from spokestat.streaming.jobs import start_event_time_windows

    out = os.path.join(scratch, "windows")
    q = start_event_time_windows(spark, live_dir, out, os.path.join(scratch, "ck-win"), "live/",
                                 trigger={"availableNow": True})
    q.awaitTermination()
    written = {(r.start_station_id, r.window.start): (r.departures, r.member_departures)
               for r in spark.read.parquet(out).collect()}
    final = {(r.start_station_id, r.window.start): (r.departures, r.member_departures)
             for r in event_time.event_time_windows(stream_features(_batch_read(spark, live_dir))).collect()}
    # Every written window is final and written once; only windows still open are missing.
    assert written and all(final[k] == v for k, v in written.items())
    assert spark.read.parquet(out).count() == len(written)
    latest_start = max(k[1] for k in final)
    assert all(k[1] + dt.timedelta(minutes=15) <= latest_start for k in written)


def test_stream_ingest_appends_each_new_ride_once(spark, live_dir, scratch):
    warehouse = os.path.join(scratch, "warehouse")
    q = ingest.start_stream_ingest(spark, live_trip_stream(spark, live_dir, 1, "live/"), warehouse,
                                   os.path.join(scratch, "ck-ingest"), trigger={"availableNow": True})
    q.awaitTermination()
    table = spark.read.parquet(warehouse)
    expected = ingest.candidates(_batch_read(spark, live_dir))
    assert sorted(r.ride_id for r in table.collect()) == sorted(r.ride_id for r in expected.collect())
    assert table.select("id").distinct().count() == table.count()
    # Replaying every file into the same table appends nothing new.
    q = ingest.start_stream_ingest(spark, live_trip_stream(spark, live_dir, 1, "live/"), warehouse,
                                   os.path.join(scratch, "ck-ingest-2"), trigger={"availableNow": True})
    q.awaitTermination()
    assert spark.read.parquet(warehouse).count() == table.count()
    # The ride index covers every loaded ride, each once.
    index = spark.read.parquet(warehouse + "_ride_index")
    assert index.count() == table.count() == index.select("ride_id").distinct().count()


def test_stream_ingest_replay_after_a_failed_index_update(spark, live_dir, scratch):
    """A batch whose rows reached the warehouse but not the index is not appended twice."""
    from spokestat.sources.warehouse import create_trip_table, read_trip_table

    warehouse = os.path.join(scratch, "warehouse2")
    create_trip_table(spark, warehouse)
    live = _batch_read(spark, live_dir)
    first_file = live.where(F.col("file_name") == "live/20261220-100000.csv")
    n = ingest.ingest_batch(spark, first_file, warehouse, warehouse + "_ride_index", warehouse + "_rejected")
    assert n == 2
    # Simulate a failure after the append: the same batch again, index not yet caught up.
    assert ingest.ingest_batch(spark, first_file, warehouse, warehouse + "_ride_index",
                               warehouse + "_rejected") == 0
    assert read_trip_table(spark, warehouse).count() == 2
