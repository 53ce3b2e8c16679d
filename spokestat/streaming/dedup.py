"""Dropping resent live trips that arrive again within a delay of the kept copy.

Rule: rows are taken in arrival order (file arrival time, then file name);
within a file the first row of a ride is the one whose columns, in table
order with nulls last, are smallest.  A row is a repeat when a kept row of
the same ride arrived at most ``delay`` before it; a ride resent later than
that is kept again.

Streaming: ``applyInPandasWithState`` keyed by ride id keeps only the
arrival time of the last kept copy, and an event-time timeout drops it once
the watermark has passed that time plus the delay, so state is bounded by
the rides seen within the delay.  Batch: the same greedy rule over each
ride's distinct arrivals, evaluated with Spark's array functions.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spokestat.operators.ordering import nulls_last, pick_first
from spokestat.schemas import LIVE_COLUMNS


def _first_per_file(live: DataFrame) -> DataFrame:
    order = []
    for c in LIVE_COLUMNS:
        if c not in ("ride_id", "file_name", "arrived_at"):
            order.extend(nulls_last(c))
    return pick_first(live, ["ride_id", "file_name", "arrived_at"], order, list(LIVE_COLUMNS))


def kept_after_dedup(live: DataFrame, delay_minutes: float = 60.0) -> DataFrame:
    """Batch form: the rows stream_dedup keeps, over the whole recorded feed."""
    candidates = _first_per_file(live.where(F.col("ride_id").isNotNull()))
    per_ride = candidates.groupBy("ride_id").agg(
        F.array_sort(F.collect_list(F.struct("arrived_at", "file_name"))).alias("arrivals"))
    delay_us = int(delay_minutes * 60_000_000)

    def step(acc, x):
        last = acc["last"]
        keep = last.isNull() | (F.unix_micros(x["arrived_at"]) - last > F.lit(delay_us))
        return F.when(keep, F.struct(F.unix_micros(x["arrived_at"]).alias("last"),
                                     F.concat(acc["kept"], F.array(x["file_name"])).alias("kept"))
                      ).otherwise(acc)

    start = F.struct(F.lit(None).cast("bigint").alias("last"),
                     F.array().cast("array<string>").alias("kept"))
    kept_files = per_ride.select("ride_id", F.explode(F.aggregate("arrivals", start, step)["kept"])
                                 .alias("file_name"))
    return candidates.join(kept_files, ["ride_id", "file_name"], "left_semi").select(*LIVE_COLUMNS)


def _greedy_state_fn(delay: dt.timedelta):
    def keep_first_arrivals(key, batches, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        last = state.get[0] if state.exists else None
        frames = [b for b in batches]
        pdf = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=list(LIVE_COLUMNS))
        sort_cols = ["arrived_at", "file_name"] + [c for c in LIVE_COLUMNS
                                                  if c not in ("ride_id", "file_name", "arrived_at")]
        pdf = pdf.sort_values(sort_cols, na_position="last", kind="mergesort")
        pdf = pdf.drop_duplicates(subset=["file_name"], keep="first")
        keep = []
        for i, arrived in enumerate(pdf["arrived_at"]):
            ts = pd.Timestamp(arrived)
            if last is None or ts - pd.Timestamp(last) > delay:
                keep.append(i)
                last = ts
        if last is not None:
            expires_ms = int((pd.Timestamp(last) + delay).timestamp() * 1000) + 1
            if expires_ms > state.getCurrentWatermarkMs():
                state.update((pd.Timestamp(last).to_pydatetime(),))
                state.setTimeoutTimestamp(expires_ms)
            elif state.exists:
                # Any later copy arrives more than the delay after it: nothing to keep.
                state.remove()
        if keep:
            yield pdf.iloc[keep][list(LIVE_COLUMNS)]
    return keep_first_arrivals


def dedup_stream(live_stream: DataFrame, delay_minutes: float = 60.0) -> DataFrame:
    """Streaming form of the rule (append output, bounded state)."""
    delay = dt.timedelta(minutes=delay_minutes)
    schema = live_stream.select(*LIVE_COLUMNS).schema
    return (live_stream.where(F.col("ride_id").isNotNull())
                       .withWatermark("arrived_at", f"{int(delay_minutes)} minutes")
                       .groupBy("ride_id")
                       .applyInPandasWithState(_greedy_state_fn(delay), schema,
                                               "last_kept timestamp", "append",
                                               GroupStateTimeout.EventTimeTimeout))


