"""Each query with DuckDB SQL beside it returns the same rows as DuckDB over the same tables."""

import os

import pytest

from spokestat.operators import (
     predictions_sql,
)
from spokestat.plans import live
from spokestat.streaming import live_sql
from tests.compare import assert_same_rows


ODD_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


LIVE_CASES = {
    "stream_features": (live.stream_features, live_sql.STREAM_FEATURES_SQL),
    "model_drift_by_feature": (live.model_drift_by_feature, predictions_sql.MODEL_DRIFT_BY_FEATURE_SQL),
    "stream_rejects": (live.stream_rejects, live_sql.STREAM_REJECTS_SQL),
    "stream_station_summary": (live.stream_station_summary, live_sql.STREAM_STATION_SUMMARY_SQL),
    "stream_accuracy_windows": (live.stream_accuracy_windows, live_sql.STREAM_ACCURACY_WINDOWS_SQL),
    "live_top_stations": (live.live_top_stations, live_sql.LIVE_TOP_STATIONS_SQL),
    "live_recent_accuracy": (live.live_recent_accuracy, live_sql.LIVE_RECENT_ACCURACY_SQL),
    "stream_late_rows": (live.stream_late_rows, live_sql.STREAM_LATE_ROWS_SQL),
    "stream_event_time_windows": (live.stream_event_time_windows, live_sql.STREAM_EVENT_TIME_WINDOWS_SQL),
}


@pytest.mark.parametrize("name", sorted(LIVE_CASES))
def test_live_matches_sql(spark, small_dir, name):
    query, sql = LIVE_CASES[name]
    assert_same_rows(query(spark, small_dir), sql, small_dir)


@pytest.mark.skipif(not os.path.isdir(ODD_DIR), reason="no odd-rows tables")
@pytest.mark.parametrize("name", sorted(LIVE_CASES))
def test_live_matches_sql_on_odd_rows(spark, name):
    query, sql = LIVE_CASES[name]
    assert_same_rows(query(spark, ODD_DIR), sql, ODD_DIR)
