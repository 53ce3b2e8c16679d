"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from spokestat.tables import TABLE_NAMES


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (ValueError, TypeError):
            return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT
                                      or x is pd.NA else x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True).values() for r in rows], columns=df.columns)


def assert_same_rows(spark_df, sql: str, base_dir: str) -> None:
    left = spark_frame(spark_df)
    right = duckdb_frame(sql, base_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = normalized_rows(left), normalized_rows(right)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
