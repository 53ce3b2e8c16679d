"""Deterministic "pick one row per key" without a window.

``min(struct(...))`` is an ordinary aggregate, so Spark combines it map-side
before the shuffle: a key holding a large share of all rows is reduced in
every input task first and never gathered whole into one task, unlike a
``row_number()`` window partitioned by that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(name: str, descending: bool = False) -> list[Column]:
    """Sort-key parts ordering ``name`` ascending (or descending), nulls last."""
    c = F.col(name)
    if descending:
        return [c.isNull(), _negate(c)]
    return [c.isNull(), c]


def _negate(c: Column) -> Column:
    # Only used for numeric and timestamp columns.
    return F.when(c.isNotNull(), -c.cast("double"))


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest.

    ``order`` is a list of sort-key expressions compared left to right
    (Spark orders null before any value inside a struct; use ``nulls_last``
    to get the opposite).  The result keeps ``columns`` (default: all).
    """
    columns = list(columns or df.columns)
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    payload = F.struct(*[F.col(c) for c in columns]).alias("_row")
    best = (df.groupBy(*keys)
              .agg(F.min(F.struct(*order_fields, payload)).alias("_best")))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in columns])
