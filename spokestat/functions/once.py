"""Evaluating costly per-row expressions exactly once.

When a filter refers to a column computed by a projection, Catalyst pushes
the filter below the projection and substitutes the column's expression, so
an expensive expression (the mixed-layout time parser) is evaluated both in
the filter and in the projection.  Producing such columns through a
one-element ``inline`` generator keeps them as generator outputs, which
filters cannot be pushed through: each is computed once per row, still
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df.withColumns(columns)``, with each new column evaluated once per row."""
    kept = [c for c in df.columns if c not in columns]
    generated = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()])))
    return df.select(*kept, generated).select(*df.columns, *[c for c in columns if c not in df.columns])
