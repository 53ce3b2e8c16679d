"""Short stand-ins for whole rows, so that counting different rows stays small.

A distinct count keeps every different value it meets in memory until the
values are shuffled.  A row's SHA-256 digest takes 32 bytes there however wide
the row is, and two digests are equal exactly when the rows are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame, columns: Iterable[str]) -> Column:
    """A binary digest of the columns' values, where null equals only null.

    Each value is written with its length before it, so that values cannot run
    into each other.  As in grouping, 0.0 and -0.0 are one value.
    """
    parts = []
    for c in columns:
        value = F.col(c) + F.lit(0.0) if df.schema[c].dataType.typeName() in ("double", "float") else F.col(c)
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))
