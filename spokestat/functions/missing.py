"""Missing-value tokens in delivered text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestat.schemas import MISSING_TOKENS


def null_if_missing(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The value, or null when it equals one of ``tokens`` exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)


def null_missing_tokens(df: DataFrame, columns: Iterable[str],
                        tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens by null in the given string columns."""
    tokens = tuple(tokens)
    return df.withColumns({c: null_if_missing(c, tokens) for c in columns})
