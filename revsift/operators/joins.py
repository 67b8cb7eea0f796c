"""Broadcasting only what is proven small.

A side is broadcast when a bound on its row count is known before the join (the feature
width, the number of classes, the number of ranges) and that bound is within the limit;
otherwise the join falls back to Spark's shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, row_bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it can hold at most ``row_bound`` rows and that is
    within ``limit``; unchanged (shuffle join) otherwise."""
    return F.broadcast(df) if row_bound <= limit else df
