"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(df_rows, digits: int) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df_rows)


def assert_same_rows(spark_df, duck_rows, digits: int = 6) -> None:
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(duck_rows, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} reference rows; "
            f"missing {missing}; unexpected {extra}"
        )
