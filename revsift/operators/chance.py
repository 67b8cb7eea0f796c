"""How likely chance alone explains a count."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_CHUNK = 4096


def _weights(first: int, last: int, drawn: int, marked: int, total: int):
    """The counts from ``first`` towards ``last`` and their chances relative to that of ``first``, in
    arrays, until the chances vanish."""
    step, others, weight = (1 if last >= first else -1), total - marked - drawn, 1.0
    while (last - first) * step >= 0 and weight > 0:
        at = first + step * np.arange(min(_CHUNK, abs(last - first) + 1), dtype=np.float64)
        if step > 0:
            change = (marked - at) * (drawn - at) / ((at + 1) * (others + at + 1))
        else:
            change = at * (others + at) / ((marked - at + 1) * (drawn - at + 1))
        weights = weight * np.cumprod(np.concatenate([[1.0], change]))
        yield at, weights[:-1]
        first, weight = first + step * len(at), float(weights[-1])


def at_least(found: int, drawn: int, marked: int, total: int) -> float:
    """The chance of ``found`` or more marked items among ``drawn`` ones, taken without
    replacement from ``total`` items of which ``marked`` are marked.

    Chances are added up relative to the likeliest count, outwards until they vanish, so large
    numbers cost neither precision nor more than some multiples of the standard deviation.
    """
    lowest, highest = max(0, drawn + marked - total), min(drawn, marked)
    if found <= lowest:
        return 1.0
    likeliest = min(highest, max(lowest, (drawn + 1) * (marked + 1) // (total + 2)))
    everything = tail = 0.0
    for last in {lowest, highest}:
        for at, weights in _weights(likeliest, last, drawn, marked, total):
            # Both directions start at the likeliest count; half of its weight goes to each.
            weights = np.where((at == likeliest) & (lowest < highest), weights / 2, weights)
            everything += weights.sum()
            tail += weights[at >= found].sum()
    return float(min(1.0, tail / everything))


@pandas_udf(DoubleType())
def chance_of_at_least(found: pd.Series, drawn: pd.Series, marked: pd.Series, total: pd.Series) -> pd.Series:
    """:func:`at_least` for columns of whole numbers."""
    rows = zip(found, drawn, marked, total, strict=True)
    return pd.Series([at_least(*map(int, row)) for row in rows], dtype="float64")
