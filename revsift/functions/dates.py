"""Calendar expressions that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def utc_quarter(ts: str) -> Column:
    """The first day of a timestamp's UTC calendar quarter."""
    return F.trunc(utc_day(ts), "quarter")


def utc_month(ts: str) -> Column:
    """The first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_day(ts), "month")
