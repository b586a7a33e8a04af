"""Calendar expressions: numeric date keys and period starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from commerce_lakehouse.functions.cleaning import col_of


def date_key(c) -> Column:
    """A date or timestamp as its ``yyyymmdd`` number; NULL stays NULL.

    The key is computed, not looked up, so it may name a day outside the calendar.
    """
    return F.date_format(col_of(c), "yyyyMMdd").cast("bigint")


def month_of_key(key) -> Column:
    """``yyyymm`` of a ``yyyymmdd`` key: the partition value of the fact tables."""
    return (col_of(key) / 100).cast("bigint")


def key_to_date(key) -> Column:
    """The day of a ``yyyymmdd`` key; keys of years before 1000 have fewer digits."""
    return F.to_date(F.lpad(col_of(key).cast("string"), 8, "0"), "yyyyMMdd")


def period_start(c, grain: str) -> Column:
    """First day of the period holding date ``c``. Weeks start on Monday."""
    d = col_of(c).cast("date")
    if grain == "day":
        return d
    if grain == "week":
        return F.date_trunc("week", d).cast("date")
    if grain in ("month", "quarter", "year"):
        return F.date_trunc(grain, d).cast("date")
    raise ValueError(f"unknown grain {grain!r}")
