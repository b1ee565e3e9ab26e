"""Scalar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def store_name(city: str | Column = "city", store_nbr: str | Column = "store_nbr") -> Column:
    """City, one space and the store number as decimal text, e.g. ``Quito 1``."""
    return F.concat(_col(city), F.lit(" "), _col(store_nbr).cast("string"))


def format_percent(ratio: str | Column) -> Column:
    """A ratio as a whole percent with halves rounded to even: 0.125 gives ``12%``, 0.375 ``38%``."""
    return F.concat(F.bround(_col(ratio) * 100, 0).cast("long").cast("string"), F.lit("%"))


def month_start(date: str | Column = "date") -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(date), "month")


def week_start(date: str | Column = "date") -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(date)).cast("date")


def future_dates(last_date: str | Column, steps: int = 30) -> Column:
    """Array of (step, date) structs for the ``steps`` calendar days after ``last_date``."""
    d = _col(last_date)
    return F.transform(
        F.sequence(F.lit(1), F.lit(steps)),
        lambda s: F.struct(s.alias("step"), F.date_add(d, s).alias("date")),
    )
