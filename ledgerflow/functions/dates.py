"""Calendar differences that count boundaries crossed, as the source dialect does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_diff(end: Column, start: Column) -> Column:
    """Days from ``start`` to ``end`` counting midnights: 23:59 to 00:01 the next day is 1."""
    return F.datediff(end, start)


def year_diff(start: Column, end: Column) -> Column:
    """Years from ``start`` to ``end`` counting New Years: 1995-12-31 to 2016-01-01 is 21."""
    return F.year(end) - F.year(start)


def week_index(day: Column) -> Column:
    """Number of the Sunday-started week holding ``day`` (1970-01-01 was a Thursday)."""
    return F.floor((F.unix_date(day.cast("date")) + F.lit(4)) / F.lit(7)).cast("bigint")


def week_diff(start: Column, end: Column) -> Column:
    """Saturday-to-Sunday boundaries crossed from ``start`` to ``end``: Saturday to Monday is 1."""
    return week_index(end) - week_index(start)
