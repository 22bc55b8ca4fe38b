"""Integer and decimal arithmetic with SQL-dialect semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero; NULL when the divisor is 0 or NULL."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def int_mean(values: Column) -> Column:
    """Mean of integers as a truncated integer (1 and 2 give 1); NULL when every input is NULL."""
    return int_div(F.sum(values), F.count(values))


def dec_mean6(total: Column, count: Column) -> Column:
    """A decimal mean cut (not rounded) at six places, as decimal(38,6): 0, 1, 1 give 0.666666.

    ``total`` and ``count`` are the sum and the count of the non-NULL inputs; a zero count gives NULL.
    """
    scaled = int_div(total * F.lit(1000000), count).cast("decimal(38,0)")
    return (scaled / F.lit(1000000)).cast("decimal(38,6)")


def trunc_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole truncated toward zero, as an integer."""
    return int_div(part * F.lit(100), whole)


def round_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero, for non-negative counts: 1 of 8 gives 13."""
    return int_div(part * F.lit(200) + whole, whole * F.lit(2))


def half_up(value: Column, scale: int, precision: int = 38) -> Column:
    """Round to ``scale`` places with halves away from zero, as decimal(precision, scale)."""
    return F.round(value.cast(f"decimal({precision},{max(scale, 6)})"), scale).cast(f"decimal({precision},{scale})")


def money(value: Column, precision: int = 15) -> Column:
    """A float amount held to cents as decimal(precision, 2), rounding half up."""
    return value.cast(f"decimal({precision},2)")
