"""Column expressions shared by the jobs.

The source reports rely on SQL-dialect arithmetic, text and date rules that differ from Spark's defaults:
integer division truncates, integer means are integers, decimal means are cut at six places, text
concatenation treats NULL as empty, and day, year and week differences count calendar boundaries. Each helper
here states one such rule and stays a built-in expression, so plans keep whole-stage code generation.
"""

from ledgerflow.functions.arith import (
    dec_mean6,
    half_up,
    int_div,
    int_mean,
    money,
    round_percent,
    trunc_percent,
)
from ledgerflow.functions.dates import day_diff, week_diff, week_index, year_diff
from ledgerflow.functions.text import concat_text, fold_key, full_name, person_name

__all__ = [
    "concat_text",
    "day_diff",
    "dec_mean6",
    "fold_key",
    "full_name",
    "half_up",
    "int_div",
    "int_mean",
    "money",
    "person_name",
    "round_percent",
    "trunc_percent",
    "week_diff",
    "week_index",
    "year_diff",
]
