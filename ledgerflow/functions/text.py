"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_text(*parts: Column | str) -> Column:
    """Concatenate with NULL read as empty text; literal separators are kept."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat_ws("", *cols)


def person_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, NULL parts as empty: (NULL, 'Ka') gives ' Ka'."""
    return concat_text(first, " ", last)


def full_name(first: Column, middle: Column, last: Column, limit: int = 90) -> Column:
    """First, middle (with its space, when present) and last name, cut to ``limit`` characters."""
    middle_part = F.when(middle.isNotNull(), F.concat(middle, F.lit(" "))).otherwise(F.lit(""))
    return F.substring(concat_text(first, " ", middle_part, last), 1, limit)


def fold_key(text: Column) -> Column:
    """Comparison form of text under a case-insensitive, trailing-space-insensitive collation."""
    return F.lower(F.rtrim(text))
