"""Table changes as DataFrame transformations: append, update, delete and additive merge.

Parquet files are immutable, so each change returns the new table, which the caller writes to a new
snapshot folder. Every change is row-local or one keyed join, so it runs at the parallelism of its input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _convert_text(text: Column, dtype: T.DataType) -> Column:
    """Text to ``dtype``; values that do not parse become NULL. Runs of spaces are collapsed for non-text types."""
    if isinstance(dtype, T.StringType):
        return text
    cleaned = F.regexp_replace(F.trim(text), r"\s+", " ")
    if isinstance(dtype, T.BooleanType):
        lowered = F.lower(cleaned)
        return (F.when(lowered.isin("1", "true"), F.lit(True)).when(lowered.isin("0", "false"), F.lit(False)))
    return cleaned.try_cast(dtype)


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` (text columns, any order) to ``table``, matching columns by name and converting values.

    Columns missing from ``rows`` are NULL; a value that does not parse as its column's type becomes NULL.
    """
    present = set(rows.columns)
    converted = rows.select(*[
        (_convert_text(F.col(f.name).cast("string"), f.dataType) if f.name in present else F.lit(None))
        .cast(f.dataType).alias(f.name)
        for f in table.schema.fields
    ])
    return table.unionByName(converted)


def update_where(table: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``predicate`` is TRUE; a NULL predicate leaves the row alone.

    Assigned values are cast back to the column's type (a decimal rounds half away from zero).
    """
    hit = F.coalesce(predicate, F.lit(False))
    types = {f.name: f.dataType for f in table.schema.fields}
    return table.withColumns({c: F.when(hit, v.cast(types[c])).otherwise(F.col(c)) for c, v in assignments.items()})


def update_keyed(table: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` on rows whose ``keys`` appear in ``changes`` (one row per key); others stay as they are."""
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    j = table.join(renamed, list(keys), "left")
    types = {f.name: f.dataType for f in table.schema.fields}
    out = j.withColumns({c: F.when(F.col("_hit"), F.col(f"_new_{c}").cast(types[c])).otherwise(F.col(c)) for c in columns})
    return out.select(*table.columns)


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is TRUE; a NULL predicate keeps the row."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def upsert_add(table: DataFrame, deltas: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add each key's summed delta to ``column`` of the row with that key, or insert the key with the delta.

    Deltas are summed per key first (a map-side partial aggregate), then merged in one full outer join.
    Keys only in ``table`` keep their value, NULL included. A NULL key matches a NULL key.
    """
    dtype = table.schema[column].dataType
    named = {k: f"_key_{k}" for k in keys}
    summed = deltas.groupBy(*keys).agg(F.sum(column).alias("_delta")).withColumnsRenamed(named)
    j = table.join(summed, [F.col(k).eqNullSafe(F.col(n)) for k, n in named.items()], "full")
    merged = F.when(F.col("_delta").isNull(), F.col(column)).otherwise(F.coalesce(F.col(column), F.lit(0)) + F.col("_delta"))
    values = {column: merged.cast(dtype)} | {k: F.coalesce(k, n) for k, n in named.items()}
    return j.select(*(values.get(c, F.col(c)).alias(c) for c in table.columns))


def change_set(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The rows whose ``columns`` differ between two snapshots, as (keys..., before struct, after struct).

    Inserted rows have a NULL ``before`` and deleted rows a NULL ``after``. Values are compared NULL-safely.
    This is the input a change job reads, the set-based form of a trigger's old and new row images.
    """
    b = before.select(*keys, F.struct(*columns).alias("before"))
    a = after.select(*keys, F.struct(*columns).alias("after"))
    j = b.join(a, list(keys), "full")
    return j.where(~F.col("before").eqNullSafe(F.col("after")))


def update_with_changes(table: DataFrame, keys: Sequence[str], predicate: Column,
                        assignments: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """``update_where`` that also returns the change set of the rows it changed."""
    updated = update_where(table, predicate, assignments)
    return updated, change_set(table, updated, keys, list(assignments))
