"""Table-scale integrity checks and insert helpers derived from declared table rules.

Audits return violations as rows (table, rule or column, key) instead of failing a write, so a load can
quarantine the offending rows and publish the rest. Each audit is one scan plus, where it must compare
rows, one aggregate or anti-join keyed on the checked columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_text(columns: Sequence[str], null_text: str | None = None) -> Column:
    """A row key as text: decimal digits, parts joined by '|'; NULL parts as ``null_text`` when given."""
    parts = [F.col(c).cast("string") for c in columns]
    if null_text is not None:
        parts = [F.coalesce(p, F.lit(null_text)) for p in parts]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def audit_primary_key(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, or with a NULL part: (table, key, rows)."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    bad = counts.where((F.col("rows") > 1) | F.greatest(*[F.col(k).isNull() for k in key], F.lit(False)))
    return bad.select(F.lit(table).alias("table"), key_text(key, "NULL").alias("key"), F.col("rows").cast("bigint"))


def audit_unique(df: DataFrame, table: str, column: str, key: Sequence[str], compare: Column | None = None) -> DataFrame:
    """Rows whose (compared) value is shared with another row: (table, column, key, value).

    Two NULLs count as equal, as a unique constraint in the source dialect treats them.
    """
    value = compare if compare is not None else F.col(column)
    tagged = df.select(*key, value.alias("value"))
    dup = tagged.groupBy("value").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    hit = tagged.join(dup, tagged["value"].eqNullSafe(dup["value"]), "left_semi")
    return hit.select(F.lit(table).alias("table"), F.lit(column).alias("column"), key_text(key).alias("key"), "value")


def audit_foreign_key(child: DataFrame, table: str, column: str, key: Sequence[str], parent: DataFrame,
                      parent_key: str) -> DataFrame:
    """Non-NULL references in ``child.column`` with no parent row: (table, column, key)."""
    parents = parent.select(F.col(parent_key).cast(child.schema[column].dataType).alias("_pk")).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("_pk"), "left_anti")
    return orphans.select(F.lit(table).alias("table"), F.lit(column).alias("column"), key_text(key).alias("key"))


def audit_not_null(df: DataFrame, table: str, key: Sequence[str], required: Mapping[str, Column | None]) -> DataFrame:
    """Missing required values, all columns in one pass: (table, column, key).

    ``required`` maps a column to the condition under which it is required (``None`` for always).
    """
    checks = [F.when(F.col(c).isNull() & (F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True)),
                     F.lit(c)) for c, cond in required.items()]
    flagged = df.select(*key, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("column"))
    return flagged.select(F.lit(table).alias("table"), "column", key_text(key).alias("key"))


def audit_check(df: DataFrame, table: str, key: Sequence[str], rules: Mapping[str, Column]) -> DataFrame:
    """Rows where a rule is definitely FALSE (NULL passes): (table, rule, key)."""
    failed = [F.when(~rule, F.lit(name)) for name, rule in rules.items()]
    flagged = df.select(*key, F.explode(F.filter(F.array(*failed), lambda x: x.isNotNull())).alias("rule"))
    return flagged.select(F.lit(table).alias("table"), "rule", key_text(key).alias("key"))


def audit_lengths(df: DataFrame, table: str, key: Sequence[str], lengths: Mapping[str, int]) -> DataFrame:
    """Text longer than its declared length in characters: (table, column, key, length)."""
    over = [F.when(F.char_length(F.col(c)) > n, F.struct(F.lit(c).alias("column"),
                                                         F.char_length(F.col(c)).alias("length")))
            for c, n in lengths.items()]
    flagged = df.select(*key, F.explode(F.filter(F.array(*over), lambda x: x.isNotNull())).alias("_v"))
    return flagged.select(F.lit(table).alias("table"), F.col("_v.column").alias("column"), key_text(key).alias("key"),
                          F.col("_v.length").cast("int").alias("length"))


def audit_parse(rows: DataFrame, table: str, key: Sequence[str], types: Mapping[str, str]) -> DataFrame:
    """Text values that do not convert to their column's type, or overflow it: (table, column, key, value).

    ``types`` maps a text column to its target type, e.g. ``decimal(8,2)`` or ``date``; a NULL is never bad.
    """
    bad = [F.when(F.col(c).isNotNull() & F.col(c).cast("string").try_cast(t).isNull(),
                  F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")))
           for c, t in types.items()]
    flagged = rows.select(*key, F.explode(F.filter(F.array(*bad), lambda x: x.isNotNull())).alias("_v"))
    return flagged.select(F.lit(table).alias("table"), F.col("_v.column").alias("column"), key_text(key).alias("key"),
                          F.col("_v.value").alias("value"))


def apply_defaults(rows: DataFrame, schema_columns: Sequence[tuple[str, str]], defaults: Mapping[str, object]) -> DataFrame:
    """Fill the columns *omitted* from ``rows`` with declared defaults; columns present keep their NULLs.

    ``schema_columns`` lists (name, type) of the target table in order; omitted columns without a default are
    NULL. This differs from ``fillna``, which would also overwrite an explicit NULL.
    """
    present = set(rows.columns)
    out = []
    for name, dtype in schema_columns:
        if name in present:
            out.append(F.col(name).cast(dtype).alias(name))
        elif name in defaults:
            out.append(F.lit(defaults[name]).cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return rows.select(*out)


def complete_inserts(inserts: DataFrame, declared: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """Complete a log of inserted rows: every declared column of the row's table is named, in declared order.

    ``inserts`` has ``target`` (the table's name) and ``cells``, a list of (name, value as text) for the columns given.
    ``declared`` maps each table to its columns and their defaults. A column that a row omits gets its default; one given as
    NULL stays NULL. Columns that aren't declared are dropped, and a row for an undeclared table gets NULL cells.
    """
    def cell(name: str, default: object) -> Column:
        given = F.get(F.filter("cells", lambda c: c["name"] == name), F.lit(0))
        return F.coalesce(given, F.struct(F.lit(name).alias("name"), F.lit(default).cast("string").alias("value")))

    complete = F.lit(None)
    for table, columns in declared.items():
        complete = F.when(F.col("target") == table, F.array(*(cell(*c) for c in columns.items()))).otherwise(complete)
    return inserts.withColumn("cells", complete)


def assign_ids(rows: DataFrame, existing: DataFrame, id_col: str, order: Sequence[Column], new_col: str) -> DataFrame:
    """Give ``rows`` consecutive ids after the largest ``existing.id_col``, following ``order`` (a unique order).

    The rows are range-partitioned and sorted by ``order``; each partition numbers its rows locally and adds
    the count of all earlier partitions, taken from a table with one row per partition. No step moves all rows
    into one task. The order must be total (include a unique column) for the ids to be reproducible.

    The locally numbered rows are turned into one checkpointed dataset (in the session's checkpoint folder)
    before the partition counts are taken, so the counts and the rows come from one fixed numbering, whatever
    a retry or adaptive re-planning would otherwise do to the partitioning. The checkpoint is lazy: it is
    written by the first job that needs the ids.
    """
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    local = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    local = local.checkpoint(eager=False)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    offsets = offsets.join(F.broadcast(base), on=F.lit(True)).select("_part", "_offset", "_base")
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(new_col, F.col("_base") + F.col("_offset") + F.col("_pos") + F.lit(1)).drop(
        "_part", "_pos", "_offset", "_base")
