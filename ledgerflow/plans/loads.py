"""Load raw travel or service-desk tables under their declared rules: quarantine bad rows, publish clean tables.

``load(spark, domain, source_root, target_root)`` reads every table of the domain under its declared schema,
keeps one copy of rows that are exactly repeated, and checks each remaining row against the declared rules:

* ``primary_key``: the key repeats with different values (every copy is reported);
* ``foreign_key``: a non-NULL reference names no row of the parent table;
* ``unique_email`` / ``unique_username``: the value equals that of a lower id, ignoring case and trailing spaces;
* ``check``: a declared check rule is definitely FALSE;
* ``length``: text is longer than its declared length.

It writes ``_quarantine`` (table, rule, key) and one clean table per source table, holding the rows with no
violation, under ``target_root``. Outputs are written once; a re-run after a stop skips the outputs an
earlier run committed, and nothing that exists is replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import fold_key
from ledgerflow.operators.integrity import key_text
from ledgerflow.sources.tables import SPECS, read_declared

TRAVEL_TABLES = ["travel_cities", "travel_hotels", "travel_rooms", "travel_trips", "travel_accounts",
                 "travel_account_trips"]
DESK_TABLES = ["desk_status", "region", "desk_categories", "desk_employees", "desk_users", "desk_reports"]

UNIQUE_RULES = {"travel_accounts": ("email", "unique_email"), "desk_users": ("username", "unique_username")}


def _check_rule(name: str) -> Column | None:
    """The declared check rules of a table as one 'broken' condition (definitely FALSE only)."""
    if name == "travel_trips":
        return (F.col("book_date") >= F.col("arrival_date")) | (F.col("arrival_date") >= F.col("return_date"))
    if name == "travel_account_trips":
        return F.col("luggage") < 0
    if name in ("desk_employees", "desk_users"):
        return (F.col("gender").isNotNull() & ~F.col("gender").isin("M", "F")) | (F.col("age") < 0)
    return None


def _violations(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, broken rule) with the row's key text, for a de-duplicated table."""
    spec = SPECS[name]
    key = spec.key
    flags: list[Column] = []

    # primary key repeated with different values: all copies (rows are already distinct)
    tagged = df.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    flags.append(F.when(F.col("_copies") > 1, F.lit("primary_key")))

    fk_cols = []
    for column, (parent, parent_key) in spec.references.items():
        ids = tables[parent].select(F.col(parent_key).cast(df.schema[column].dataType).alias(f"_pk_{column}"),
                                    F.lit(True).alias(f"_has_{column}")).distinct()
        tagged = tagged.join(ids, F.col(column) == F.col(f"_pk_{column}"), "left").drop(f"_pk_{column}")
        fk_cols.append(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull())
    if fk_cols:
        flags.append(F.when(reduce(lambda a, b: a | b, fk_cols), F.lit("foreign_key")))

    if name in UNIQUE_RULES:
        column, rule = UNIQUE_RULES[name]
        lowest = df.groupBy(fold_key(F.col(column)).alias("_u")).agg(F.min("id").alias("_lowest"))
        tagged = tagged.join(lowest, fold_key(F.col(column)).eqNullSafe(F.col("_u")), "left")
        flags.append(F.when(F.col(column).isNotNull() & (F.col("id") > F.col("_lowest")), F.lit(rule)))

    broken = _check_rule(name)
    if broken is not None:
        flags.append(F.when(F.coalesce(broken, F.lit(False)), F.lit("check")))

    if spec.lengths:
        too_long = [F.char_length(F.col(c)) > n for c, n in spec.lengths.items()]
        flags.append(F.when(F.coalesce(reduce(lambda a, b: a | b, too_long), F.lit(False)), F.lit("length")))

    rules = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return tagged.select(F.lit(name).alias("table"), F.explode(rules).alias("rule"), key_text(key).alias("key"))


def quarantine(spark: SparkSession, tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """All violations of the (de-duplicated) ``tables`` listed in ``names``."""
    frames = [_violations(n, tables[n], tables) for n in names]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_domain(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Read tables under their declared schemas and keep one copy of exactly repeated rows."""
    return {n: read_declared(spark, root, n).distinct() for n in names}


def travel_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Violations found when loading the travel tables (table, rule, key)."""
    return quarantine(spark, read_domain(spark, root, TRAVEL_TABLES), TRAVEL_TABLES)


def desk_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Violations found when loading the service-desk tables (table, rule, key)."""
    return quarantine(spark, read_domain(spark, root, DESK_TABLES), DESK_TABLES)


def load(spark: SparkSession, domain: str, source_root: str, target_root: str) -> dict[str, str]:
    """Load one domain ('travel' or 'desk') from ``source_root`` and publish it under ``target_root``.

    The quarantine is written first and read back, so the clean tables are cut against one fixed set of
    violations (the quarantine table also cuts the lineage of the rule checks). Returns the written paths.
    """
    from ledgerflow.plans.jobs import publish

    names = TRAVEL_TABLES if domain == "travel" else DESK_TABLES
    tables = read_domain(spark, source_root, names)
    paths = publish(spark, {"_quarantine": quarantine(spark, tables, names)}, target_root)
    bad = spark.read.parquet(paths["_quarantine"]).select("table", "key").distinct()
    clean = {}
    for n in names:
        rejected = bad.where(F.col("table") == n).select(F.col("key").alias("_bad"))
        clean[n] = tables[n].join(rejected, key_text(SPECS[n].key) == F.col("_bad"), "left_anti")
    paths.update(publish(spark, clean, target_root))
    return paths


