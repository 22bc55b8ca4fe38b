"""Integrity audits over the travel and service-desk tables, driven by their declared specs.

Each audit scans every table once and reports violations as rows; nothing is written or dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import fold_key
from ledgerflow.operators import integrity as I
from ledgerflow.sources.tables import DESK, SPECS, TRAVEL, read_table

AUDITED = [n for n in TRAVEL] + [n for n in DESK if n != "region"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by several rows (exact repeats included) or with a NULL part, for every table."""
    return _union([I.audit_primary_key(read_table(spark, root, n), n, SPECS[n].key) for n in AUDITED])


UNIQUE_COLUMNS = [("travel_accounts", "email"), ("desk_users", "username")]


def unique_values(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing an account email or a username with another row, ignoring case and trailing spaces."""
    return _union([I.audit_unique(read_table(spark, root, t), t, c, SPECS[t].key, fold_key(F.col(c)))
                   for t, c in UNIQUE_COLUMNS])


def foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL references with no parent row, one row per (table, column, child key)."""
    frames = []
    for name, spec in SPECS.items():
        if not spec.references:
            continue
        child = read_table(spark, root, name)
        for column, (parent, parent_key) in spec.references.items():
            frames.append(I.audit_foreign_key(child, name, column, spec.key, read_table(spark, root, parent), parent_key))
    return _union(frames).distinct()


REQUEST_PARAMETERS = {
    "room_query": ("hotel_id", "on_date", "people"),
    "switch_room": ("trip_id", "target_room_id"),
    "cancel_trip": ("trip_id",),
}


def not_null(spark: SparkSession, root: str) -> DataFrame:
    """Missing required values: declared NOT NULL columns, plus the parameters each request kind needs."""
    frames = []
    for name in AUDITED:
        spec = SPECS[name]
        required: dict = {c: None for c in spec.required}
        if name == "travel_requests":
            for kind, params in REQUEST_PARAMETERS.items():
                for p in params:
                    cond = F.col("kind") == kind
                    required[p] = cond if p not in required else required[p] | cond
        frames.append(I.audit_not_null(read_table(spark, root, name), name, spec.key, required))
    return _union(frames).distinct()


def check_rules() -> dict[str, dict]:
    """Declared check rules per table; only a definite FALSE violates."""
    gender_age = {"gender": F.col("gender").isin("M", "F"), "age_not_negative": F.col("age") >= 0}
    return {
        "travel_trips": {"book_before_arrival": F.col("book_date") < F.col("arrival_date"),
                         "arrival_before_return": F.col("arrival_date") < F.col("return_date")},
        "travel_account_trips": {"luggage_not_negative": F.col("luggage") >= 0},
        "desk_employees": gender_age,
        "desk_users": gender_age,
    }


def checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a declared check rule (NULL passes), one row per (table, rule, key)."""
    return _union([I.audit_check(read_table(spark, root, t), t, SPECS[t].key, rules)
                   for t, rules in check_rules().items()]).distinct()


def lengths(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared length in characters, one row per (table, column, key)."""
    frames = [I.audit_lengths(read_table(spark, root, n), n, SPECS[n].key, SPECS[n].lengths)
              for n in AUDITED if SPECS[n].lengths]
    return _union(frames).dropDuplicates(["table", "column", "key"])


def _key_sql(key: tuple[str, ...], null_text: bool = False) -> str:
    parts = [f"coalesce(CAST({k} AS VARCHAR), 'NULL')" if null_text else f"CAST({k} AS VARCHAR)" for k in key]
    return " || '|' || ".join(parts)


def _primary_key_sql() -> str:
    parts = []
    for n in AUDITED:
        key = SPECS[n].key
        nulls = " OR ".join(f"{k} IS NULL" for k in key)
        parts.append(f"SELECT '{n}' AS \"table\", {_key_sql(key, True)} AS key, count(*) AS rows FROM {n} "
                     f"GROUP BY {', '.join(key)} HAVING count(*) > 1 OR {nulls}")
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    parts = []
    for t, c in UNIQUE_COLUMNS:
        v = f"lower(rtrim({c}))"
        parts.append(f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", CAST(id AS VARCHAR) AS key, {v} AS value FROM {t} x "
                     f"WHERE (SELECT count(*) FROM {t} y WHERE lower(rtrim(y.{c})) IS NOT DISTINCT FROM lower(rtrim(x.{c}))) > 1")
    return "\nUNION ALL\n".join(parts)


def _foreign_key_sql() -> str:
    parts = []
    for n, spec in SPECS.items():
        for c, (parent, pk) in spec.references.items():
            parts.append(f"SELECT DISTINCT '{n}' AS \"table\", '{c}' AS \"column\", {_key_sql(spec.key)} AS key FROM {n} x "
                         f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = x.{c})")
    return "\nUNION ALL\n".join(parts)


def _not_null_sql() -> str:
    parts = []
    for n in AUDITED:
        spec = SPECS[n]
        for c in spec.required:
            parts.append(f"SELECT DISTINCT '{n}' AS \"table\", '{c}' AS \"column\", {_key_sql(spec.key)} AS key FROM {n} "
                         f"WHERE {c} IS NULL")
    for kind, params in REQUEST_PARAMETERS.items():
        for p in params:
            parts.append(f"SELECT DISTINCT 'travel_requests', '{p}', CAST(seq AS VARCHAR) FROM travel_requests "
                         f"WHERE kind = '{kind}' AND {p} IS NULL")
    return "\nUNION\n".join(parts)


CHECK_RULES_SQL = {
    "travel_trips": {"book_before_arrival": "book_date < arrival_date", "arrival_before_return": "arrival_date < return_date"},
    "travel_account_trips": {"luggage_not_negative": "luggage >= 0"},
    "desk_employees": {"gender": "gender IN ('M', 'F')", "age_not_negative": "age >= 0"},
    "desk_users": {"gender": "gender IN ('M', 'F')", "age_not_negative": "age >= 0"},
}


def _check_sql() -> str:
    return "\nUNION\n".join(
        f"SELECT DISTINCT '{t}' AS \"table\", '{r}' AS rule, {_key_sql(SPECS[t].key)} AS key FROM {t} WHERE NOT ({cond})"
        for t, rules in CHECK_RULES_SQL.items() for r, cond in rules.items())


def _lengths_sql() -> str:
    return "\nUNION\n".join(
        f"SELECT DISTINCT '{n}' AS \"table\", '{c}' AS \"column\", {_key_sql(SPECS[n].key)} AS key, "
        f"CAST(length({c}) AS INTEGER) AS length FROM {n} WHERE length({c}) > {k}"
        for n in AUDITED for c, k in SPECS[n].lengths.items())


PRIMARY_KEYS_SQL = _primary_key_sql()
UNIQUE_VALUES_SQL = _unique_sql()
FOREIGN_KEYS_SQL = _foreign_key_sql()
NOT_NULL_SQL = _not_null_sql()
CHECKS_SQL = _check_sql()
LENGTHS_SQL = _lengths_sql()
