"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(sf_dir: str, sql: str, setup: str | None = None):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if setup:
        con.execute(setup)
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v.to_integral_value() else v.normalize())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v).normalize())
    if isinstance(v, float):
        return ("n", Decimal(repr(v)).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    return ("s", v)


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def assert_same(df, expected_rows, min_rows: int = 1):
    got = rows_of(df)
    want = Counter(tuple(_norm(v) for v in r) for r in expected_rows)
    assert sum(want.values()) >= min_rows, "the statement returned too few rows to prove anything"
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
