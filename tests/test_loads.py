"""The load jobs against a row-by-row model of the declared rules."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import loads
from ledgerflow.sources.tables import SPECS


def _rows(root, name):
    t = pq.read_table(os.path.join(root, f"{name}.parquet"))
    cols = [f.name for f in SPECS[name].schema.fields]
    return list({tuple(r[c] for c in cols) for r in t.to_pylist()}), cols


def _fold(v):
    return None if v is None else v.lower().rstrip(" ")


def _model(root, names):
    data = {n: _rows(root, n) for n in names}
    out = Counter()
    for n in names:
        rows, cols = data[n]
        spec = SPECS[n]
        idx = {c: i for i, c in enumerate(cols)}
        key = lambda r: "|".join(str(r[idx[k]]) for k in spec.key)
        copies = Counter(key(r) for r in rows)
        parents = {c: {r[data[p][1].index(pk)] for r in data[p][0]} for c, (p, pk) in spec.references.items()}
        lowest = {}
        uniq = {"travel_accounts": "email", "desk_users": "username"}.get(n)
        if uniq:
            for r in rows:
                f = _fold(r[idx[uniq]])
                lowest[f] = min(lowest.get(f, r[idx["id"]]), r[idx["id"]])
        for r in rows:
            k = key(r)
            get = lambda c: r[idx[c]]
            if copies[k] > 1:
                out[(n, "primary_key", k)] += 1
            if any(get(c) is not None and get(c) not in parents[c] for c in spec.references):
                out[(n, "foreign_key", k)] += 1
            if uniq and get(uniq) is not None and get("id") > lowest[_fold(get(uniq))]:
                out[(n, "unique_" + uniq, k)] += 1
            bad = False
            if n == "travel_trips":
                a, b, ret = get("arrival_date"), get("book_date"), get("return_date")
                bad = (b is not None and a is not None and b >= a) or (a is not None and ret is not None and a >= ret)
            elif n == "travel_account_trips":
                bad = get("luggage") is not None and get("luggage") < 0
            elif n in ("desk_employees", "desk_users"):
                bad = (get("gender") is not None and get("gender") not in ("M", "F")) or (
                    get("age") is not None and get("age") < 0)
            if bad:
                out[(n, "check", k)] += 1
            if any(get(c) is not None and len(get(c)) > m for c, m in spec.lengths.items()):
                out[(n, "length", k)] += 1
    return out


@pytest.mark.parametrize("size", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("domain", ["travel", "desk"])
def test_quarantine_matches_rule_model(spark, data_root, size, domain):
    root = f"{data_root}/{size}"
    job = loads.travel_quarantine if domain == "travel" else loads.desk_quarantine
    names = loads.TRAVEL_TABLES if domain == "travel" else loads.DESK_TABLES
    got = Counter((r.table, r.rule, r.key) for r in job(spark, root).collect())
    want = _model(root, names)
    assert got == want
    assert sum(want.values()) > 0


def test_load_publishes_clean_tables(spark, data_root, out_dir):
    root = f"{data_root}/odd"
    paths = loads.load(spark, "travel", root, out_dir)
    bad = {(r.table, r.key) for r in spark.read.parquet(paths["_quarantine"]).collect()}
    for n in loads.TRAVEL_TABLES:
        clean = spark.read.parquet(paths[n])
        rows, cols = _rows(root, n)
        key = SPECS[n].key
        expect = [r for r in rows if (n, "|".join(str(r[cols.index(k)]) for k in key)) not in bad]
        assert clean.count() == len(expect)
        assert clean.schema == SPECS[n].schema or [f.name for f in clean.schema] == cols
