"""Report assignment against a replay that takes one report at a time, on invented reports."""

import random
from collections import Counter
from datetime import datetime

import pytest

from ledgerflow.plans import report_assignment
from ledgerflow.plans.desk import unique_reports


def replay(reports, categories, employees):
    reports = {r[0]: r for r in reports}
    load = Counter(r[4] for r in reports.values() if r[3] is None and r[4] is not None)
    department, out = dict(categories), {}
    for report, category, *_ in sorted((r for r in reports.values() if r[3] is None and r[4] is None), key=lambda r: (r[2], r[0])):
        owner = department.get(category)
        staff = [e for e, d in employees if d == owner and owner is not None]
        out[report] = min(staff, key=lambda e: (load[e], e), default=None)
        load[out[report]] += 1
    return out


@pytest.mark.parametrize("seed,n,run", [(1, 0, 3), (2, 40, 1), (3, 400, 3), (4, 400, 10_000)])
def test_assignment_equals_a_replay(spark, monkeypatch, seed, n, run):
    monkeypatch.setattr(report_assignment, "RUN", run)
    rng = random.Random(seed)
    categories = [(c, rng.choice([None, 1, 1, 2, 3, 4])) for c in range(12)]
    employees = [(e, rng.choice([1, 1, 1, 2, 3])) for e in rng.sample(range(100), 14)]
    staff = [e for e, _ in employees]
    reports = [(i, rng.choice([0, 1, *range(14)]), datetime(2018, 1, rng.randint(1, 9)), rng.choice([None, None, datetime(2019, 1, 1)]),
                rng.choice([None, None, 999, staff[0], *staff])) for i in range(n)]
    table = spark.createDataFrame(reports + reports[:5], "id long, category_id long, open_date timestamp_ntz, close_date timestamp_ntz, employee_id long")
    found = report_assignment.assign(
        unique_reports(table, "category_id", "open_date", "close_date", "employee_id"),
        spark.createDataFrame(categories, "id long, department_id long"), spark.createDataFrame(employees, "id long, department_id long")).collect()
    want = replay(reports, categories, employees)
    assert len(found) == len(want) and {r.report_id: r.employee_id for r in found} == want


def test_given_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        rows = {n: [tuple(r) for r in spark.read.parquet(f"{data_root}/{name}/desk_{n}.parquet").select(*c).collect()] for n, c in {
            "reports": ["id", "category_id", "open_date", "close_date", "employee_id"], "categories": ["id", "department_id"], "employees": ["id", "department_id"]}.items()}
        found = report_assignment.assign_reports(spark, f"{data_root}/{name}").collect()
        want = replay(rows["reports"], rows["categories"], rows["employees"])
        assert len(found) == len(want) and {r.report_id: r.employee_id for r in found} == want
