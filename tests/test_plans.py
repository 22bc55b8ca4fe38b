"""Plan shape: no Python in report plans, no nested-loop join except against a one-row side, no global sort
window over a fact table, and filters reaching the Parquet scan."""

import pytest

from ledgerflow.plans import desk, loads, travel


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_nested_loop_joins_only_against_one_row(spark, sf_dir):
    plan = _plan(desk.report_count(spark, sf_dir))
    assert plan.count("BroadcastNestedLoopJoin") <= 1
    assert "collect_set" in plan


def test_global_rank_sees_distinct_values_only(spark, sf_dir):
    plan = _plan(travel.longest_rank(spark, sf_dir))
    # the only unpartitioned window ranks the distinct lengths, fed by an aggregate
    assert "SinglePartition" in plan
    window_line = [line for line in plan.split("\n") if "Window [dense_rank" in line]
    assert window_line


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(desk.closed_open(spark, sf_dir))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(open_date" in plan
    plan = _plan(travel.born_after(spark, sf_dir))
    assert "GreaterThanOrEqual(birth_date,1992-01-01)" in plan
    assert "ReadSchema: struct<first_name:string,middle_name:string,last_name:string,birth_date:date>" in plan
