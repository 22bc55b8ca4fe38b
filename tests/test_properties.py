"""Property checks of the ordered-admission operators against one-at-a-time models, under any partitioning."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators.integrity import assign_ids
from ledgerflow.operators.sequential import admit_under_quota, fold_balance

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

requests_st = st.lists(st.tuples(st.integers(0, 4), st.booleans(), st.integers(0, 3000)), min_size=1, max_size=40)


@SETTINGS
@given(reqs=requests_st, used=st.dictionaries(st.integers(0, 4), st.integers(0, 4)), quota=st.integers(1, 4),
       parts=st.integers(1, 7))
def test_quota_matches_serial_model(spark, reqs, used, quota, parts):
    rows = [(seq, k, ok) for seq, (k, ok, _) in enumerate(reqs)]
    df = spark.createDataFrame(rows, "seq int, k int, ok boolean").repartition(parts)
    u = spark.createDataFrame(list(used.items()) or [(99, 0)], "k int, used bigint")
    got = {r.seq: r._admitted for r in admit_under_quota(df, u, ["k"], [F.col("seq")], quota, F.col("ok")).collect()}
    count = dict(used)
    want = {}
    for seq, k, ok in rows:
        admit = ok and count.get(k, 0) < quota
        if admit:
            count[k] = count.get(k, 0) + 1
        want[seq] = admit
    assert got == want


@SETTINGS
@given(reqs=requests_st, parts=st.integers(1, 7))
def test_balance_fold_matches_serial_model(spark, reqs, parts):
    rows = [(seq, k, Decimal(p) / 100) for seq, (k, _, p) in enumerate(reqs)]
    df = spark.createDataFrame(rows, "event_id int, c int, price decimal(19,2)").repartition(parts)
    start = {0: Decimal("30.00"), 1: Decimal("5.00"), 2: Decimal("0.00"), 3: Decimal("12.34")}
    bal = spark.createDataFrame(list(start.items()), "c int, balance decimal(19,2)")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = {r.event_id: (r._admitted, r.balance_after)
               for r in fold_balance(df, bal, "c", ["event_id"], "price").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    current = dict(start)
    want = {}
    for seq, k, p in rows:
        b = current.get(k)
        ok = b is not None and b >= p
        if ok:
            current[k] = b - p
        want[seq] = (ok, current.get(k))
    assert got == want
    assert all(v >= 0 for v in current.values())


@SETTINGS
@given(keys=st.sets(st.integers(0, 10_000), min_size=1, max_size=60), top=st.integers(0, 500), parts=st.integers(1, 9))
def test_assign_ids_dense_and_ordered(spark, keys, top, parts):
    rows = spark.createDataFrame([(k,) for k in keys], "seq int").repartition(parts)
    existing = spark.createDataFrame([(top,)], "id bigint")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = sorted((r.seq, r.new_id) for r in assign_ids(rows, existing, "id", [F.col("seq")], "new_id").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [g[1] for g in got] == list(range(top + 1, top + 1 + len(keys)))


switch_st = st.lists(st.tuples(st.sampled_from([1, 2, 3, 9, None]), st.sampled_from([10, 11, 12, 13, 14, 99, None])),
                     min_size=1, max_size=25)
