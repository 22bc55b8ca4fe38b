"""Hand-built cases for the dialect rules and plan patterns, including NULLs and ties."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions import dec_mean6, int_div, int_mean, person_name, round_percent, trunc_percent, week_diff
from ledgerflow.operators.changes import append_rows, delete_where, update_where, upsert_add
from ledgerflow.operators.integrity import apply_defaults, assign_ids, complete_inserts
from ledgerflow.operators.joins import not_in
from ledgerflow.operators.ranking import argmax_per_group, global_dense_rank, top_values_per_group
from ledgerflow.operators.sequential import admit_under_quota, fold_balance


def test_integer_rules(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (1, 8), (1, 150), (5, 0)], "a int, b int")
    got = df.select(int_div(F.col("a"), F.col("b")).alias("d"), trunc_percent(F.col("a"), F.col("b")).alias("t")).collect()
    assert [tuple(r) for r in got] == [(3, 350), (-3, -350), (0, 12), (0, 0), (None, None)]
    counts = df.where("a >= 0").select(round_percent(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in counts] == [350, 13, 1, None]
    means = spark.createDataFrame([(1,), (2,), (None,)], "x int").agg(int_mean(F.col("x"))).first()[0]
    assert means == 1


def test_decimal_mean_cut_at_six_places(spark):
    df = spark.createDataFrame([(Decimal("0"),), (Decimal("1"),), (Decimal("1"),), (None,)], "r decimal(4,2)")
    got = df.agg(dec_mean6(F.sum("r"), F.count("r")).alias("m")).first().m
    assert got == Decimal("0.666666")
    empty = spark.createDataFrame([(None,)], "r decimal(4,2)").agg(dec_mean6(F.sum("r"), F.count("r"))).first()[0]
    assert empty is None


def test_week_and_name_rules(spark):
    df = spark.createDataFrame([(dt.date(2017, 4, 2),), (dt.date(2017, 4, 1),), (dt.date(2017, 4, 22),)], "d date")
    got = [r[0] for r in df.select(week_diff(F.col("d"), F.lit(dt.date(2017, 4, 24)))).collect()]
    assert got == [3, 4, 1]
    names = spark.createDataFrame([(None, "Ka"), ("Al", None)], "f string, l string")
    assert [r[0] for r in names.select(person_name(F.col("f"), F.col("l"))).collect()] == [" Ka", "Al "]


def test_not_in_is_empty_when_the_list_has_null(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    right = spark.createDataFrame([(1,)], "k int")
    assert [r.id for r in not_in(left, "id", right, "k").collect()] == [2]
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    assert not_in(left, "id", with_null, "k").count() == 0
    empty = spark.createDataFrame([], "k int")
    assert not_in(left, "id", empty, "k").count() == 3


def test_ties_ranks_and_argmax(spark):
    df = spark.createDataFrame([("a", 9), ("a", 9), ("a", 7), ("a", 5), (None, 3), (None, 3), ("b", None)], "g string, v int")
    kept = sorted(((r.g or ""), r.v) for r in top_values_per_group(df, ["g"], "v", 2).collect())
    assert kept == [("", 3), ("", 3), ("a", 7), ("a", 9), ("a", 9)]
    ranked = sorted((r.v, r.rank) for r in global_dense_rank(df.where("v IS NOT NULL"), "v").collect())
    assert ranked == [(3, 4), (3, 4), (5, 3), (7, 2), (9, 1), (9, 1)]
    picks = spark.createDataFrame([("x", 2, 5), ("x", 2, 3), ("x", 1, 1)], "g string, n int, id int")
    best = argmax_per_group(picks, ["g"], [F.col("n"), -F.col("id")], ["id", "n"]).first()
    assert (best.id, best.n) == (3, 2)


def test_table_changes(spark):
    rooms = spark.createDataFrame([(1, Decimal("10.25"), 5), (2, Decimal("10.25"), None), (3, Decimal("1.00"), 6)],
                                  "id bigint, price decimal(15,2), hotel_id bigint")
    up = update_where(rooms, F.col("hotel_id").isin(5, 7, 9), {"price": F.col("price") * F.lit(Decimal("1.14"))})
    assert [r.price for r in up.orderBy("id").collect()] == [Decimal("11.69"), Decimal("10.25"), Decimal("1.00")]
    assert up.schema == rooms.schema
    assert delete_where(rooms, F.col("hotel_id") == 5).count() == 2
    table = spark.createDataFrame([(1, 1, 2), (1, 2, 3)], "e bigint, s bigint, n bigint")
    deltas = spark.createDataFrame([(1, 2, 1), (1, 2, 4), (2, 1, 1)], "e bigint, s bigint, n bigint")
    merged = sorted(tuple(r) for r in upsert_add(table, deltas, ["e", "s"], "n").collect())
    assert merged == [(1, 1, 2), (1, 2, 8), (2, 1, 1)]


def test_append_rows_converts_text(spark):
    base = spark.createDataFrame([(1, dt.datetime(2017, 1, 1, 8, 0), True)], "id bigint, at timestamp_ntz, ok boolean")
    # made-up incoming text rows for the test, one deliberately unparseable
    rows = spark.createDataFrame([("1", "2018-02-03  04:05:06", "2"), ("0", "not a time", "3"), (None, None, None)],
                                 "ok string, at string, id string")
    got = sorted(append_rows(base, rows).collect(), key=lambda r: (r.id is None, r.id))
    assert got[1].at == dt.datetime(2018, 2, 3, 4, 5, 6) and got[1].ok is True
    assert got[2].at is None and got[2].ok is False
    assert got[3].id is None and got[3].at is None


def test_omitted_cells_get_defaults(spark):
    given = [
        (1, "orders", [("delivered", None), ("job_id", "7")]), (2, "orders", [("issue_date", "2020-01-02")]), (3, "orders", None),
        (4, "parts", [("price", "1.50"), ("other", "x")]), (5, "unknown", [("a", "b")]), (6, None, []),
    ]
    rows = spark.createDataFrame(given, "seq int, target string, cells array<struct<name string, value string>>")
    declared = {"orders": {"job_id": None, "issue_date": None, "delivered": False}, "parts": {"price": None, "stock_qty": 0}}
    got = {r.seq: r.cells and {c.name: c.value for c in r.cells} for r in complete_inserts(rows, declared).collect()}
    omitted = {"job_id": None, "issue_date": None, "delivered": "false"}
    assert got == {1: omitted | {"job_id": "7", "delivered": None}, 2: omitted | {"issue_date": "2020-01-02"}, 3: omitted,
                   4: {"price": "1.50", "stock_qty": "0"}, 5: None, 6: None}


def test_apply_defaults_keeps_explicit_null(spark):
    rows = spark.createDataFrame([(1, None)], "id bigint, mechanic_id bigint")
    out = apply_defaults(rows, [("id", "bigint"), ("status", "string"), ("mechanic_id", "bigint"), ("delivered", "boolean")],
                         {"status": "Pending", "mechanic_id": 9, "delivered": False}).first()
    assert (out.status, out.mechanic_id, out.delivered) == ("Pending", None, False)


def test_assign_ids_dense_under_any_partitioning(spark):
    rows = spark.range(0, 1000, 7).withColumn("seq", F.col("id") * 3).drop("id").repartition(13)
    existing = spark.createDataFrame([(40,), (41,)], "id bigint")
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        got = sorted((r.seq, r.new_id) for r in assign_ids(rows, existing, "id", [F.col("seq")], "new_id").collect())
        assert [g[1] for g in got] == list(range(42, 42 + len(got)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_quota_and_balance(spark):
    reqs = spark.createDataFrame([(1, 10, True), (2, 10, False), (3, 10, True), (4, 10, True), (5, 11, True)],
                                 "seq int, k int, ok boolean")
    used = spark.createDataFrame([(10, 1)], "k int, used bigint")
    got = {r.seq: r._admitted for r in admit_under_quota(reqs, used, ["k"], [F.col("seq")], 3, F.col("ok")).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}
    buys = spark.createDataFrame([(1, 7, Decimal("80")), (2, 7, Decimal("50")), (3, 7, Decimal("20")), (4, 8, Decimal("1"))],
                                 "event_id int, c int, price decimal(19,2)")
    bal = spark.createDataFrame([(7, Decimal("100"))], "c int, balance decimal(19,2)")
    out = {r.event_id: (r._admitted, r.balance_after) for r in fold_balance(buys, bal, "c", ["event_id"], "price").collect()}
    assert out == {1: (True, Decimal("20")), 2: (False, Decimal("20")), 3: (True, Decimal("0")), 4: (False, None)}


def test_change_set_and_parse_audit(spark):
    from ledgerflow.operators.changes import change_set, update_with_changes
    from ledgerflow.operators.integrity import audit_parse

    orders = spark.createDataFrame([(1, False), (2, False), (3, None)], "id bigint, delivered boolean")
    after, changes = update_with_changes(orders, ["id"], F.col("id") >= 2, {"delivered": F.lit(True)})
    got = sorted((r.id, r.before.delivered, r.after.delivered) for r in changes.collect())
    assert got == [(2, False, True), (3, None, True)]
    gone = change_set(orders, after.where("id <> 1"), ["id"], ["delivered"]).where("after IS NULL")
    assert [r.id for r in gone.collect()] == [1]
    # made-up incoming text values for the test: one overflows decimal(4,2), one is not a date
    rows = spark.createDataFrame([(1, "12.5", "2017-01-02"), (2, "123.45", "2017-13-01"), (3, None, None)],
                                 "id bigint, price string, day string")
    bad = sorted((r.key, r.column) for r in audit_parse(rows, "t", ["id"], {"price": "decimal(4,2)", "day": "date"}).collect())
    assert bad == [("2", "day"), ("2", "price")]


def test_calendar_boundaries_and_text_rules(spark):
    from ledgerflow.functions import day_diff, fold_key, full_name, year_diff

    df = spark.createDataFrame([(dt.datetime(2016, 3, 1, 23, 59), dt.datetime(2016, 3, 2, 0, 1),
                                 dt.date(1995, 12, 31), dt.date(2016, 1, 1))], "a timestamp_ntz, b timestamp_ntz, c date, d date")
    r = df.select(day_diff(F.col("b"), F.col("a")).alias("days"), year_diff(F.col("c"), F.col("d")).alias("years")).first()
    assert (r.days, r.years) == (1, 21)
    names = spark.createDataFrame([(" Ann", None, "Lee"), ("A" * 60, "B" * 20, "C" * 30)], "f string, m string, l string")
    got = [r[0] for r in names.select(full_name(F.col("f"), F.col("m"), F.col("l"))).collect()]
    assert got[0] == " Ann Lee" and len(got[1]) == 90 and got[1].startswith("A" * 60 + " " + "B" * 20 + " ")
    codes = spark.createDataFrame([("BG",), ("bg",), ("BG ",), ("GB",), (None,)], "c string")
    assert codes.where(fold_key(F.col("c")) == fold_key(F.lit("BG"))).count() == 3


def test_keyed_update_touches_only_listed_keys(spark):
    from ledgerflow.operators.changes import update_keyed

    parts = spark.createDataFrame([(1, 5, "a"), (2, 6, "b"), (3, None, "c")], "id bigint, stock int, d string")
    changes = spark.createDataFrame([(2, 9), (3, 1), (4, 7)], "id bigint, stock bigint")
    got = sorted(tuple(r) for r in update_keyed(parts, changes, ["id"], ["stock"]).collect())
    assert got == [(1, 5, "a"), (2, 9, "b"), (3, 1, "c")]
