"""Jobs that write new tables, on small invented ones: all tables read back, and a write that is stopped half-way."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from ledgerflow.plans import jobs


@pytest.fixture()
def source(spark, out_dir):
    tables = {
        "tickets": ("id long, customer_id long, flight_id long, price decimal(19,2), class string, seat string", [(7, 1, 1, Decimal(5), "First", "1A")]),
        "bank_accounts": ("customer_id long, balance decimal(19,2)", [(1, Decimal(100)), (2, Decimal(10))]),
        "customers": ("id long", [(1,), (2,)]),
        "products": ("id long, name string", [(1, "bun"), (2, "pie")]),
        "feedbacks": ("product_id long, customer_id long, rate decimal(4,2), description string", [(1, 1, Decimal(5), "a"), (2, 1, None, "b")]),
        "products_ingredients": ("product_id long, ingredient_id long", [(1, 8), (2, 8)]),
        "parts": ("id long, stock_qty long", [(1, 4), (2, 0)]),
        "order_parts": ("order_id long, part_id long, quantity int", [(5, 1, 3), (5, 2, 1), (6, 1, 9)]),
        "vehicles": ("id long, mileage long", [(1, 100), (2, None)]),
        "counts": ("k long, n long", [(1, 10)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/{name}.parquet")
    return out_dir


def rows(spark, paths):
    return {name: sorted(map(tuple, spark.read.parquet(path).collect()), key=str) for name, path in paths.items()}


def purchases(spark):
    asked = [(1, 1, 9, Decimal(80)), (2, 1, 9, Decimal(50)), (3, 1, 9, Decimal(20)), (4, 3, 9, Decimal(1))]
    return spark.createDataFrame([(e, None, c, f, p, "Economy", None) for e, c, f, p in asked],
                                 "event_id long, ts timestamp_ntz, customer_id long, flight_id long, price decimal(19,2), class string, seat string")


def test_purchases_are_written_together(spark, source, monkeypatch):
    target, write, written = f"{source}/new", DataFrameWriter.parquet, []

    def stopped(self, path, *args, **kwargs):
        if len(written) == 2:
            self.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            write(self, path, *args, **kwargs)
            raise RuntimeError("stopped for the test")
        written.append(path)
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    names = ["outcomes", "tickets", "bank_accounts"]
    with pytest.raises(RuntimeError):
        jobs.purchase_tickets_job(spark, source, purchases(spark), target)
    assert jobs.published(spark, target, names) is None
    monkeypatch.undo()
    paths = jobs.purchase_tickets_job(spark, source, purchases(spark), target)
    assert paths == jobs.published(spark, target, names) == jobs.purchase_tickets_job(spark, source, purchases(spark), target)
    found = rows(spark, paths)
    assert [(r[0], r[1]) for r in found["outcomes"]] == [(1, "accepted"), (2, "rejected"), (3, "accepted"), (4, "rejected")]
    assert [(r[0], r[1], r[3]) for r in found["tickets"]] == [(7, 1, 5), (8, 1, 80), (9, 1, 20)]
    assert found["bank_accounts"] == [(1, 0), (2, 10)]


def test_other_jobs_write_their_tables(spark, source):
    frame = lambda schema, *given: spark.createDataFrame(list(given), schema)
    asked = frame("seq long, ts timestamp_ntz, customer_id long, product_id long, rate decimal(4,2), description string",
                  (1, None, 1, 2, None, "c"), (2, None, 1, 2, None, "d"), (3, None, 9, 2, None, "e"))
    found = rows(spark, jobs.submit_feedback_job(spark, source, asked, f"{source}/a"))
    assert [r[3] for r in found["feedbacks"]] == ["a", "b", "c"] and [r[1] for r in found["feedback_outcomes"]] == ["accepted", "rejected", "rejected"]
    found = rows(spark, jobs.cascade_delete_job(spark, source, frame("id long", (1,)), f"{source}/b"))
    assert [len(found[n]) for n in ("products", "feedbacks", "products_ingredients")] == [1, 1, 1] and found["products"] == [(2, "pie")]
    before, after = frame("id long, delivered boolean", (5, False), (6, True)), frame("id long, delivered boolean", (5, True), (6, True))
    assert rows(spark, jobs.restock_on_delivery_job(spark, source, before, after, f"{source}/c"))["parts"] == [(1, 7), (2, 1)]
    trips = frame("vehicle_id long, total_mileage int", (1, 5), (1, 6), (2, 7))
    assert rows(spark, jobs.accrue_mileage_job(spark, source, trips, f"{source}/d"))["vehicles"] == [(1, 111), (2, None)]
    assert rows(spark, jobs.upsert_add_job(spark, source, "counts", frame("k long, n long", (1, 2), (3, 4)), ["k"], "n", f"{source}/e"))["counts"] == [(1, 12), (3, 4)]
    assert rows(spark, jobs.append_rows_job(spark, source, "counts", frame("n string, k string", ("x", "2")), f"{source}/f"))["counts"] == [(1, 10), (2, None)]
