import datetime as dt
from decimal import Decimal

from ledgerflow.plans import repair


def test_only_orders_since_the_week_boundary_count(spark):
    """Made-up orders on both sides of a Saturday-to-Sunday boundary; one has no date, one line names no part."""
    days = {1: dt.date(2017, 4, 1), 2: dt.date(2017, 4, 2), 3: dt.date(2017, 4, 24), 4: None}
    tables = {
        "orders": spark.createDataFrame([(o, o % 2, day) for o, day in days.items()], "id long, job_id long, issue_date date"),
        "order_parts": spark.createDataFrame([(1, 1, 100), (2, 1, 2), (2, 2, 1), (3, 2, 3), (3, 9, 5), (4, 1, 50)], "order_id long, part_id long, quantity int"),
        "parts": spark.createDataFrame([(1, Decimal("1.50")), (2, Decimal("10.00"))], "id long, price decimal(8,2)"),
    }
    assert repair.recent_spend(tables, dt.date(2017, 4, 24), 3).first().parts_total == Decimal("43.00")
    requests = spark.createDataFrame([(1, 0), (2, 1), (3, 7), (4, 1)], "request_id long, job_id long")
    prices = {r.request_id: r.price_sum for r in repair.job_price(tables, requests).collect()}
    assert prices == {1: Decimal("13.00"), 2: Decimal("11.50"), 3: 0, 4: Decimal("11.50")}
