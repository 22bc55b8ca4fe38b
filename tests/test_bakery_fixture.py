"""Bakery jobs on a small hand-built set of tables where every branch has rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.plans import bakery


def _tables(spark):
    return {
        "products": spark.createDataFrame([(1, "Bread", "b"), (2, "Cake", "c"), (3, "Pie", "p"), (4, "Bun", "u")],
                                          "id bigint, name string, description string"),
        "feedbacks": spark.createDataFrame(
            [(1, 10, Decimal("9.00"), "x"), (1, 11, Decimal("6.00"), "y"), (1, 12, None, "z"), (2, 10, Decimal("4.00"), "w"),
             (3, None, Decimal("7.00"), "v")],
            "product_id bigint, customer_id bigint, rate decimal(4,2), description string"),
        "customers": spark.createDataFrame([(10, "Ann", None, 30, "F", "0000000038", 1), (11, "Bo", "Li", 20, "M", "0000000011", 2),
                                            (12, "Cy", None, 40, "M", "000000003z", 1), (13, "Di", None, 15, "F", "0000000099", 2)],
                                           "id bigint, first_name string, last_name string, age int, gender string, "
                                           "phone_number string, country_id bigint"),
        "countries": spark.createDataFrame([(1, "Greece"), (2, "Spain")], "id bigint, name string"),
        "distributors": spark.createDataFrame([(100, "D1", 1), (101, "D2", 2)], "id bigint, name string, country_id bigint"),
        # ingredient 202 names a distributor that does not exist
        "ingredients": spark.createDataFrame([(200, "Flour", 100), (201, "Sugar", 101), (202, "Salt", 999), (203, "Egg", 100)],
                                             "id bigint, name string, distributor_id bigint"),
        "products_ingredients": spark.createDataFrame([(1, 200), (1, 203), (2, 200), (2, 201), (3, 202), (3, 200), (4, 201)],
                                                      "product_id bigint, ingredient_id bigint"),
    }


def test_single_source(spark):
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    got = sorted(((r.product_name, r.product_average_rate, r.distributor_name, r.distributor_country)
                  for r in bakery.single_source(_tables(spark)).collect()), key=key)
    # Bread: only D1 (two ingredients); Pie: D1 plus an unknown distributor, which adds a NULL row; Bun: D2, unrated.
    # Cake has two distributors and is left out.
    assert got == sorted([("Bread", Decimal("7.500000"), "D1", "Greece"), ("Pie", Decimal("7.000000"), "D1", "Greece"),
                          ("Pie", Decimal("7.000000"), None, None), ("Bun", None, "D2", "Spain")], key=key)


def test_rating_labels_and_silent_customers(spark):
    t = _tables(spark)
    labels = {r.product_id: r.label for r in bakery.rating_label(t).collect()}
    assert labels == {1: "Average", 2: "Poor", 3: "Average", 4: "No rating"}
    # a feedback without a customer makes NOT IN match nothing
    assert bakery.silent_customers(t).count() == 0
    t["feedbacks"] = t["feedbacks"].where("customer_id IS NOT NULL")
    assert [r.customer_name for r in bakery.silent_customers(t).collect()] == ["Di "]


def test_customer_search_rules(spark):
    got = sorted(r.first_name for r in bakery.customer_search(_tables(spark)).collect())
    # Ann: age 30 and 'an' in the name; Bo: phone ends in 11; Cy: phone ending '3z' does not read as a number
    assert got == ["Ann"]


def test_mid_rated_supply(spark):
    got = sorted(tuple(r) for r in bakery.mid_rated_supply(_tables(spark)).collect())
    # Cake's mean is too low, Bun has no rate, and nobody known delivers Salt
    assert got == [("D1", "Egg", "Bread", Decimal("7.500000")), ("D1", "Flour", "Bread", Decimal("7.500000")),
                   ("D1", "Flour", "Pie", Decimal("7.000000"))]


def test_links_are_spread_over_many_tasks(spark):
    t = _tables(spark)
    t["ingredients"] = spark.range(2000).selectExpr("id", "concat('i', id) AS name", "100L AS distributor_id")
    t["products_ingredients"] = spark.range(4000).selectExpr("id % 2 + 1 AS product_id", "id div 2 AS ingredient_id")
    per_task = [r["count"] for r in bakery._rated_chain(t).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 4000 and max(per_task) < 100
