"""Assigning the reports that nobody handles, each to the least busy employee of the responsible department.

Taken one at a time, a report goes to the employee with the fewest open reports, the lowest id on a tie. The same follows without a
loop: an employee with 3 open reports offers the places (3, id), (4, id), (5, id) and so on, and a department's first waiting report takes
its lowest place, the second the next, and so on. A department has few levels, so running sums over them tell how high
places are needed. Waiting reports and places are then numbered by range sorts and joined by number; no department passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.changes import update_keyed
from ledgerflow.operators.integrity import assign_ids
from ledgerflow.plans.desk import unique_reports
from ledgerflow.sources.tables import read_table

#: Places of one employee are made in runs of this many.
RUN = 10_000


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``nth``, from 1 within each department."""
    rows = assign_ids(rows, rows.where(F.lit(False)), "department_id", [F.col("department_id"), *order], "number")
    first = rows.groupBy("department_id").agg(F.min("number").alias("first"))
    return rows.join(first, "department_id").withColumn("nth", F.col("number") - F.col("first") + 1).drop("number", "first")


def assign(reports: DataFrame, categories: DataFrame, employees: DataFrame) -> DataFrame:
    """(report_id, employee_id) for every report with neither a close date nor an employee, by ``open_date``, then id.

    ``reports`` has one row per id. The employee is NULL where the category is unknown or has no department, or the department has nobody.
    """
    opened = reports.where(F.col("close_date").isNull())
    handled = opened.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.count("*").alias("load"))
    staff = (employees.select(F.col("id").alias("employee_id"), "department_id").where(F.col("department_id").isNotNull())
             .join(handled, "employee_id", "left").withColumn("load", F.coalesce("load", F.lit(0))))
    owners = categories.select(F.col("id").alias("category_id"), "department_id")
    waiting = (opened.where(F.col("employee_id").isNull()).select(F.col("id").alias("report_id"), "category_id", "open_date")
               .join(owners, "category_id", "left"))

    # With n employees of `busy` reports in all, `wanted` more fill the levels below (wanted + busy) / n. More employees than those
    # below the level only raise that figure, so the lowest one over all loads is right.
    wanted = waiting.groupBy("department_id").agg(F.count("*").alias("wanted"))
    below = Window.partitionBy("department_id").orderBy("load")
    loads = staff.groupBy("department_id", "load").agg(F.count("*").alias("staff")).select(
        "department_id", F.sum("staff").over(below).alias("n"), F.sum(F.col("staff") * F.col("load")).over(below).alias("busy"))
    top = loads.join(wanted, "department_id").groupBy("department_id").agg(
        F.min(F.ceil((F.col("wanted") + F.col("busy")) / F.col("n"))).cast("long").alias("top"))

    offers = staff.join(top, "department_id").where(F.col("load") < F.col("top"))
    runs = offers.withColumn("start", F.explode(F.sequence("load", F.col("top") - 1, F.lit(RUN).cast("long"))))
    places = runs.select("department_id", "employee_id", F.explode(
        F.sequence("start", F.least(F.col("start") + RUN, F.col("top")) - 1)).alias("level"))
    places = _numbered(places, [F.col("level"), F.col("employee_id")]).select("department_id", "nth", "employee_id")
    known = waiting.where(F.col("department_id").isNotNull())
    queue = _numbered(known.select("department_id", "report_id", "open_date"), [F.col("open_date"), F.col("report_id")])
    assigned = queue.join(places, ["department_id", "nth"], "left").select("report_id", "employee_id")
    return assigned.unionByName(waiting.where(F.col("department_id").isNull()).select("report_id", F.lit(None).cast("long").alias("employee_id")))


def assign_reports(spark: SparkSession, root: str) -> DataFrame:
    """The employee for every waiting report of the desk tables."""
    reports = unique_reports(read_table(spark, root, "desk_reports"), "category_id", "open_date", "close_date", "employee_id")
    return assign(reports, read_table(spark, root, "desk_categories"), read_table(spark, root, "desk_employees"))


def with_assigned(reports: DataFrame, assigned: DataFrame) -> DataFrame:
    """The reports with their new employees."""
    return update_keyed(reports, assigned.withColumnRenamed("report_id", "id"), ["id"], ["employee_id"])
