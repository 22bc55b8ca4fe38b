"""Repair shop: mechanics, clients, jobs on car models, part orders, order lines, parts and vendors.

Tables (DataFrames in a dict):
  mechanics(id, first_name, last_name)
  clients(id, first_name, last_name)
  jobs(id, model_id, status, client_id, mechanic_id, issue_date, finish_date)
  models(id, name)
  orders(id, job_id, issue_date, delivered)
  order_parts(order_id, part_id, quantity)
  parts(id, serial_number, description, price, vendor_id, stock_qty)
  parts_needed(job_id, part_id, quantity)
  vendors(id, name)

Order lines are the fact table. Line totals are aggregated per order (and per job) before they meet jobs,
mechanics or models, so each join sees one row per order instead of one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import concat_text, fold_key, int_div, int_mean, person_name, trunc_percent, week_diff
from ledgerflow.operators.changes import upsert_add
from ledgerflow.operators.integrity import assign_ids, complete_inserts
from ledgerflow.operators.ranking import top_k

Tables = dict[str, DataFrame]
AS_OF = dt.date(2017, 4, 24)


def _mechanics(t: Tables) -> DataFrame:
    return t["mechanics"].select(F.col("id").alias("mechanic_id"),
                                 person_name(F.col("first_name"), F.col("last_name")).alias("mechanic"))


def _line_spend(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Per order: spend (price x quantity), price sum (quantity ignored) and quantity, over lines of existing parts.

    With ``orders`` (order_id), only their lines are priced.
    """
    lines = t["order_parts"] if orders is None else t["order_parts"].join(orders, "order_id", "left_semi")
    parts = t["parts"].select(F.col("id").alias("part_id"), "price")
    return (lines.join(parts, "part_id")
            .groupBy("order_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("spend"),
                                     F.sum("price").alias("price_sum"), F.sum("quantity").alias("qty")))


def mechanic_jobs(t: Tables) -> DataFrame:
    """Every mechanic with each job's status and issue date (one NULL row without jobs); sorted by id, date, job."""
    jobs = t["jobs"].select(F.col("id").alias("job_id"), "mechanic_id", "status", "issue_date")
    j = _mechanics(t).join(jobs, "mechanic_id", "left")
    return j.orderBy(F.col("mechanic_id").asc(), F.col("issue_date").asc_nulls_first(),
                     F.col("job_id").asc_nulls_first()).select("mechanic", "status", "issue_date")


def open_jobs(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """Unfinished jobs (NULL status excluded) with client and days going at ``as_of``; by days desc, client id."""
    clients = t["clients"].select(F.col("id").alias("client_id"),
                                  person_name(F.col("first_name"), F.col("last_name")).alias("client"))
    j = t["jobs"].where(F.col("status") != "Finished").join(clients, "client_id")
    out = j.select("client", F.datediff(F.lit(as_of), F.col("issue_date")).cast("int").alias("days_going"), "status",
                   "client_id")
    return out.orderBy(F.col("days_going").desc(), F.col("client_id").asc()).drop("client_id")


def mechanic_days(t: Tables) -> DataFrame:
    """Truncated mean days per mechanic over jobs with a finish date (NULL when none); by mechanic id."""
    days = F.datediff(F.col("finish_date"), F.col("issue_date"))
    per = t["jobs"].groupBy("mechanic_id").agg(int_mean(days).cast("int").alias("average_days"))
    return (_mechanics(t).join(per, "mechanic_id").orderBy("mechanic_id").select("mechanic", "average_days"))


def busiest(t: Tables, n: int = 3) -> DataFrame:
    """Top ``n`` mechanics by unfinished jobs, among those with more than one; by count desc, id."""
    per = (t["jobs"].where(F.col("status") != "Finished").groupBy("mechanic_id")
           .agg(F.count(F.lit(1)).alias("jobs")).where(F.col("jobs") > 1))
    j = _mechanics(t).join(per, "mechanic_id")
    return top_k(j, n, [F.col("jobs").desc(), F.col("mechanic_id").asc()]).select("mechanic", "jobs")


def available(t: Tables) -> DataFrame:
    """Mechanics with no Pending or In Progress job (including those with none); by mechanic id."""
    busy = t["jobs"].where(F.col("status").isin("Pending", "In Progress")).select("mechanic_id")
    return (_mechanics(t).join(busy, "mechanic_id", "left_anti").orderBy("mechanic_id")
            .select(F.col("mechanic").alias("available")))


def recent_spend(t: Tables, as_of: dt.date = AS_OF, weeks: int = 3) -> DataFrame:
    """One total of price x quantity for orders issued at most ``weeks`` week boundaries before ``as_of``."""
    orders = t["orders"].where(F.col("issue_date").isNotNull() & (week_diff(F.col("issue_date"), F.lit(as_of)) <= weeks))
    spend = _line_spend(t, orders.select(F.col("id").alias("order_id")))
    return spend.agg(F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)").alias("parts_total"))


def _spend_per_job(t: Tables, jobs: DataFrame | None = None) -> DataFrame:
    """Per job: spend and price sum of its orders' lines. With ``jobs`` (job_id), only their orders are priced."""
    orders = t["orders"].select(F.col("id").alias("order_id"), "job_id")
    if jobs is not None:
        orders = orders.join(jobs, "job_id", "left_semi")
    return (orders.join(_line_spend(t, None if jobs is None else orders.select("order_id")), "order_id")
            .groupBy("job_id").agg(F.sum("spend").alias("spend"), F.sum("price_sum").alias("price_sum")))


def job_cost(t: Tables) -> DataFrame:
    """Parts cost (price x quantity) of every finished job, 0 when none; by total desc, job id."""
    jobs = t["jobs"].where(F.col("status") == "Finished").select(F.col("id").alias("job_id"))
    j = jobs.join(_spend_per_job(t), "job_id", "left")
    return j.select("job_id", F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(38,2)").alias("total")).orderBy(
        F.col("total").desc(), F.col("job_id").asc())


def service_time(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """Truncated mean service days per model ('N days'), open jobs measured to ``as_of``; by the mean."""
    days = F.datediff(F.coalesce(F.col("finish_date"), F.lit(as_of)), F.col("issue_date"))
    per = t["jobs"].groupBy("model_id").agg(int_div(F.sum(days), F.count(F.lit(1))).alias("m"))
    models = t["models"].select(F.col("id").alias("model_id"), "name")
    j = per.join(models, "model_id")
    return j.orderBy(F.col("m").asc_nulls_first(), F.col("model_id").asc()).select(
        "model_id", "name", concat_text(F.col("m"), " days").alias("average_service_time"))


def worst_model(t: Tables) -> DataFrame:
    """The model with most jobs (lowest id on ties) with the part spend of all its jobs' orders."""
    per_model = t["jobs"].groupBy("model_id").agg(F.count(F.lit(1)).alias("times_serviced"))
    top = top_k(per_model, 1, [F.col("times_serviced").desc(), F.col("model_id").asc()])
    jobs = t["jobs"].select(F.col("id").alias("job_id"), "model_id").join(top.select("model_id"), "model_id", "left_semi")
    spend = jobs.join(_spend_per_job(t, jobs.select("job_id")), "job_id").groupBy("model_id").agg(F.sum("spend").alias("spend"))
    models = t["models"].select(F.col("id").alias("model_id"), "name")
    j = top.join(models, "model_id").join(spend, "model_id", "left")
    return j.select("name", F.col("times_serviced").cast("bigint"),
                    F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(38,2)").alias("total_parts"))


def part_shortage(t: Tables) -> DataFrame:
    """Parts that unfinished jobs need beyond stock plus ordered, with the source's need-by-line fan-out kept.

    Each need of an unfinished job pairs with every line of the job's orders (or one empty line), so per need
    the pairs add ``quantity x max(lines, 1)`` to required and the job's line quantity to ordered. Both are
    computed from one row per job, so no pairs are materialised.
    """
    per_order = t["order_parts"].groupBy("order_id").agg(F.count(F.lit(1)).alias("l"), F.sum("quantity").alias("q"))
    per_job = (t["orders"].select(F.col("id").alias("order_id"), "job_id").join(per_order, "order_id", "left")
               .groupBy("job_id").agg(F.sum(F.coalesce(F.col("l"), F.lit(1))).alias("lines"),
                                      F.sum(F.coalesce(F.col("q"), F.lit(0))).alias("ordered_q")))
    open_jobs = t["jobs"].where(F.col("status") != "Finished").select(F.col("id").alias("job_id"))
    needs = t["parts_needed"].join(open_jobs, "job_id", "left_semi").join(per_job, "job_id", "left")
    contrib = needs.select("part_id", (F.col("quantity") * F.coalesce(F.col("lines"), F.lit(1))).alias("req"),
                           F.coalesce(F.col("ordered_q"), F.lit(0)).alias("ord"))
    per_part = contrib.groupBy("part_id").agg(F.sum("req").alias("required"), F.sum("ord").alias("ordered"))
    parts = t["parts"].select(F.col("id").alias("part_id"), "description", F.col("stock_qty").alias("in_stock"))
    j = per_part.join(parts, "part_id").where(F.col("required") > F.col("in_stock") + F.col("ordered"))
    return j.orderBy("part_id").select("part_id", "description", F.col("required").cast("bigint"),
                                       F.col("in_stock").cast("int"), F.col("ordered").cast("bigint"))


def vendor_share(t: Tables) -> DataFrame:
    """Per mechanic and vendor name: part quantity and its truncated share of the mechanic's quantity.

    The share's denominator counts lines of existing parts with or without a vendor.
    """
    parts = t["parts"].select(F.col("id").alias("part_id"), "vendor_id")
    vendors = t["vendors"].select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor"))
    per_order_vendor = (t["order_parts"].join(parts, "part_id").groupBy("order_id", "vendor_id")
                        .agg(F.sum("quantity").alias("q")))
    jobs = t["jobs"].select(F.col("id").alias("job_id"), "mechanic_id")
    orders = t["orders"].select(F.col("id").alias("order_id"), "job_id")
    per_mech_vendor = (per_order_vendor.join(orders, "order_id").join(jobs, "job_id")
                       .groupBy("mechanic_id", "vendor_id").agg(F.sum("q").alias("q")))
    totals = per_mech_vendor.groupBy("mechanic_id").agg(F.sum("q").alias("total"))
    named = (per_mech_vendor.join(vendors, "vendor_id").groupBy("mechanic_id", "vendor").agg(F.sum("q").alias("quantity"))
             .join(totals, "mechanic_id").join(_mechanics(t), "mechanic_id"))
    pref = F.concat(trunc_percent(F.col("quantity"), F.col("total")).cast("string"), F.lit("%"))
    return named.orderBy(F.col("mechanic").asc_nulls_first(), F.col("quantity").desc(),
                         F.col("vendor").asc_nulls_first()).select(
        "mechanic", "vendor", F.col("quantity").cast("bigint"), pref.alias("preference"))


def job_price(t: Tables, requests: DataFrame) -> DataFrame:
    """Bulk form of the job price function: per request, the sum of part prices on its job's order lines.

    Quantity is ignored, as the source function does; unknown jobs and jobs without lines give 0.
    """
    reqs = requests.select("request_id", "job_id").dropDuplicates(["request_id"])
    per_job = _spend_per_job(t, reqs.select("job_id")).select("job_id", "price_sum")
    return reqs.join(per_job, "job_id", "left").select(
        "request_id", "job_id", F.coalesce(F.col("price_sum"), F.lit(0)).cast("decimal(18,2)").alias("price_sum"))


def restock_on_delivery(parts: DataFrame, order_parts: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Add the line quantities of orders whose ``delivered`` went from false to true to their parts' stock.

    ``before`` and ``after`` are (id, delivered) images of the changed orders.
    """
    turned = (before.select("id", F.col("delivered").alias("_was")).join(after.select("id", "delivered"), "id")
              .where(~F.coalesce(F.col("_was"), F.lit(False)) & F.coalesce(F.col("delivered"), F.lit(False)))
              .select(F.col("id").alias("order_id")))
    added = order_parts.join(turned, "order_id", "left_semi").groupBy("part_id").agg(F.sum("quantity").alias("_add"))
    j = parts.join(added, parts["id"] == added["part_id"], "left")
    return j.select(*[F.col(c) for c in parts.columns if c != "stock_qty"],
                    (F.col("stock_qty") + F.coalesce(F.col("_add"), F.lit(0))).cast("bigint").alias("stock_qty"))


#: The columns that a caller may give when inserting into each table, with their defaults.
INSERT_DEFAULTS = {
    "jobs": {"model_id": None, "status": "Pending", "client_id": None, "mechanic_id": None, "issue_date": None, "finish_date": None},
    "orders": {"job_id": None, "issue_date": None, "delivered": False},
    "parts": {"serial_number": None, "description": None, "price": None, "vendor_id": None, "stock_qty": 0},
    "parts_needed": {"job_id": None, "part_id": None, "quantity": 1},
    "order_parts": {"order_id": None, "part_id": None, "quantity": 1},
}


def fill_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """The log of inserted rows (seq, target, cells) with omitted columns filled by their defaults."""
    return complete_inserts(spark.read.parquet(f"{folder.rstrip('/')}/repair_inserts.parquet"), INSERT_DEFAULTS)


PLACE_ORDER_REASONS = ("quantity is not positive", "unknown job", "finished job", "unknown part")


def place_orders(t: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    """Place part orders (seq, job_id, serial_number, quantity) for active jobs.

    Rejects, in order: a quantity of 0 or less, an unknown job, a finished job, an unknown part serial (a serial
    naming several parts is rejected as ambiguous; case and trailing spaces don't count). Accepted quantities go to the job's undated order, created
    when the job has none (new ids follow the job's earliest request), and are added to that order's line for
    the part or inserted as a new line. Additions commute, so the whole batch is applied at once.
    """
    jobs = t["jobs"].select(F.col("id").alias("_j"), F.col("status").alias("_status"))
    parts = (t["parts"].groupBy(fold_key(F.col("serial_number")).alias("_sn"))
             .agg(F.min("id").alias("part_id"), F.count(F.lit(1)).alias("_n")))
    r = (requests.join(jobs, F.col("job_id") == F.col("_j"), "left")
         .join(parts, fold_key(F.col("serial_number")) == F.col("_sn"), "left"))
    q_bad, j_bad, done, p_bad = PLACE_ORDER_REASONS
    reason = (F.when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), F.lit(q_bad))
              .when(F.col("_j").isNull(), F.lit(j_bad))
              .when(F.coalesce(F.col("_status") == "Finished", F.lit(False)), F.lit(done))
              .when(F.col("part_id").isNull(), F.lit(p_bad))
              .when(F.col("_n") > 1, F.lit("ambiguous part serial")))
    decided = r.withColumn("reason", reason)
    outcomes = decided.select("seq", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
                              .alias("status"), "reason")
    ok = decided.where(F.col("reason").isNull())
    undated = t["orders"].where(F.col("issue_date").isNull()).groupBy("job_id").agg(F.min("id").alias("order_id"))
    need_new = (ok.groupBy("job_id").agg(F.min("seq").alias("_first"))
                .join(undated, "job_id", "left_anti"))
    created = assign_ids(need_new, t["orders"], "id", [F.col("_first"), F.col("job_id")], "order_id")
    new_orders = created.select(F.col("order_id").alias("id"), "job_id", F.lit(None).cast("date").alias("issue_date"),
                                F.lit(False).alias("delivered"))
    target = undated.unionByName(created.select("job_id", "order_id"))
    deltas = ok.join(target, "job_id").select("order_id", "part_id", "quantity")
    orders = t["orders"].unionByName(new_orders.select(*[F.col(c).cast(t["orders"].schema[c].dataType)
                                                         for c in t["orders"].columns]))
    lines = upsert_add(t["order_parts"], deltas.select(*[F.col(c).cast(t["order_parts"].schema[c].dataType)
                                                         for c in t["order_parts"].columns]),
                       ["order_id", "part_id"], "quantity")
    return {"outcomes": outcomes, "orders": orders, "order_parts": lines}
