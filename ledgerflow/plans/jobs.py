"""Job entry points: read tables from a source folder, run one job, publish its outputs to a target folder.

Each output is written once to ``<target>/<name>.parquet``. When all outputs of a job are there, one commit record names their folders, and
``published`` finds them through it, so that readers see all new tables of a job or none. A job that was stopped is run again: outputs
already written are kept, and one that was stopped half-way stays as it is while its rows go to ``<name>-2.parquet`` and so on.
Every job is a deterministic function of its inputs, so the kept and the fresh outputs agree. Inputs are
never modified: a job's new snapshot of a table goes to the target folder, next to its outcome table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import changes
from ledgerflow.plans import account_merge, air, bakery, desk, overbooking, rental, repair, report_assignment, table_changes, travel_requests
from ledgerflow.session import stored
from ledgerflow.sources.tables import read_table, read_tables, table_path


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet write to ``path`` finished (its commit marker exists)."""
    return _exists(spark, f"{path}/_SUCCESS")


def _record(target: str, names: Iterable[str]) -> str:
    return table_path(target, "-".join(["commit", *sorted(names)]))


def published(spark: SparkSession, target: str, names: Iterable[str]) -> dict[str, str] | None:
    """The folders of a job's outputs, or None until all of them are written."""
    record = _record(target, names)
    return {r["name"]: r["path"] for r in spark.read.parquet(record).collect()} if committed(spark, record) else None


def publish(spark: SparkSession, outputs: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Write the outputs that an earlier run didn't finish, then the commit record, and return the outputs' folders."""
    done = published(spark, target, outputs)
    if done is not None:
        return done
    paths = {}
    for name, df in outputs.items():
        path, attempt = table_path(target, name), 1
        while _exists(spark, path) and not committed(spark, path):
            attempt += 1
            path = table_path(target, f"{name}-{attempt}")
        if not committed(spark, path):
            df.write.parquet(path)
        paths[name] = path
    # A record that was stopped half-way holds nothing or the same rows.
    spark.createDataFrame(list(paths.items()), "name string, path string").coalesce(1).write.mode("append").parquet(_record(target, outputs))
    return paths


def _travel(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    names = ["travel_trips", "travel_requests", "travel_rooms", "travel_account_trips", "travel_accounts",
             "travel_hotels"]
    return {n: read_table(spark, source, n) for n in names}


def process_requests_job(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Serve the whole request log: outcome table and final travel_trips snapshot."""
    t = _travel(spark, source)
    res = travel_requests.process_log(t["travel_trips"], t["travel_requests"], t["travel_rooms"],
                                      t["travel_account_trips"], t["travel_accounts"], t["travel_hotels"])
    return publish(spark, {"travel_request_outcomes": res["outcomes"], "travel_trips": res["trips"]}, target)


def switch_rooms_job(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Room switches in seq order: outcome table and travel_trips snapshot with each trip's final room."""
    t = _travel(spark, source)
    decisions = travel_requests.switch_decisions(t["travel_trips"], t["travel_requests"], t["travel_rooms"],
                                                  t["travel_account_trips"], t["travel_accounts"])
    return publish(spark, {"travel_switch_outcomes": decisions.select("seq", "status", "reason"),
                           "travel_trips": travel_requests.apply_switches(t["travel_trips"], decisions)}, target)


def cancel_trips_job(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Soft cancellations: travel_trips snapshot with cancel dates stamped."""
    return publish(spark, {"travel_trips": travel_requests.cancel_trips(spark, source)}, target)


def raise_room_prices_job(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    return publish(spark, {"travel_rooms": table_changes.raise_room_prices(spark, source)}, target)


def drop_account_links_job(spark: SparkSession, source: str, target: str, account: int = 47) -> dict[str, str]:
    return publish(spark, {"travel_account_trips": table_changes.drop_account_links(spark, source, account)}, target)


def complete_on_close_job(spark: SparkSession, source: str, before: DataFrame, target: str) -> dict[str, str]:
    """Reports whose close date was set since ``before`` (id, close_date) become completed: new desk_reports."""
    reports = desk.unique_reports(read_table(spark, source, "desk_reports"), "category_id", "status_id", "open_date",
                                  "close_date", "description", "user_id", "employee_id")
    out = desk.complete_on_close(reports, before, read_table(spark, source, "desk_status"))
    return publish(spark, {"desk_reports": out}, target)


def assign_reports_job(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Waiting reports get an employee: the assignments and the new desk_reports."""
    reports = desk.unique_reports(read_table(spark, source, "desk_reports"), "category_id", "status_id", "open_date",
                                  "close_date", "description", "user_id", "employee_id")
    assigned = stored(report_assignment.assign_reports(spark, source), "assigned")
    return publish(spark, {"desk_assignments": assigned, "desk_reports": report_assignment.with_assigned(reports, assigned)}, target)


def resolve_overbooking_job(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Double-booked rooms are settled: the outcome of every trip and travel_trips with the moved trips' rooms."""
    settled = stored(overbooking.resolve_overbooking(spark, source), "settled")
    trips = overbooking.with_rooms(read_table(spark, source, "travel_trips"), settled)
    return publish(spark, {"travel_settled_trips": settled, "travel_trips": trips}, target)


def trip_history_job(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    return publish(spark, {"travel_trip_history": travel_requests.trip_history(spark, source)}, target)


def merge_accounts_job(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Accounts registered twice become one: both new tables, and the removed accounts with the one that stays."""
    merged = account_merge.merge(read_table(spark, source, "travel_accounts"), read_table(spark, source, "travel_account_trips"))
    return publish(spark, {"travel_accounts": merged["accounts"], "travel_account_trips": merged["links"],
                           "travel_removed_accounts": merged["removed"]}, target)


def purchase_tickets_job(spark: SparkSession, source: str, requests: DataFrame, target: str) -> dict[str, str]:
    """Ticket purchases in order: outcomes, tickets with the accepted ones, and the new bank balances."""
    return publish(spark, air.purchase_tickets(read_tables(spark, source, ["tickets", "bank_accounts"]), requests), target)


def submit_feedback_job(spark: SparkSession, source: str, requests: DataFrame, target: str) -> dict[str, str]:
    """Feedback within each customer's quota: outcomes and the new feedbacks."""
    feedbacks, outcomes = bakery.submit_feedback(read_tables(spark, source, ["customers", "products", "feedbacks"]), requests)
    return publish(spark, {"feedbacks": feedbacks, "feedback_outcomes": outcomes}, target)


def cascade_delete_job(spark: SparkSession, source: str, doomed: DataFrame, target: str) -> dict[str, str]:
    """Products are deleted with their feedback and ingredient links: the three new tables."""
    return publish(spark, bakery.cascade_delete(read_tables(spark, source, ["products", "feedbacks", "products_ingredients"]), doomed), target)


def restock_on_delivery_job(spark: SparkSession, source: str, before: DataFrame, after: DataFrame, target: str) -> dict[str, str]:
    """Delivered orders fill up the stock: the new parts. ``before`` and ``after`` are (id, delivered) of the changed orders."""
    t = read_tables(spark, source, ["parts", "order_parts"])
    return publish(spark, {"parts": repair.restock_on_delivery(t["parts"], t["order_parts"], before, after)}, target)


def accrue_mileage_job(spark: SparkSession, source: str, changed_orders: DataFrame, target: str) -> dict[str, str]:
    """Trips add to their vehicles' mileage: the new vehicles."""
    return publish(spark, {"vehicles": rental.accrue_mileage(read_table(spark, source, "vehicles"), changed_orders)}, target)


def upsert_add_job(spark: SparkSession, source: str, name: str, deltas: DataFrame, keys: Sequence[str], column: str, target: str) -> dict[str, str]:
    """Deltas are added to a table's counts, or inserted: the new table ``name``."""
    return publish(spark, {name: changes.upsert_add(read_table(spark, source, name), deltas, keys, column)}, target)


def append_rows_job(spark: SparkSession, source: str, name: str, rows: DataFrame, target: str) -> dict[str, str]:
    """Rows given as text are appended to a table: the new table ``name``."""
    return publish(spark, {name: changes.append_rows(read_table(spark, source, name), rows)}, target)
