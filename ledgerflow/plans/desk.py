"""Service-desk reports: reports filed by users, handled by employees, grouped by category and department.

``desk_reports`` is the fact table; it may carry exact resent copies of a report, so every report first keeps
one row per id (a hash shuffle on the uniformly spread id). Departments are the ``region`` rows.
``desk_status`` (5 rows), ``desk_categories`` (36 rows) and ``region`` are fixed-size tables and are broadcast.
Users and employees grow with the data and are joined by key, leaving adaptive execution to broadcast them
when they turn out small.

Each report has a DuckDB statement of the same result beside it (``*_SQL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import int_div, person_name, round_percent, trunc_percent
from ledgerflow.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def unique_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """One row per report id, keeping ``columns`` (rows sharing an id are exact copies)."""
    cols = ["id", *[c for c in columns if c != "id"]]
    return reports.select(*cols).dropDuplicates(["id"])


def _reports(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return unique_reports(_t(spark, root, "desk_reports"), *columns)


def assignments(spark: SparkSession, root: str) -> DataFrame:
    """Reports handled by an existing employee, with the employee's name and the opening day."""
    reps = _reports(spark, root, "employee_id", "description", "open_date")
    emp = _t(spark, root, "desk_employees").select(F.col("id").alias("e_id"), "first_name", "last_name")
    return reps.join(emp, F.col("employee_id") == F.col("e_id")).select(
        "first_name", "last_name", "description", F.date_format("open_date", "yyyy-MM-dd").alias("open_date"))


_UNIQUE_REPORTS_SQL = "WITH r AS (SELECT DISTINCT * FROM desk_reports)\n"

ASSIGNMENTS_SQL = _UNIQUE_REPORTS_SQL + """
SELECT e.first_name, e.last_name, r.description, strftime(r.open_date, '%Y-%m-%d') AS open_date
FROM r JOIN desk_employees e ON e.id = r.employee_id
"""


def category_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports per category name; categories sharing a name are merged."""
    reps = _reports(spark, root, "category_id")
    cats = _t(spark, root, "desk_categories").select(F.col("id").alias("c_id"), F.col("name").alias("category_name"))
    return (reps.join(F.broadcast(cats), F.col("category_id") == F.col("c_id"))
            .groupBy("category_name").agg(F.count(F.lit(1)).alias("reports_number")))


CATEGORY_VOLUME_SQL = _UNIQUE_REPORTS_SQL + """
SELECT c.name AS category_name, count(DISTINCT r.id) AS reports_number
FROM r JOIN desk_categories c ON c.id = r.category_id GROUP BY c.name
"""


def category_staff(spark: SparkSession, root: str) -> DataFrame:
    """Employees of the (existing) department owning each category, summed over categories sharing a name."""
    emp = _t(spark, root, "desk_employees").select("department_id")
    dept = _t(spark, root, "region").select(F.col("r_regionkey").cast("bigint").alias("d_id"))
    cats = _t(spark, root, "desk_categories").select(F.col("name").alias("category_name"),
                                                      F.col("department_id").alias("c_dept"))
    per_dept = (emp.join(F.broadcast(dept), F.col("department_id") == F.col("d_id"), "left_semi")
                .groupBy("department_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_dept.join(F.broadcast(cats), F.col("department_id") == F.col("c_dept"))
            .groupBy("category_name").agg(F.sum("n").cast("bigint").alias("employees_number")))


CATEGORY_STAFF_SQL = """
SELECT c.name AS category_name, count(*) AS employees_number
FROM desk_employees e JOIN region d ON d.r_regionkey = e.department_id
JOIN desk_categories c ON c.department_id = e.department_id GROUP BY c.name
"""


def employee_load(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports per employee name (namesakes merged, NULL names equal), zero when none."""
    emp = _t(spark, root, "desk_employees").select(F.col("id").alias("e_id"), "first_name", "last_name")
    reps = _reports(spark, root, "employee_id").where(F.col("employee_id").isNotNull())
    per_emp = reps.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"))
    j = emp.join(per_emp, F.col("e_id") == F.col("employee_id"), "left")
    return (j.groupBy("first_name", "last_name").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("users_number"))
            .select(person_name(F.col("first_name"), F.col("last_name")).alias("name"), "users_number"))


EMPLOYEE_LOAD_SQL = _UNIQUE_REPORTS_SQL + """
SELECT concat(e.first_name, ' ', e.last_name) AS name, count(DISTINCT r.id) AS users_number
FROM desk_employees e LEFT JOIN r ON r.employee_id = e.id GROUP BY e.first_name, e.last_name
"""


def birthday_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories with a report opened on the day-of-year number of its user's birth date."""
    reps = _reports(spark, root, "category_id", "user_id", "open_date")
    users = _t(spark, root, "desk_users").where(F.col("birth_date").isNotNull()).select(
        F.col("id").alias("u_id"), F.dayofyear("birth_date").alias("birth_day"))
    hits = (reps.join(users, (F.col("user_id") == F.col("u_id")) & (F.dayofyear("open_date") == F.col("birth_day")))
            .select("category_id").distinct())
    cats = _t(spark, root, "desk_categories")
    return cats.join(hits, cats["id"] == hits["category_id"], "left_semi").select("name")


BIRTHDAY_CATEGORIES_SQL = """
SELECT c.name FROM desk_categories c WHERE c.id IN (
  SELECT r.category_id FROM desk_reports r JOIN desk_users u ON u.id = r.user_id
  WHERE u.birth_date IS NOT NULL AND dayofyear(u.birth_date) = dayofyear(r.open_date))
"""


def username_match(spark: SparkSession, root: str) -> DataFrame:
    """Users whose username's first or last character is an ASCII digit equal to a category id of their reports.

    Each user contributes at most two candidate digits; the (user, category) pairs of existing categories are
    reduced to distinct pairs before the equi-join on both columns, so a prolific user does not fan out.
    """
    users = _t(spark, root, "desk_users").select("id", "username")
    first = F.when(F.substring("username", 1, 1).rlike("^[0-9]$"), F.substring("username", 1, 1).cast("bigint"))
    last = F.when(F.substring("username", -1, 1).rlike("^[0-9]$"), F.substring("username", -1, 1).cast("bigint"))
    digits = (users.select(F.col("id").alias("u_id"), F.explode(F.array(first, last)).alias("digit"))
              .where(F.col("digit").isNotNull()).distinct())
    cats = _t(spark, root, "desk_categories").select(F.col("id").alias("c_id"))
    pairs = (_t(spark, root, "desk_reports").select("user_id", "category_id")
             .join(F.broadcast(cats), F.col("category_id") == F.col("c_id"), "left_semi").distinct())
    hits = pairs.join(digits, (F.col("user_id") == F.col("u_id")) & (F.col("category_id") == F.col("digit")))
    return users.join(hits, users["id"] == hits["user_id"], "left_semi").select("username")


USERNAME_MATCH_SQL = """
SELECT u.username FROM desk_users u WHERE EXISTS (
  SELECT 1 FROM desk_reports r JOIN desk_categories c ON c.id = r.category_id
  WHERE r.user_id = u.id AND (
    (regexp_full_match(substr(u.username, 1, 1), '[0-9]') AND CAST(substr(u.username, 1, 1) AS BIGINT) = c.id) OR
    (regexp_full_match(right(u.username, 1), '[0-9]') AND CAST(right(u.username, 1) AS BIGINT) = c.id)))
"""


def closed_open(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Per existing employee: reports closed and opened in ``year`` as 'closed/opened', when either is non-zero."""
    lo = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    opened_in = (F.col("open_date") >= lo) & (F.col("open_date") < hi)
    closed_in = (F.col("close_date") >= lo) & (F.col("close_date") < hi)
    reps = _t(spark, root, "desk_reports").where(opened_in | closed_in)
    reps = unique_reports(reps, "employee_id", "open_date", "close_date")
    per_emp = reps.groupBy("employee_id").agg(F.count_if(opened_in).alias("opened"),
                                              F.count_if(closed_in).alias("closed"))
    emp = _t(spark, root, "desk_employees").select("id", "first_name", "last_name")
    j = per_emp.join(emp, F.col("employee_id") == F.col("id"))
    return j.select(person_name(F.col("first_name"), F.col("last_name")).alias("name"),
                    F.concat(F.col("closed").cast("string"), F.lit("/"), F.col("opened").cast("string"))
                    .alias("closed_open_reports"))


CLOSED_OPEN_SQL = _UNIQUE_REPORTS_SQL + """
, c AS (SELECT employee_id, count(*) FILTER (WHERE year(open_date) = 2016) AS opened,
               count(*) FILTER (WHERE year(close_date) = 2016) AS closed FROM r GROUP BY employee_id)
SELECT concat(e.first_name, ' ', e.last_name) AS name, CAST(c.closed AS VARCHAR) || '/' || CAST(c.opened AS VARCHAR)
FROM c JOIN desk_employees e ON e.id = c.employee_id WHERE c.opened > 0 OR c.closed > 0
"""


def close_time(spark: SparkSession, root: str) -> DataFrame:
    """Per department with reports: truncated mean days to close, or 'no info' when none is closed."""
    reps = _reports(spark, root, "category_id", "open_date", "close_date")
    cats = _t(spark, root, "desk_categories").select(F.col("id").alias("c_id"), "department_id")
    dept = _t(spark, root, "region").select(F.col("r_regionkey").cast("bigint").alias("d_id"),
                                            F.col("r_name").alias("department_name"))
    days = F.when(F.col("close_date").isNotNull(),
                  F.datediff(F.col("close_date").cast("date"), F.col("open_date").cast("date")))
    per_cat = (reps.groupBy("category_id")
               .agg(F.sum(days).alias("s"), F.count(days).alias("n")))
    j = per_cat.join(F.broadcast(cats), F.col("category_id") == F.col("c_id")).join(
        F.broadcast(dept), F.col("department_id") == F.col("d_id"))
    agg = j.groupBy("d_id", "department_name").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    avg = F.when(F.col("n") > 0, int_div(F.col("s"), F.col("n")).cast("string")).otherwise(F.lit("no info"))
    return agg.select("department_name", avg.alias("average_duration"))


CLOSE_TIME_SQL = _UNIQUE_REPORTS_SQL + """
, d AS (SELECT g.r_regionkey, g.r_name,
               sum(CASE WHEN r.close_date IS NOT NULL THEN CAST(r.close_date AS DATE) - CAST(r.open_date AS DATE) END) AS s,
               count(r.close_date) AS n
        FROM r JOIN desk_categories c ON c.id = r.category_id JOIN region g ON g.r_regionkey = c.department_id
        GROUP BY g.r_regionkey, g.r_name)
SELECT r_name AS department_name,
       CASE WHEN n > 0 THEN CAST(CAST(trunc(s / n) AS BIGINT) AS VARCHAR) ELSE 'no info' END AS average_duration FROM d
"""


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category name's rounded percent of its department's reports; shares truncating to 0 are dropped."""
    reps = _reports(spark, root, "category_id")
    cats = _t(spark, root, "desk_categories").select(F.col("id").alias("c_id"), F.col("name").alias("category_name"),
                                                      "department_id")
    dept = _t(spark, root, "region").select(F.col("r_regionkey").cast("bigint").alias("d_id"),
                                            F.col("r_name").alias("department_name"))
    per_cat = reps.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = (per_cat.join(F.broadcast(cats), F.col("category_id") == F.col("c_id"))
                .join(F.broadcast(dept), F.col("department_id") == F.col("d_id"))
                .groupBy("d_id", "department_name", "category_name").agg(F.sum("n").alias("n")))
    j = per_name.withColumn("t", F.sum("n").over(Window.partitionBy("d_id")))
    return j.where(trunc_percent(F.col("n"), F.col("t")) != 0).select(
        "department_name", "category_name", round_percent(F.col("n"), F.col("t")).cast("decimal(18,0)").alias("percentage"))


CATEGORY_SHARE_SQL = _UNIQUE_REPORTS_SQL + """
, n AS (SELECT g.r_regionkey, g.r_name, c.name, count(*) AS n
        FROM r JOIN desk_categories c ON c.id = r.category_id JOIN region g ON g.r_regionkey = c.department_id
        GROUP BY 1, 2, 3),
t AS (SELECT r_regionkey, sum(n) AS t FROM n GROUP BY 1)
SELECT n.r_name AS department_name, n.name AS category_name,
       CAST((200 * n.n + t.t) // (2 * t.t) AS DECIMAL(18,0)) AS percentage
FROM n JOIN t USING (r_regionkey) WHERE (100 * n.n) // t.t <> 0
"""


def main_status(spark: SparkSession, root: str) -> DataFrame:
    """Per category name: waiting plus in-progress reports, and the commoner of the two labels or 'equal'."""
    reps = _reports(spark, root, "category_id", "status_id")
    status = _t(spark, root, "desk_status").where(F.col("label").isin("waiting", "in progress")).select(
        F.col("id").alias("s_id"), "label")
    cats = _t(spark, root, "desk_categories").select(F.col("id").alias("c_id"), F.col("name").alias("category_name"))
    j = (reps.join(F.broadcast(status), F.col("status_id") == F.col("s_id"))
         .join(F.broadcast(cats), F.col("category_id") == F.col("c_id")))
    agg = j.groupBy("category_name").agg(F.count_if(F.col("label") == "waiting").alias("w"),
                                         F.count_if(F.col("label") == "in progress").alias("p"))
    main = (F.when(F.col("w") > F.col("p"), F.lit("waiting")).when(F.col("p") > F.col("w"), F.lit("in progress"))
            .otherwise(F.lit("equal")))
    return agg.select("category_name", (F.col("w") + F.col("p")).cast("bigint").alias("reports_number"),
                      main.alias("main_status"))


MAIN_STATUS_SQL = _UNIQUE_REPORTS_SQL + """
, a AS (SELECT c.name, count(*) FILTER (WHERE s.label = 'waiting') AS w, count(*) FILTER (WHERE s.label = 'in progress') AS p
        FROM r JOIN desk_status s ON s.id = r.status_id JOIN desk_categories c ON c.id = r.category_id
        WHERE s.label IN ('waiting', 'in progress') GROUP BY c.name)
SELECT name AS category_name, w + p AS reports_number,
       CASE WHEN w > p THEN 'waiting' WHEN p > w THEN 'in progress' ELSE 'equal' END AS main_status FROM a
"""


def report_count(spark: SparkSession, root: str) -> DataFrame:
    """Bulk form of the per-call report counter: every (employee, status) pair with its distinct report count.

    The status table is fixed at five rows, so the grid is the employee table widened five times; the
    counts come from one aggregate over the reports and a left join.
    """
    emp = _t(spark, root, "desk_employees").select(F.col("id").alias("employee_id"))
    status_ids = _t(spark, root, "desk_status").agg(F.collect_set("id").alias("ids"))
    grid = (emp.join(F.broadcast(status_ids), how="inner", on=F.lit(True))
            .select("employee_id", F.explode("ids").alias("status_id")))
    counts = (_reports(spark, root, "employee_id", "status_id").where(F.col("employee_id").isNotNull())
              .groupBy("employee_id", "status_id").agg(F.count(F.lit(1)).alias("n")))
    return grid.join(counts, ["employee_id", "status_id"], "left").select(
        "employee_id", "status_id", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("reports_count"))


REPORT_COUNT_SQL = _UNIQUE_REPORTS_SQL + """
SELECT e.id AS employee_id, s.id AS status_id, CAST(count(r.id) AS INTEGER) AS reports_count
FROM desk_employees e CROSS JOIN desk_status s LEFT JOIN r ON r.employee_id = e.id AND r.status_id = s.id
GROUP BY e.id, s.id
"""




def complete_on_close(reports: DataFrame, before: DataFrame, status: DataFrame) -> DataFrame:
    """Set status 'completed' on reports whose close date went from NULL (in ``before``) to a value.

    ``reports`` is the table after the update, one row per id; ``before`` holds (id, close_date) of the rows
    as they were. Rows absent from ``before`` are inserts, not updates, and keep their status.
    """
    done = status.where(F.col("label") == "completed").agg(F.min("id").alias("_done"))
    was_open = before.where(F.col("close_date").isNull()).select(F.col("id").alias("_u"))
    j = (reports.join(was_open, F.col("id") == F.col("_u"), "left")
         .join(F.broadcast(done), on=F.lit(True), how="left"))
    updated = F.col("_u").isNotNull() & F.col("close_date").isNotNull()
    return j.withColumn("status_id", F.when(updated, F.col("_done")).otherwise(F.col("status_id"))).select(*reports.columns)


def backlog(spark: SparkSession, root: str) -> DataFrame:
    """Reports still open at the end of each month, per department, for months in which reports opened or closed.

    A report is open at a month's end when it opened on or before it and closed after it (or not at all); one
    closed before it opened is never open. The backlog is the running count of openings minus the running
    count of closings per department, from two small aggregates and a window over (department, month), so no
    report is expanded over the months it stays open.
    """
    reps = _reports(spark, root, "category_id", "open_date", "close_date")
    closes = F.greatest(F.col("open_date"), F.col("close_date"))
    cats = _t(spark, root, "desk_categories").select(F.col("id").alias("category_id"), "department_id")
    dept = _t(spark, root, "region").select(F.col("r_regionkey").cast("bigint").alias("department_id"),
                                            F.col("r_name").alias("department_name"))
    events = reps.select("category_id", F.trunc("open_date", "month").alias("month"), F.lit(1).alias("delta")).unionByName(
        reps.where(F.col("close_date").isNotNull()).select("category_id", F.trunc(closes, "month").alias("month"),
                                                            F.lit(-1).alias("delta")))
    per_month = (events.join(F.broadcast(cats), "category_id").groupBy("department_id", "month")
                 .agg(F.sum("delta").alias("net")))
    w = Window.partitionBy("department_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = per_month.withColumn("open_reports", F.sum("net").over(w))
    return running.join(F.broadcast(dept), "department_id").select(
        "department_name", F.last_day("month").alias("month_end"), F.col("open_reports").cast("bigint"))


BACKLOG_SQL = _UNIQUE_REPORTS_SQL + """
, d AS (SELECT g.r_name AS department_name, r.open_date, r.close_date, c.department_id
        FROM r JOIN desk_categories c ON c.id = r.category_id JOIN region g ON g.r_regionkey = c.department_id),
m AS (SELECT DISTINCT department_id, department_name, date_trunc('month', open_date) AS month FROM d
      UNION SELECT department_id, department_name, date_trunc('month', greatest(open_date, close_date)) FROM d WHERE close_date IS NOT NULL)
SELECT m.department_name, CAST(last_day(m.month) AS DATE) AS month_end,
       (SELECT count(*) FROM d WHERE d.department_id = m.department_id
          AND CAST(d.open_date AS DATE) <= last_day(m.month)
          AND (d.close_date IS NULL OR CAST(greatest(d.open_date, d.close_date) AS DATE) > last_day(m.month))) AS open_reports
FROM m
"""
