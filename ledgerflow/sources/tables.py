"""Declared schemas, keys and rules of the travel and service-desk tables, and their readers.

Tables live as one Parquet dataset per name under a root folder: ``<root>/<name>.parquet``. The specs drive
the load jobs and audits: declared types, the key, required columns, text lengths, references and checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DateType()
_TS, _M = T.TimestampNTZType(), T.DecimalType(15, 2)

TRAVEL: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec("travel_cities", _schema(("id", _L), ("name", _S), ("country_code", _S)), ("id",),
                  ("country_code", "id", "name"), {"name": 20, "country_code": 2}),
        TableSpec("travel_hotels",
                  _schema(("id", _L), ("name", _S), ("city_id", _L), ("employee_count", _I), ("base_rate", _M)),
                  ("id",), ("city_id", "employee_count", "id", "name"), {"name": 30},
                  {"city_id": ("travel_cities", "id")}),
        TableSpec("travel_rooms",
                  _schema(("id", _L), ("price", _M), ("type", _S), ("beds", _I), ("hotel_id", _L)),
                  ("id",), ("beds", "id", "price", "type"), {"type": 20},
                  {"hotel_id": ("travel_hotels", "id")}),
        TableSpec("travel_accounts",
                  _schema(("id", _L), ("first_name", _S), ("middle_name", _S), ("last_name", _S),
                          ("city_id", _L), ("birth_date", _D), ("email", _S)),
                  ("id",), ("birth_date", "email", "first_name", "id", "last_name"),
                  {"first_name": 50, "middle_name": 20, "last_name": 50, "email": 100},
                  {"city_id": ("travel_cities", "id")}),
        TableSpec("travel_trips",
                  _schema(("id", _L), ("room_id", _L), ("return_date", _D), ("arrival_date", _D),
                          ("book_date", _D), ("cancel_date", _D)),
                  ("id",), ("arrival_date", "book_date", "id", "return_date"), {},
                  {"room_id": ("travel_rooms", "id")}),
        TableSpec("travel_account_trips", _schema(("account_id", _L), ("trip_id", _L), ("luggage", _I)),
                  ("account_id", "trip_id"), ("account_id", "luggage", "trip_id"), {},
                  {"account_id": ("travel_accounts", "id"), "trip_id": ("travel_trips", "id")}),
        TableSpec("travel_requests",
                  _schema(("seq", _L), ("kind", _S), ("requested_at", _TS), ("trip_id", _L),
                          ("target_room_id", _L), ("hotel_id", _L), ("on_date", _D), ("people", _I)),
                  ("seq",), ("kind", "requested_at", "seq")),
    ]
}

DESK: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec("region", _schema(("r_regionkey", _I), ("r_name", _S)), ("r_regionkey",)),
        TableSpec("desk_status", _schema(("id", _L), ("label", _S)), ("id",), ("id", "label"), {"label": 30}),
        TableSpec("desk_categories", _schema(("id", _L), ("name", _S), ("department_id", _L)), ("id",),
                  ("id", "name"), {"name": 50}, {"department_id": ("region", "r_regionkey")}),
        TableSpec("desk_employees",
                  _schema(("id", _L), ("first_name", _S), ("last_name", _S), ("gender", _S), ("birth_date", _TS),
                          ("age", _I), ("department_id", _L)),
                  ("id",), ("department_id", "id"), {"first_name": 25, "last_name": 25},
                  {"department_id": ("region", "r_regionkey")}),
        TableSpec("desk_users",
                  _schema(("id", _L), ("username", _S), ("password", _S), ("name", _S), ("gender", _S),
                          ("birth_date", _TS), ("age", _I), ("email", _S)),
                  ("id",), ("email", "id", "password", "username"),
                  {"username": 30, "password": 50, "name": 50, "email": 50}),
        TableSpec("desk_reports",
                  _schema(("id", _L), ("category_id", _L), ("status_id", _L), ("open_date", _TS),
                          ("close_date", _TS), ("description", _S), ("user_id", _L), ("employee_id", _L)),
                  ("id",), ("category_id", "id", "open_date", "status_id", "user_id"), {"description": 200},
                  {"category_id": ("desk_categories", "id"), "status_id": ("desk_status", "id"),
                   "user_id": ("desk_users", "id"), "employee_id": ("desk_employees", "id")}),
    ]
}

SPECS: dict[str, TableSpec] = {**TRAVEL, **DESK}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(root, name))


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table under its declared schema; stored columns are cast to the declared types by name."""
    spec = SPECS[name]
    raw = spark.read.parquet(table_path(root, name))
    return raw.select([raw[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_tables(spark: SparkSession, root: str, names: list[str] | tuple[str, ...]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
