"""Table changes on the travel tables: a keyed price update and a keyed delete, each a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.changes import delete_where, update_where
from ledgerflow.sources.tables import read_table


def raise_room_prices(spark: SparkSession, root: str, hotels: tuple[int, ...] = (5, 7, 9), factor: str = "1.14") -> DataFrame:
    """travel_rooms with price x ``factor`` (rounded half up to cents) in the given hotels; other rows unchanged."""
    rooms = read_table(spark, root, "travel_rooms")
    return update_where(rooms, F.col("hotel_id").isin(*hotels),
                        {"price": F.col("price") * F.lit(factor).cast("decimal(10,4)")})


def drop_account_links(spark: SparkSession, root: str, account: int = 47) -> DataFrame:
    """travel_account_trips without the links of one account; every other row kept, repeats included."""
    return delete_where(read_table(spark, root, "travel_account_trips"), F.col("account_id") == account)


RAISE_ROOM_PRICES_SQL = """
SELECT id, CASE WHEN hotel_id IN (5, 7, 9) THEN CAST(round(price * 1.14, 2) AS DECIMAL(15,2)) ELSE price END AS price,
       type, beds, hotel_id FROM travel_rooms
"""

DROP_ACCOUNT_LINKS_SQL = "SELECT * FROM travel_account_trips WHERE account_id IS DISTINCT FROM 47"


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a new snapshot of a table to ``path``, a folder that must not exist yet (snapshots are never replaced)."""
    df.write.mode("errorifexists").parquet(path)
    return path
