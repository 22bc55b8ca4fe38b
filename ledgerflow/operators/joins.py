"""Anti-joins with SQL subquery semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is NOT IN the keys of ``right``, with SQL's NULL rule.

    A NULL among the right keys makes ``NOT IN`` unknown for every row, so the result is empty; a NULL left key
    never qualifies against a non-empty right side. The NULL flag is a one-row global aggregate joined on a
    constant key, so the big sides meet in an ordinary hash-partitioned anti-join.
    """
    flag = right.agg(F.max(F.col(right_key).isNull().cast("int")).alias("_has_null"), F.count(F.lit(1)).alias("_n"))
    flag = flag.withColumn("_one", F.lit(1))
    anti = left.join(right.select(F.col(right_key).alias("_rk")).where(F.col("_rk").isNotNull()),
                     on=F.col(left_key) == F.col("_rk"), how="left_anti")
    gated = anti.withColumn("_one", F.lit(1)).join(F.broadcast(flag), on="_one", how="inner")
    keep = (F.coalesce(F.col("_has_null"), F.lit(0)) == 0) & (F.col(left_key).isNotNull() | (F.col("_n") == 0))
    return gated.where(keep).drop("_one", "_has_null", "_n")


def interval_anti(points: DataFrame, intervals: DataFrame, on: Column, point: Column, start: Column, end: Column) -> DataFrame:
    """Rows of ``points`` that no interval covers: an equi-key anti-join with a BETWEEN residual.

    Keeping the equality ``on`` in the condition lets Spark hash-partition both sides by the key instead of
    comparing every pair; the residual ``start <= point <= end`` (both ends inclusive) runs per key.
    """
    return points.join(intervals, on=on & (start <= point) & (point <= end), how="left_anti")
