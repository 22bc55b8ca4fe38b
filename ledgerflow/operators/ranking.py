"""Top-k, ties-kept maxima per group and global dense ranks, arranged to stay parallel under skew.

A window partitioned by a hot key sends all its rows to one task. The patterns here first reduce to the
distinct ranking values (a partial aggregate combined map-side), rank those, and join the ranks back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under ``order``; planned as a distributed partial top-k."""
    return df.orderBy(*order).limit(n)


def top_values_per_group(
    df: DataFrame, groups: Sequence[str], value: str, k: int = 1, descending: bool = True
) -> DataFrame:
    """Rows whose ``value`` is among the ``k`` highest (or lowest) distinct values of their group.

    Ties are all kept: values 9, 9, 7, 5 with k=2 keep 9, 9 and 7. NULL values never qualify.
    Only the distinct (group, value) pairs are ranked, so a hot group costs one small sort.
    """
    distinct = df.select(*groups, value).where(F.col(value).isNotNull()).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*groups).orderBy(order)
    kept = distinct.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= k).drop("_rank")
    kept = kept.select(*[F.col(c).alias(f"_k_{c}") for c in [*groups, value]])
    cond = F.col(f"_k_{value}") == F.col(value)
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_k_{g}"))
    return df.join(kept, on=cond, how="left_semi")


def global_dense_rank(df: DataFrame, value: str, rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """Add the dense rank of ``value`` over all rows (1 for the highest when ``descending``).

    The distinct values are ranked on their own and joined back, so the one-partition window sees one row
    per distinct value rather than the whole table. NULL values rank last when descending, first otherwise.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    ranks = df.select(value).distinct().withColumn(rank_col, F.dense_rank().over(Window.orderBy(order)))
    return df.join(ranks, on=df[value].eqNullSafe(ranks[value]), how="inner").drop(ranks[value])


def argmax_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], fields: Sequence[str]) -> DataFrame:
    """One row per group: the ``fields`` of the row that is greatest under the tuple ``order``.

    Uses ``max(struct(order..., fields...))``, a plain aggregate with a map-side partial step, so hot groups
    are reduced before the shuffle. Give each ordering column the sign it should sort by.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f) for f in fields])
    best = df.groupBy(*groups).agg(F.max(packed).alias("_best"))
    return best.select(*groups, *[F.col("_best")[f].alias(f) for f in fields])
