"""Order-dependent admission of requests, expressed so that one busy key does not serialise the job.

Requests that take effect one at a time can often be decided in bulk:

* quota admission (at most ``quota`` rows per key): rejected requests use no quota and a full key never frees
  up, so the admitted requests are exactly the first ``quota - used`` valid ones per key;
* balance folds (debit when the balance covers the price) depend on every earlier decision of the key and
  are folded per key in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def admit_under_quota(
    requests: DataFrame,
    used: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    quota: int,
    valid: Column,
    capacity: str | None = None,
) -> DataFrame:
    """Mark each request ``_admitted`` when it is valid and among the first ``quota - used`` valid ones of its key.

    ``used`` holds the current count per key in column ``used``. The per-key ranking keeps only the first
    ``quota`` rows, which Spark plans as a group limit applied on each partition before the shuffle, so a key
    with a third of all requests sends at most ``quota`` rows per partition. The last admitted position per key
    is then joined back as a cutoff.

    With ``capacity`` (a column of ``used``), each key admits up to its own capacity instead, and ``quota`` must
    be at least the largest non-NULL capacity so that the constant limit still applies. Keys with a NULL
    capacity have no limit: their valid requests are all admitted without being ranked.
    """
    req = requests.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    order_struct = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    limit = F.lit(quota) if capacity is None else F.col(capacity)
    if capacity is not None:
        unlimited = used.where(F.col(capacity).isNull()).select(*keys, F.lit(True).alias("_unlimited"))
        req = req.join(unlimited, list(keys), "left").withColumn(
            "_unlimited", F.coalesce(F.col("_unlimited"), F.lit(False)))
        ranked_from = req.where(F.col("_valid") & ~F.col("_unlimited"))
    else:
        ranked_from = req.where(F.col("_valid"))
    w = Window.partitionBy(*keys).orderBy(*order)
    first = (ranked_from.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= quota)
             .join(used, list(keys), "left")
             .where(F.coalesce(F.col("used"), F.lit(0)) + F.col("_rn") <= limit))
    cutoff = first.groupBy(*keys).agg(F.max(order_struct).alias("_cut"))
    out = req.join(cutoff, list(keys), "left")
    admitted = F.col("_valid") & F.coalesce(order_struct <= F.col("_cut"), F.lit(False))
    if capacity is not None:
        admitted = admitted | (F.col("_valid") & F.col("_unlimited"))
    out = out.withColumn("_admitted", admitted)
    return out.drop("_valid", "_cut", *(["_unlimited"] if capacity is not None else []))


def fold_balance(
    requests: DataFrame,
    balances: DataFrame,
    key: str,
    order: Sequence[str],
    price: str,
    balance_type: T.DecimalType = T.DecimalType(19, 2),
) -> DataFrame:
    """Debit ``price`` from the key's balance when the balance covers it, one request at a time in ``order``.

    ``balances`` has (key, balance). Returns the requests with ``_start`` (the opening balance), ``_admitted``
    and ``balance_after`` (the balance after the request, NULL without an account). A NULL price is not admitted.

    The requests are hash-partitioned by key and sorted by (key, order) within each partition, then folded in
    one pass over the partition's Arrow batches with a single running balance. No group is materialised: a key
    with a large share of the requests streams through its task, and the sort spills to disk if it must.
    """
    joined = requests.join(balances.select(key, F.col("balance").alias("_start")), key, "left")
    schema = T.StructType(list(joined.schema.fields) + [
        T.StructField("_admitted", T.BooleanType()),
        T.StructField("balance_after", balance_type),
    ])
    ordered = joined.repartition(key).sortWithinPartitions(key, *order)

    def fold(batches):
        current, bal = _NO_KEY, None
        for pdf in batches:
            keys = pdf[key].astype(object).where(pdf[key].notna(), None).tolist()
            prices = pdf[price].tolist()
            starts = pdf["_start"].tolist()
            admitted, after = [], []
            for k, p, start in zip(keys, prices, starts):
                if k is None or k != current:
                    current = k
                    bal = None if start is None or pd.isna(start) else Decimal(start)
                ok = bal is not None and p is not None and not pd.isna(p) and bal >= Decimal(p)
                if ok:
                    bal = bal - Decimal(p)
                admitted.append(ok)
                after.append(bal)
            pdf["_admitted"] = admitted
            pdf["balance_after"] = after
            yield pdf

    return ordered.mapInPandas(fold, schema=schema)


_NO_KEY = object()
