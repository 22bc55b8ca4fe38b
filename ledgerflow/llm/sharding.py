"""Shards of near-equal size through a fixed number of virtual slots.

A record's slot is a hash and never changes. A small table says which shard each slot is in. Rebalancing writes a new version of that
table and moves only the slots that it has to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored
from ledgerflow.session import scratch_path

SLOTS = 4096
#: Bytes that each record takes besides its text.
OVERHEAD = 16
#: A slot stays where it is while its shard isn't fuller than the mean by more than this share.
TOLERANCE = 0.001


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Columns ``slot`` and ``shard`` for ``sizes(slot, bytes)``, one row for each of the fixed slots.

    Slots are placed from the largest to the smallest: each stays in its shard of the ``current`` map if there is room, and goes to the emptiest shard
    otherwise. Shards numbered beyond ``shards`` are given up.
    """
    known = sizes.join(current.select("slot", "shard"), "slot", "left") if current is not None else sizes.withColumn("shard", F.lit(None).cast("int"))
    slots = F.sort_array(F.collect_list(F.struct("bytes", "slot", "shard")), asc=False)
    one = known.agg(slots.alias("slots"), (F.sum("bytes") / shards * (1 + TOLERANCE)).alias("room"))

    def place(state: Column, slot: Column) -> Column:
        stays = (slot["shard"] < shards) & (F.get(state["loads"], slot["shard"]) + slot["bytes"] <= F.col("room"))
        emptiest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        to = F.when(stays, slot["shard"]).otherwise(emptiest)
        loads = lambda t: F.transform(state["loads"], lambda load, i: F.when(i == t, load + slot["bytes"]).otherwise(load))
        return _bound(to, lambda t: F.struct(loads(t).alias("loads"), F.concat(state["map"], F.array(F.struct(slot["slot"].alias("slot"), t.alias("shard")))).alias("map")))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<struct<slot:int,shard:int>>").alias("map"))
    return one.select(F.inline(F.aggregate("slots", start, place, lambda state: state["map"])))


def save_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Write a version of the map; versions are never changed."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def slotted(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``size`` (UTF-8 bytes and overhead), ``text_crc32`` and ``virtual_slot`` of every record. A null text has no bytes."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = documents.select(F.col(key).alias("key"), (F.octet_length(data) + OVERHEAD).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("key", "text_crc32"), F.lit(SLOTS)).cast("int"))


def shard(documents: DataFrame, shards: int, folder: str | None = None, version: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every record's key, ``size``, ``text_crc32``, ``shard``, ``slot`` (its place in the shard, from 0 without gaps) and ``virtual_slot``.

    Writes the slot map to ``folder`` as ``version``, made from the version before if that isn't the first. Without a folder the map goes to
    the session's shared folder. Records alike in key and text share a virtual slot and have places of their own.
    """
    spark, folder = documents.sparkSession, folder or scratch_path(documents.sparkSession, "slots")
    rows = stored(slotted(documents, key, text), "slotted")
    filled = rows.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = spark.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(filled, "slot", "left").fillna(0)
    sizes = stored(every, "slot_sizes")
    save_map(assign_slots(sizes, shards, load_map(spark, folder, version - 1) if version else None), folder, version)
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("slot")) - F.col("rows")
    slot_map = load_map(spark, folder, version).join(sizes, "slot").select(F.col("slot").alias("virtual_slot"), "shard", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key", "text_crc32", "size")) - 1
    placed = rows.withColumn("place", place).join(F.broadcast(slot_map), "virtual_slot")  # always SLOTS rows
    return placed.select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"), "virtual_slot")
