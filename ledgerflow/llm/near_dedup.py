"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct text has a signature of 160 minima, each the smallest of its shingle hashes under another permutation. The
forest holds 40 orders of the texts: each order sorts them by the signature's values, beginning at another place. Texts
that share a prefix of an order form a region, and only they are compared. A prefix is four values deep; where
that leaves too many texts in a region, the region is divided by the next value, and so on. What such a division parts is compared
afterwards, between the groups found by then. Two texts with three quarters of their shingles in common share a four-value prefix in
some order with a probability of 1 - 3e-7.

Comparisons use the full shingle sets. A region yields the links that hold its parts together and no list of all pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerflow.llm.components import components
from ledgerflow.llm.membership import likely_among
from ledgerflow.llm.shingles import shingle_set
from ledgerflow.llm.workers import lean
from ledgerflow.session import stored

ORDERS, SHALLOW, DEEP = 40, 4, 8
#: A region with more texts than this, or heavier ones, is divided. A text weighs as much as it has shingles, or a tenth of its bytes if that is more.
REGION_TEXTS, REGION_WEIGHT, BYTES = 1000, 500_000, 10
#: Links need this share of common shingles, in percent.
PERCENT = 75
#: Of 160 minima, two texts with a link have 120 in common on average, and fewer than this with a probability of about 1e-8.
COMMON_MINIMA = 88

_PERMUTE = np.random.default_rng(40).integers(0, 2**31, ORDERS * SHALLOW, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingles: np.ndarray) -> bytes:
    """The 160 minima in 16 bits each, and the first ones again, so that the last orders can go deeper too."""
    high, low = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(_PERMUTE), 2**32 - 1, np.uint32)
    for i in range(0, len(high), 4096):
        np.minimum(low, np.multiply.outer(_PERMUTE, high[i : i + 4096]).min(axis=1), out=low)
    values = (low * np.uint32(2654435761) >> np.uint32(16)).astype("<u2")
    return np.concatenate([values, values[: DEEP - SHALLOW]]).tobytes()


@F.arrow_udf(StructType([StructField("n_shingles", LongType()), StructField("weight", LongType()), StructField("set_id", BinaryType()), StructField("signature", BinaryType())]))
@lean
def _sketch(text: pa.Array) -> pa.Array:
    sizes, weights, ids, signatures = [], [], [], []
    for one in text:
        shingles = shingle_set(one.as_py())
        sizes.append(len(shingles))
        weights.append(max(len(shingles), len(one.as_py() or b"") // BYTES))
        ids.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        signatures.append(signature(shingles))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(weights, pa.int64()), pa.array(ids, pa.binary()), pa.array(signatures, pa.binary())], ["n_shingles", "weight", "set_id", "signature"])


def _places(texts: DataFrame) -> DataFrame:
    """Each text once for every order."""
    return texts.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))


def _prefix(depth: int) -> Column:
    """The region that a text is in when an order is cut at ``depth`` values."""
    return F.xxhash64(F.lit(depth), "tree", F.expr(f"substring(signature, {2 * SHALLOW} * tree + 1, {2 * depth})"))


def _regions(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Columns ``region`` and ``id``: which texts to compare with each other. Then the regions that this leaves compared in part.

    Regions that hold the same texts in several orders are kept once. A region that is too large at full depth is dealt at
    random, differently in each order, into parts that all hold its first text. ``_across`` compares what the division of a
    four-value region leaves apart.
    """
    places, found, crowded = _places(texts), [], None
    for depth in range(SHALLOW, DEEP + 1):
        rows = places.select("id", "weight", "signature", "tree", _prefix(depth).alias("region"))
        sizes = rows.groupBy("region").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("members"))
        parts = F.greatest(F.ceil(F.col("n") / REGION_TEXTS), F.ceil(F.col("weight") / REGION_WEIGHT)).alias("parts")
        sizes = stored(sizes.where("n > 1").select("*", parts), "regions")
        once = sizes.where("parts = 1 or n = 2").groupBy("n", "first", "members").agg(F.min("region").alias("region"))
        once = stored(once.select("region"), "compared")
        found.append(likely_among(rows.select("region", "id"), "region", once).join(once, "region"))
        large = sizes.where("parts > 1 and n > 2")
        if large.isEmpty():
            break
        if depth == SHALLOW:
            once = large.groupBy("n", "first", "members").agg(F.min("region").alias("region"), F.max("parts").alias("parts"))
            crowded = stored(rows.join(once.select("region", "parts"), "region").select("region", "parts", "id", "weight"), "crowded")
        if depth < DEEP:
            places = stored(rows.join(large.select("region"), "region", "left_semi").drop("region"), "places")
        else:
            part = lambda k: F.xxhash64("region", k).alias("region")
            found.append(rows.join(large.select("region", "parts"), "region").select(part(F.pmod(F.xxhash64("id", "tree"), "parts")), "id"))
            found.append(large.select("region", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("k")).select(part(F.col("k")), F.col("first").alias("id")))
    return reduce(DataFrame.unionByName, found).distinct(), crowded


def _across(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """Columns ``region`` and ``id``: the comparisons that crowded regions still need, in blocks of bounded size.

    A link that isn't known yet has an end outside the largest group of its region. So each text outside meets every text of the region, and
    the texts inside, nearly all as a rule, don't meet each other again.
    """
    rows = crowded.join(groups.toDF("id", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
    largest = rows.groupBy("region", "group").agg(F.count("*").alias("n")).groupBy("region").agg(F.max(F.struct("n", "group"))["group"].alias("largest"))
    rows = stored(rows.join(largest, "region").withColumn("outside", F.col("group") != F.col("largest")), "outside")
    apart = rows.where("outside").groupBy("region").agg(F.greatest(F.ceil(F.count("*") / REGION_TEXTS), F.ceil(F.sum("weight") / REGION_WEIGHT)).alias("strips"))
    rows = rows.join(apart, "region").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("strip", F.pmod(F.xxhash64("id"), "strips"))
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    every = rows.select("region", "part", upto("strips").alias("strip"), "id")
    outside = rows.where("outside").select("region", upto("parts").alias("part"), "strip", "id")
    return every.unionByName(outside).select(F.xxhash64("region", "part", "strip").alias("region"), "id").distinct()


def _promising(block: pa.Table) -> pa.Table:
    """The texts of a block whose signature is close to that of a text in another group."""
    signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), "<u2").reshape(len(block), -1)[:, : ORDERS * SHALLOW]
    group = np.unique(block["group"].to_numpy(), return_inverse=True)[1]
    largest, close = np.bincount(group).argmax(), np.zeros(len(block), bool)
    for i in np.flatnonzero(group != largest):
        near = ((signatures == signatures[i]).sum(axis=1) >= COMMON_MINIMA) & (group != group[i])
        close |= near
        close[i] |= near.any()
    return block.select(["region", "id"]).filter(pa.array(close))


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first set that it is linked with, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column, common = row[order], column[order], np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, 4_000_000 // len(sets))
    for start in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), min(width, int(shared.sum()) - start)), np.float32)
        has[row[i:j], column[i:j] - start] = 1
        common += has @ has.T
    link = 100 * common.astype(np.int64) >= PERCENT * (sizes[:, None] + sizes - common.astype(np.int64))
    first = np.full(len(sets), -1)
    for start in range(len(sets)):
        reached = np.array([start]) if first[start] < 0 else np.empty(0, int)
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(link[reached].any(axis=0) & (first < 0))
    return first


def _compare(region: pa.Table) -> pa.Table:
    first = linked([shingle_set(text.as_py()) for text in region["text"]])
    other = np.flatnonzero(first != np.arange(len(first)))
    return pa.table({"a": region["id"].take(pa.array(first[other])), "b": region["id"].take(pa.array(other))})


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` (smallest key of its group) and ``kept``.

    Documents are linked if at least 75 % of their joint five-word shingles are common to both; groups are what links
    connect, and each keeps the document with the smallest key. Texts without words and documents without a key are
    linked with nothing and kept. Rows that repeat a key count as one document with several texts.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    sketches = stored(rows.select("id", _sketch("text").alias("s")).select("id", "s.*"), "sketches")
    texts = sketches.where("id is not null and n_shingles > 0").groupBy("set_id", "n_shingles", "signature").agg(F.min("id").alias("id"), F.max("weight").alias("weight"))
    texts = stored(texts, "texts")

    def links(regions: DataFrame) -> DataFrame:
        members = stored(regions, "members")
        ends = documents.select(F.col(key).alias("a"), F.col(key).alias("b")).schema
        return members.join(likely_among(rows, "id", members), "id").groupBy("region").applyInArrow(lambda region: lean(_compare)(region), ends)

    regions, crowded = _regions(texts.select("id", "weight", "signature"))
    groups = components(links(regions))
    if crowded is not None:
        known = texts.select("id", "signature").join(groups.toDF("id", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
        blocks = _across(crowded, groups)
        promising = blocks.join(known, "id").select("region", "id", "signature", "group").groupBy("region").applyInArrow(_promising, blocks.schema)
        groups = components(groups.toDF("a", "b").unionByName(links(promising)))
    group_of_set = texts.join(groups.withColumnRenamed("node", "id"), "id", "left").select("set_id", F.coalesce("component", "id").alias("group"))
    out = sketches.join(group_of_set, "set_id", "left").select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group")).alias("group"))
    group = F.when(F.col("id").isNotNull(), F.coalesce("group", "id"))
    return out.select(F.col("id").alias(key), "n_shingles", group.alias("component_id"), F.coalesce(F.col("id") == group, F.lit(True)).alias("kept"))
