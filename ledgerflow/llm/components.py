"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored


def _ranked(node: str, turn: int) -> Column:
    """A node's place in a random order that changes from turn to turn."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node in ``links(a, b)``.

    Every turn merges each node into its lowest-ranked neighbour and keeps the links between what remains, so
    the links shrink by a constant factor whatever the graph's shape. Neighbours are reduced by a minimum, never
    gathered; a hot node is a skewed join key, which adaptive execution splits. Links with a null end are ignored.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    merged = []
    while not links.isEmpty():
        turn = len(merged)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(_ranked("b", turn)).alias("best"))
        into = best.select(F.col("a").alias("node"), F.least("best", _ranked("a", turn))["node"].alias("into"))
        merged.append(into := stored(into, "merged"))
        ends = links.join(into.toDF("a", "to_a"), "a").join(into.toDF("b", "to_b"), "b")
        links = stored(ends.where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not merged:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = merged.pop()
    while merged:
        later = roots.toDF("into", "root")
        roots = merged.pop().join(later, "into", "left").select("node", F.coalesce("root", "into").alias("into"))
    roots = stored(roots, "roots")
    lowest = roots.groupBy("into").agg(F.least(F.min("node"), F.col("into")).alias("component"))
    return roots.join(lowest, "into").select("node", "component")
