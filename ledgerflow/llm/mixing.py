"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

#: A document's words are in the mix this many times at most.
MOST_COPIES = 2
#: Runs of anything but space and U+0009 to U+000D.
WORDS = r"[^\x20\x09-\x0D]+"
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float) -> DataFrame:
    """Add ``target`` to ``sources(source, weight, source_size)``: ``share`` of all sizes, dealt by weight.

    No target passes ``MOST_COPIES`` times its source's size; what it would get beyond that goes to the others by weight. Sources
    reach that limit in order of size by weight, so the level at which all below it are full is found with running sums.
    """
    limit, by_need = F.col("source_size") * MOST_COPIES, [F.col("source_size") / F.col("weight"), F.col("source")]
    spread, every = Window.orderBy(*by_need), Window.partitionBy()
    full = F.coalesce(F.sum(limit).over(spread.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(spread.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * share - full) / open_weight
    levels = sources.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= limit)
    final = F.min(F.when(F.col("fits"), F.struct(*by_need, "level"))).over(every)["level"]
    return levels.withColumn("target", F.coalesce(F.least(final * F.col("weight"), limit), limit).cast("double")).drop("level", "fits")


def weigh_in_turn(sources: DataFrame, weights: list[int]) -> DataFrame:
    """Give sources these weights in turn, in order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix(documents: DataFrame, weights: list[int], share: float = 1.5, key: str = "doc_id", text: str = "text", source: str = "source", odds: Column | None = None) -> DataFrame:
    """Per document: its key, ``size`` in words, ``source_size``, ``target`` and ``copies`` (0 to 2).

    A document's expected copies are its source's target by its source's size, times ``odds`` if given (relative; null counts as 1).
    Whole copies are certain. The rest is drawn by Pareto order sampling: documents are ranked by their random odds divided by the odds of
    being included, and the first ones get a further copy until the source's words reach the target, to within half a document. Should all
    of them not reach it, second copies follow in the same order. Randomness comes from a hash of key and text, so reruns agree.
    Texts without words are in the mix without words: they have no copies. Rows alike in key and text share their rank.

    A source is never sorted whole: words are summed over cells of the ranking, and only the cell in which the target is reached is sorted.
    """
    relative = F.greatest(F.coalesce(odds, F.lit(1.0)), F.lit(0.0)) if odds is not None else F.lit(1.0)
    chance = (F.pmod(F.xxhash64(key, text), F.lit(2**52)) + 0.5) / 2**52
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # null has a name of its own
    rows = documents.select(F.col(key).alias("key"), F.col(source).alias("source"), named.alias("name"), word_count(F.col(text)).alias("size"), relative.alias("relative"), chance.alias("u"))
    rows = stored(rows, "sizes")
    sources = rows.groupBy("name", "source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("relative")).alias("relative_size"))
    sources = stored(targets(weigh_in_turn(sources, weights), share), "targets").drop("source", "weight")

    expected = F.coalesce(F.try_divide(F.col("target") * F.col("relative"), F.col("relative_size")), F.lit(0.0))
    ranked = rows.join(sources, "name").withColumn("expected", F.least(F.lit(float(MOST_COPIES)), expected))
    whole = F.floor("expected").alias("whole")
    part = F.col("expected") - whole
    rank = F.col("u") * (1 - part) / ((1 - F.col("u")) * part)
    ranked = ranked.select("*", whole, F.when(part > 0, rank / (1 + rank)).otherwise(F.lit(1.0)).alias("rank"))
    ranked = ranked.withColumn("cell", F.least(F.floor(F.col("rank") * CELLS), F.lit(CELLS - 1)))

    turns = F.sequence(F.lit(0), F.lit(MOST_COPIES - 1))
    draws = ranked.where("size > 0").select("name", "target", "size", "whole", "cell", F.explode(turns).alias("turn")).where(F.col("whole") + F.col("turn") < MOST_COPIES)
    cells = draws.groupBy("name", "target", (F.col("turn") * CELLS + F.col("cell")).alias("last")).agg(F.sum("size").alias("words"))
    certain = ranked.groupBy("name").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    earlier = F.sum("words").over(Window.partitionBy("name").orderBy("last").rowsBetween(Window.unboundedPreceding, -1))
    sums = cells.join(certain, "name").withColumn("before", F.col("certain") + F.coalesce(earlier, F.lit(0)))
    ends = stored(sums.where("before + words >= target").groupBy("name").agg(F.min(F.struct("last", "before")).alias("end")).select("name", "end.*"), "ends")

    placed = ranked.join(ends, "name", "left").withColumn("last", F.coalesce("last", F.lit(MOST_COPIES * CELLS)))
    drawn = sum(((F.col("cell") + turn * CELLS < F.col("last")) & (F.col("whole") + turn < MOST_COPIES)).cast("long") for turn in range(MOST_COPIES))
    at_end = (F.pmod("last", F.lit(CELLS)) == F.col("cell")) & (F.col("whole") + F.floor(F.col("last") / CELLS) < MOST_COPIES) & (F.col("size") > 0)
    placed = placed.select("*", (F.col("whole") + drawn).alias("copies"), at_end.alias("at_end"))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("name").orderBy("rank", "key", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    out = ["key", "size", "source_size", "target", "copies"]
    rest = placed.where("at_end").withColumn("copies", F.col("copies") + (middle <= F.col("target")).cast("long"))
    mixed = placed.where("not at_end").select(out).unionByName(rest.select(out))
    return mixed.select(F.col("key").alias(key), "size", "source_size", "target", F.when(F.col("size") > 0, F.col("copies")).otherwise(F.lit(0)).alias("copies"))
