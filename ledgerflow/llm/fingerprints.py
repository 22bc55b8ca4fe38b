"""Context-triggered piecewise fingerprints: similar texts have similar fingerprints.

A text is cut wherever the hash of its last seven bytes ends in enough one bits, so that an edit moves only the cuts around
it. Every piece gives one letter. The block size (the number of one bits) follows from the text's length, for 32 to 64 pieces as
a rule. Where a text repeats itself no hash may end so for long; there fewer one bits are enough for a cut. A fingerprint holds the letters for it and for the next one, so that texts up to twice as long can be compared too.
"""

from __future__ import annotations

from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

WINDOW, LEAST_PIECES = 7, 32
LETTERS = np.frombuffer((ascii_letters + digits + "+/").encode(), np.uint8)
#: Without this many letters in a row in common, two fingerprints are taken as unrelated.
COMMON_RUN = 4
#: Pieces of more blocks than this are cut again, so that half a text still gives COMMON_RUN letters.
LONGEST = 4
ROWS_PER_RANGE, MOST_RANGES = 20_000, 10_000


def _window_hashes(data: np.ndarray) -> np.ndarray:
    total, padded = np.zeros(len(data), np.uint64), np.concatenate([np.zeros(WINDOW - 1, np.uint8), data])
    for place in range(WINDOW):
        total |= padded[place : place + len(data)].astype(np.uint64) << np.uint64(8 * place)
    total *= np.uint64(0x9E3779B97F4A7C15)
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return (total >> np.uint64(32)).astype(np.uint32)


def _cut_again(hashes: np.ndarray, starts: np.ndarray, ones: int) -> np.ndarray:
    """The starts of pieces, with more in those that are too long: at fewer one bits, and a block apart at least."""
    for fewer in reversed(range(min(ones, 23))):
        bounds, ends = np.append(starts, len(hashes)), np.uint32((1 << fewer) - 1)
        more = []
        for i in np.flatnonzero(np.diff(bounds) > LONGEST << ones):
            at, end = int(bounds[i]), int(bounds[i + 1])
            found = np.flatnonzero(hashes[at : end - 1] & ends == ends) + at + 1
            while (k := np.searchsorted(found, at + (1 << ones))) < len(found):
                at = int(found[k])
                more.append(at)
        starts = np.sort(np.concatenate([starts, np.array(more, starts.dtype)]))
    return starts


def fingerprint(text: bytes) -> str:
    """Block size and letters of a whole text; an empty text gives ``0::``."""
    data = np.frombuffer(text, np.uint8)
    hashes = np.concatenate([_window_hashes(data[max(i - WINDOW + 1, 0) : i + 2**20])[min(i, WINDOW - 1) :] for i in range(0, len(data), 2**20)] or [np.empty(0, np.uint32)])
    size, values = (len(data) // LEAST_PIECES or 1).bit_length() - 1, (hashes >> np.uint32(24)).astype(np.uint8)

    def letters(ones: int) -> str:
        ends = np.uint32((1 << min(ones, 23)) - 1)
        starts = np.concatenate([[0], np.flatnonzero(hashes & ends == ends) + 1])
        starts = _cut_again(hashes, starts[starts < len(data)].astype(np.int64), ones)
        return LETTERS[np.add.reduceat(values, starts) & 63].tobytes().decode() if len(starts) else ""

    return f"{size}:{letters(size)}:{letters(size + 1)}"


def _edit_likeness(a: str, b: str) -> float:
    """1 less the share of letters to delete and insert to turn one into the other."""
    run = min(COMMON_RUN, len(a), len(b))
    if not run or {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    whole = free = (1 << len(a)) - 1  # a cleared bit is a letter of the longest common subsequence
    for letter in b:
        hit = free & places.get(letter, 0)
        free = ((free + hit) | (free - hit)) & whole
    return 2 * (len(a) - free.bit_count()) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """0 to 1: the best likeness of two fingerprints at a block size that both have."""
    if a == b:
        return 1.0
    (size_a, *letters_a), (size_b, *letters_b) = a.split(":"), b.split(":")
    shared = [(x, y) for i, x in enumerate(letters_a) for j, y in enumerate(letters_b) if int(size_a) + i == int(size_b) + j]
    return max((_edit_likeness(x, y) for x, y in shared), default=0.0)


@F.arrow_udf(StringType())
def fingerprints(text: pa.Array) -> pa.Array:
    """Column of fingerprints of UTF-8 texts; null counts as empty."""
    return pa.array([fingerprint(one.as_py() or b"") for one in text])


@F.arrow_udf(DoubleType())
def likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)])


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``key``; the smallest is followed by the largest.

    ``key`` is an integer column; null comes last, and equal keys follow each other by content. Rows are dealt by ranges of the key,
    and the first row of a range is also sent to the range above, which it follows. So rows move once, and no range is large.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    ranges = min(MOST_RANGES, rows.count() // ROWS_PER_RANGE + 1)
    bounds = np.unique(np.array(rows.select(place.cast("double").alias("p")).approxQuantile("p", [i / ranges for i in range(1, ranges)], 0.25 / ranges) if ranges > 1 else []))
    dealt = F.arrow_udf(lambda p: pa.array(np.searchsorted(bounds, p.to_numpy(zero_copy_only=False).astype(float)), pa.int32()), IntegerType())
    spread = rows.select(key, *columns, place.alias("_place")).withColumn("_range", dealt("_place"))
    heads = sorted(rows.select(place.alias("p")).select("p", dealt("p").alias("r")).groupBy("r").agg(F.max("p").alias("p")).collect())
    above = [(head.p, heads[(i + 1) % len(heads)].r) for i, head in enumerate(heads)]
    guests = F.broadcast(rows.sparkSession.createDataFrame(above, "_place long, _above int"))
    stay = F.struct(F.lit(0).alias("guest"), F.col("_range").alias("at"))
    go = F.struct(F.lit(1).alias("guest"), F.col("_above").alias("at"))
    placed = spread.join(guests, "_place", "left").withColumn("_to", F.explode(F.when(F.col("_above").isNull(), F.array(stay)).otherwise(F.array(stay, go))))
    order = Window.partitionBy("_to.at").orderBy("_to.guest", F.desc("_place"), *columns)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return placed.select(key, *columns, "_to", *following).where("_to.guest = 0").drop("_to")


def edited(text: Column, other: Column) -> Column:
    """The text with its second half replaced by the beginning of another, as long as that lasts."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))
