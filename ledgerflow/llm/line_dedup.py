"""Removal of lines that many documents repeat.

One pass over the documents counts in how many of them each line stands. The repeated lines go into an index that takes a few
bytes a line: a minimal perfect hash gives every line a number of its own, and arrays hold a fingerprint, the count and the last document
for each number. A second pass looks lines up in the arrays, so lines aren't joined and documents don't move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType

from ledgerflow.llm.shingles import mixed
from ledgerflow.llm.workers import lean
from ledgerflow.session import stored

SPACE = b" \t\n\x0b\x0c\r"
LEAST_CHARS, LEAST_DOCUMENTS = 20, 3
#: Lines in a shard of the index, and bytes of the index that a worker holds at once. A larger index is looked up in several passes.
SHARD_LINES, WORKER_BYTES = 500_000, 128_000_000
INDEX = "levels array<long>, bits binary, ranks binary, fingerprints binary, counts binary, last binary"


def _line_keys(text: bytes | None) -> Iterator[tuple[int, bytes]]:
    """Number and 16-byte hash of every line with enough characters, without outer space and with A-Z in lower case."""
    for number, line in enumerate((text or b"").split(b"\n")):
        line = line.strip(SPACE).lower()
        if len(line) >= LEAST_CHARS and (len(line) >= 4 * LEAST_CHARS or len(line.decode()) >= LEAST_CHARS):
            yield number, xxhash.xxh3_128_digest(line)


@F.arrow_udf(ArrayType(BinaryType()))
@lean
def _distinct_keys(text: pa.Array) -> pa.Array:
    return pa.array([list({key for _, key in _line_keys(one.as_py())}) for one in text], pa.list_(pa.binary()))


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each 16-byte hash falls. Both halves count, so that two lines alike in one of them part at some level."""
    return mixed(keys[:, 0] + mixed(keys[:, 1] + np.uint64(level))) % np.uint64(size)


def build_shard(lines: pa.Table) -> pa.Table:
    """The index of some distinct lines.

    Lines hash to places in a bit array as long as there are lines. Those alone at their place have its bit set, and the others go
    on to the next, shorter array. A line's number is the count of bits set before its own.
    """
    keys = np.frombuffer(b"".join(lines["line"].to_pylist()), "<u8").reshape(-1, 2)
    left, levels, bits = keys, [], []
    while len(left):
        size = (len(left) + 63) // 64 * 64
        places = _places(left, len(levels), size)
        alone = np.bincount(places.astype(np.int64), minlength=size) == 1
        levels.append(size)
        bits.append(np.packbits(alone, bitorder="little").view("<u8"))
        left = left[~alone[places]]
    words = np.concatenate(bits)
    ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.uint32)[:-1]]).astype("<u4")
    order = np.argsort(_numbers(keys, levels, words, ranks))
    arrays = [words, ranks, keys[order, 1], lines["n"].to_numpy()[order].astype("<u4"), lines["last"].to_numpy()[order].astype("<i8")]
    names = [field.split()[0] for field in INDEX.split(", ")]
    return pa.table(dict(zip(names, [pa.array([levels], pa.list_(pa.int64())), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], strict=True)))


def _numbers(keys: np.ndarray, levels: list[int], words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The number of each key; -1 for some that aren't in the index, any number for the others."""
    numbers, start = np.full(len(keys), -1), 0
    for level, size in enumerate(levels):
        open_ = np.flatnonzero(numbers < 0)
        places = _places(keys[open_], level, size) + np.uint64(start)
        word, bit = places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63))
        hit = words[word] & bit > 0
        numbers[open_[hit]] = ranks[word[hit]] + np.bitwise_count(words[word[hit]] & (bit[hit] - np.uint64(1)))
        start += size
    return numbers


def lookup(shard: Row, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In how many documents each line stands (0: not in this shard) and the last of them."""
    array = lambda name, kind: np.frombuffer(shard[name], kind)
    numbers = _numbers(keys, shard["levels"], array("bits", "<u8"), array("ranks", "<u4"))
    found = (numbers >= 0) & (array("fingerprints", "<u8")[numbers] == keys[:, 1])
    return np.where(found, array("counts", "<u4")[numbers], 0), array("last", "<i8")[numbers]


def build_index(documents: DataFrame, key: Column, text: Column) -> tuple[DataFrame, int]:
    """The index of lines found in enough documents, one row for each shard, and the number of shards."""
    lines = documents.select(key.alias("id"), F.explode(_distinct_keys(text.cast("binary"))).alias("line"))
    lines = lines.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("last")).where(F.col("n") >= LEAST_DOCUMENTS)
    lines = stored(lines, "lines")
    shards = -(-lines.count() // SHARD_LINES)
    shard = F.pmod(F.xxhash64("line"), F.lit(max(shards, 1))).alias("shard")
    return stored(lines.groupBy(shard).applyInArrow(lambda key, rows: build_shard(rows).append_column("shard", pa.array([key[0].as_py()], pa.int64())), f"{INDEX}, shard long"), "index"), shards


def _marker(documents: DataFrame, shards: list[Row]):
    """A column function from key and text to the numbers of the lines to drop, for lines in these shards."""
    held = documents.sparkSession.sparkContext.broadcast([shard.asDict() for shard in shards])

    @lean
    def marked(ids: pa.Array, texts: pa.Array) -> pa.Array:
        found = [(row, number, key) for row, text in enumerate(texts) for number, key in _line_keys(text.as_py())]
        drops: list[list[int]] = [[] for _ in texts]
        keys, own = np.frombuffer(b"".join(key for *_, key in found), "<u8").reshape(-1, 2), ids.to_numpy(zero_copy_only=False)
        rows = own[[row for row, *_ in found]] if found else own[:0]
        for shard in held.value:
            counts, last = lookup(shard, keys)
            for i in np.flatnonzero((counts >= LEAST_DOCUMENTS) & (last != rows)):
                drops[found[i][0]].append(found[i][1])
        return pa.array(drops, pa.list_(pa.int32()))

    return F.arrow_udf(marked, ArrayType(IntegerType()))


@F.arrow_udf(StringType())
@lean
def _without(texts: pa.Array, drops: pa.Array) -> pa.Array:
    def kept(text: str, gone: list[int]) -> str:
        return "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone) if gone else text

    return pa.array([kept(text or "", set(gone)) for text, gone in zip(texts.to_pylist(), drops.to_pylist(), strict=True)], pa.string())


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", into: str = "lines") -> DataFrame:
    """Add the struct ``into`` with ``kept`` (the text that stays), ``n_lines`` and ``n_dropped``; a column of that name is replaced.

    A line of 20 characters or more found in three documents or more, whatever its case and outer space, is dropped from all but the
    one with the largest integer ``key``, which keeps all its copies. A null or empty text is one empty line. A row without a key counts as a
    document before all others; rows that share a key count as documents of their own, and keep or lose a line together.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    index, shards = build_index(documents, place, F.col(text))
    size = index.agg(F.sum(F.length("bits") + F.length("ranks") + F.length("fingerprints") + F.length("counts") + F.length("last"))).first()[0] or 0
    passes = max(1, -(-size // WORKER_BYTES))
    rows = documents.select(F.struct(*(c for c in documents.columns if c != into)).alias("row"), place.alias("place"), F.col(text).alias("text"), F.array().cast("array<int>").alias("drops"))
    for turn in range(passes):
        mark = _marker(documents, index.where(F.col("shard") % passes == turn).collect())
        rows = rows.withColumn("drops", F.concat("drops", mark("place", F.col("text").cast("binary"))))
        if turn + 1 < passes:
            rows = stored(rows, "marked")
    n_lines = F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) + 1
    result = F.struct(_without("text", "drops").alias("kept"), n_lines.cast("long").alias("n_lines"), F.size("drops").cast("long").alias("n_dropped"))
    return rows.select("row.*", result.alias(into))
