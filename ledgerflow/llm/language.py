"""Language identification by compression.

A text takes the fewest bytes when compressed with a dictionary of texts in its own language. The dictionaries are raw samples
of labelled texts; nothing else is learned.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from ledgerflow.llm.workers import lean

#: Each language's dictionary holds SAMPLE_CHARS of this many different texts at most. Texts, and the place in them, are drawn by hash.
SAMPLE_TEXTS, SAMPLE_CHARS = 200, 1500
#: Compression levels: the second is slower, finds more in short texts, and decides where the first leaves a narrow margin.
LEVELS = 6, 12
#: Longer texts are compressed in pieces of this many bytes. A dictionary saves most at the beginning, so that the margin between two
#: languages would shrink with the length of a text compressed as one.
PIECE = 16_000
#: A prediction is rejected if the second-best language needs less than this share of bytes more.
NARROW = 0.004
UNKNOWN = "und"


#: Runs of anything but letters.
_BETWEEN = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """A text's words in lower case, with one space before, between and after them."""
    return f" {_BETWEEN.sub(' ', text.lower()).strip()} ".encode()


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary for every non-null label, from a bounded sample of its texts."""
    drawn = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("at")).where("lang is not null and text != ''")
    start = F.pmod("at", F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    rows = rows.withColumn("text", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)))
    chosen = rows.select("lang", "at").distinct().withColumn("nth", drawn).where(F.col("nth") <= SAMPLE_TEXTS).drop("nth")
    sample = rows.join(F.broadcast(chosen), ["lang", "at"]).distinct()
    return {r.lang: letters(" ".join(r.texts)) for r in sample.groupBy("lang").agg(F.sort_array(F.collect_list("text")).alias("texts")).collect()}


class Compressors(dict):
    """For each level, the languages of a model with a compressor each, made when first asked for."""

    def __init__(self, model: dict[str, bytes]):
        self.model = sorted(model.items())

    def __missing__(self, level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
        self[level] = [(lang, self._ready(sample, level)) for lang, sample in self.model]
        return self[level]

    @staticmethod
    def _ready(sample: bytes, level: int) -> zstandard.ZstdCompressor:
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        return zstandard.ZstdCompressor(dict_data=content, write_content_size=False)


def predict(compressors: Compressors, text: str | None) -> tuple[str, float, bool]:
    """Language, confidence from 0 to 1, and whether the margin is wide enough to accept it.

    Confidence grows from 0 (two languages need the same number of bytes) to 1 by the relative margin over the second best. A text that is
    null or has no letters is ``und``, and so is every text if no language was learned.
    """
    if not compressors.model or not text or next(filter(str.isalpha, text), None) is None:
        return UNKNOWN, 0.0, False
    data = letters(text)
    pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
    for level in LEVELS:
        sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in compressors[level])
        margin = sizes[1][0] / sizes[0][0] - 1 if len(sizes) > 1 else 1.0
        if margin >= NARROW:
            break
    return sizes[0][1], margin / (margin + 0.02), margin >= NARROW


def identifier(documents: DataFrame, model: dict[str, bytes]):
    """A column function from text to a struct of ``lang``, ``score`` and ``accepted``. The model is bounded by its sample sizes."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    ready: list[Compressors] = []  # a task's own, so that idle workers hold none
    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())])

    @lean
    def predicted(text: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Compressors(shared.value))
        columns = zip(*(predict(ready[0], one.as_py()) for one in text), strict=True) if len(text) else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)], ["lang", "score", "accepted"])

    return F.arrow_udf(predicted, kind)


def held_out(key: Column) -> Column:
    """A third of the documents, told by their key, that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))
