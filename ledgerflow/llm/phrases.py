"""Phrases whose words occur together more often than apart, found in a weighted de Bruijn graph of the corpus.

A node of the graph is a pair of words. An edge is a run of three: it leads from its first two words to its last two, and weighs as
many as it has occurrences. Only edges are counted in the texts, and shorter counts follow from the graph: a pair occurs as often as
edges leave its node, and once more for each piece of text that ends there; a word occurs as often as the pairs that begin with
it, and once more for each piece that it ends.

Where all that enters a node goes on in one way, the edges before and behind it are one path with one count. Such paths
are the passages that the corpus repeats word for word, and no pair inside one is a phrase of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

#: Texts are counted in slices of about so many bytes, and the counts merged in as many parts as there are slices.
SLICE_BYTES = 2**23
#: What ends a piece of text. No phrase goes beyond it.
PIECE_END = r"[.,;:!?\x0A-\x0D]"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = size = 0
    for row, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
        if size and size + length > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    yield batch.slice(start)


def _words(texts: pa.Array) -> pa.DictionaryArray:
    """The words of all texts in lower case, with "." behind each piece."""
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), PIECE_END, " . ")
    words = pc.ascii_split_whitespace(pc.binary_join_element_wise(marked, pa.scalar(" ."), pa.scalar(""))).flatten()
    return words.filter(pc.not_equal(words, "")).dictionary_encode()


def _edges(lang: str, texts: pa.Array) -> pa.Table:
    """Every word's run of three with its occurrences: ``node`` (language, tab, two words) and ``next``.

    ``next`` is empty where the piece ends with the node, and null where it ends with the node's first and only word.
    """
    words = _words(texts)
    first, names = words.indices, words.dictionary
    end = pc.index(names, ".").as_py()
    ahead = lambda n: pa.concat_arrays([first.slice(n), pa.array([end] * min(n, len(first)), first.type)])
    runs = pa.table({"a": first, "b": ahead(1), "c": pc.if_else(pc.equal(ahead(1), end), end, ahead(2))}).filter(pc.not_equal(first, end))
    runs = runs.group_by(["a", "b", "c"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
    runs = runs.take(np.lexsort([runs["b"], runs["a"]])).combine_chunks()
    a, b, c = (names.take(pc.if_else(pc.equal(codes, end), None, codes)) for codes in (runs[k].combine_chunks() for k in "abc"))
    node = pc.binary_join_element_wise(pc.binary_join_element_wise(pa.scalar(lang), a, pa.scalar("\t")), b, pa.scalar(" "), null_handling="skip")
    return pa.table({"node": node, "next": pc.if_else(pc.is_valid(b), pc.fill_null(c, ""), c), "n": runs["count_all"]})


def _count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            for lang in pc.unique(part["lang"]).to_pylist():
                yield from _edges(lang, part.filter(pc.equal(part["lang"], lang))["text"]).to_batches(max_chunksize=50_000)
            pa.default_memory_pool().release_unused()


def _sum(table: pa.Table, *keys: str) -> pa.Table:
    return table.group_by(list(keys), use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})


def _merge_edges(least: int):
    """Add up the edges of some nodes, and tell how often their triples, pairs and words occur. Other parts may have more of the words."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, new = None, []
        for batch in batches:
            new.append(pa.Table.from_batches([batch]))
            if sum(map(len, new)) > max(2**18, len(edges or ())):
                edges, new = _sum(pa.concat_tables([*([edges] if edges else []), *new]), "node", "next"), []
        if not edges and not new:
            return
        edges = _sum(pa.concat_tables([*([edges] if edges else []), *new]), "node", "next")
        triples = edges.filter((pc.field("n") >= least) & (pc.binary_length(pc.field("next")) > 0))
        phrase = pc.binary_join_element_wise(triples["node"], triples["next"], " ")
        yield from pa.table({"key": phrase, "words": pa.repeat(pa.scalar(3, pa.int32()), len(triples)), "n": triples["n"]}).to_batches()
        pairs, ends = _sum(edges.filter(pc.field("next").is_valid()), "node"), edges.filter(pc.field("next").is_null())
        often = pairs.filter(pc.field("n") >= least)
        yield from pa.table({"key": often["node"], "words": pa.repeat(pa.scalar(2, pa.int32()), len(often)), "n": often["n"]}).to_batches()
        word = pc.list_element(pc.split_pattern(pairs["node"], " ", max_splits=1, reverse=True), 0)
        words = _sum(pa.table({"key": pa.chunked_array([*word.chunks, *ends["node"].chunks], pa.string()), "n": pa.chunked_array([*pairs["n"].chunks, *ends["n"].chunks], pa.int64())}), "key")
        yield from pa.table({"key": words["key"], "words": pa.repeat(pa.scalar(1, pa.int32()), len(words)), "n": words["n"]}).to_batches()

    return merge


def count_phrases(documents: DataFrame, least: int) -> DataFrame:
    """Columns ``lang``, ``phrase``, ``words`` and ``n``: all words, and the pairs and triples found ``least`` times or more."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES
    edges = texts.mapInArrow(_count_edges, "node string, next string, n long").repartition(parts, "node")
    found = edges.mapInArrow(_merge_edges(least), "key string, words int, n long").groupBy("key", "words").agg(F.sum("n").alias("n"))
    phrase = F.substring_index("key", "\t", -1)
    return found.select(F.left("key", F.length("key") - F.length(phrase) - 1).alias("lang"), phrase.alias("phrase"), "words", "n")


def repeated_passages(counts: DataFrame) -> DataFrame:
    """Columns ``lang``, ``passage`` (an array of words) and ``n``: the edges of the graph, joined wherever there is one way on.

    Each edge looks for the first edge of its path. It knows the one before it, then the one two before, then four, so
    the longest path takes as many turns as its length has binary digits. Texts enter and leave a path only at its ends, so
    there are no cycles, and a path is no longer than the longest piece of text.
    """
    pairs = counts.where("words = 2").select("lang", F.col("phrase").alias("pair"), "n")
    triples = counts.where("words = 3").select("lang", F.col("phrase").alias("triple"), "n")
    # An edge with all of a node's occurrences is the only one there.
    into = triples.select("lang", F.substring_index("triple", " ", -2).alias("pair"), F.col("triple").alias("first"), "n").join(pairs, ["lang", "pair", "n"])
    out = triples.select("lang", F.substring_index("triple", " ", 2).alias("pair"), "triple", "n").join(into, ["lang", "pair", "n"])
    begun = triples.join(out.select("lang", "triple", "first"), ["lang", "triple"], "left")
    paths, reach = stored(begun.select("lang", "triple", "n", F.coalesce("first", "triple").alias("first"), F.col("first").isNotNull().cast("int").alias("steps")), "paths"), 1
    while not paths.where(F.col("steps") == reach).isEmpty():
        further = paths.select("lang", F.col("triple").alias("first"), F.col("first").alias("begin"), F.col("steps").alias("more"))
        moved = paths.join(further, ["lang", "first"]).select("lang", "triple", "n", F.col("begin").alias("first"), (F.col("steps") + F.col("more")).alias("steps"))
        paths, reach = stored(moved, "paths"), 2 * reach
    last = F.struct("steps", F.substring_index("triple", " ", -1).alias("word"))
    joined = paths.groupBy("lang", "first").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(last))["word"].alias("rest"))
    return joined.select("lang", F.concat(F.split(F.substring_index("first", " ", 2), " "), "rest").alias("passage"), "n")


def mine(documents: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has two or three words and occurs ``least`` times or more within pieces of text (``a``). Cut in two, its parts
    occur ``l`` and ``r`` times; ``score`` is a million times a*a / (l*r), rounded down, for the cut where that is lowest. ``n`` counts the language's
    words. A pair is left out if a triple around it has at least ``covered`` percent of its occurrences. A-Z count as
    lower case. Null languages are ``und``; null and empty texts have no phrases; repeated rows count each time.
    """
    counts = stored(count_phrases(documents, least), "counts")
    passages = stored(repeated_passages(counts), "passages")

    def runs(words: int) -> DataFrame:
        starts = F.sequence(F.lit(1), F.size("passage") - (words - 1))
        return passages.select("lang", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("passage", i, words), " "))).alias("phrase"), F.col("n").alias("a"))

    around = runs(2).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    pairs = counts.where("words = 2").select("lang", "phrase", F.col("n").alias("a")).join(around, ["lang", "phrase"], "left")
    pairs = pairs.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).drop("longer")
    word = lambda i: F.substring_index(F.substring_index("phrase", " ", i), " ", -1)
    cut = lambda k, left, right: F.struct(F.lit(k).alias("cut"), left.alias("left"), right.alias("right"))
    cuts = pairs.select("*", F.inline(F.array(cut(1, word(1), word(2))))).unionByName(
        runs(3).select("*", F.inline(F.array(cut(1, word(1), F.substring_index("phrase", " ", -2)), cut(2, F.substring_index("phrase", " ", 2), word(3))))))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")).select("lang", "phrase", "a", "low.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    words = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return lowest.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
