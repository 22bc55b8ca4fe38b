"""Byte-pair encoding and decoding with the vocabulary of a byte-level tokenizer file.

A word is encoded from left to right. For each of its prefixes there is exactly one token that ends the prefix's encoding:
of all vocabulary entries that end there, the one that may follow the last token of what stands before it. Keeping that
token for every prefix and walking back from the end gives the same ids as merging pairs by rank, in linear time even
for a word as long as the text.

Most words are short and frequent. The different ones of many texts are merged by rank, all at once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

DEFAULT_FILE = "byte_bpe_50k.json"
#: How byte-level tokenizers divide a text into words before they merge bytes.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: About this many characters of text are encoded at once. Words of more bytes than LONGEST are encoded one by one, others this many at a time.
CHARACTERS, LONGEST, WORDS = 16_000_000, 63, 8192
#: A worker remembers for this many pairs of tokens whether one may follow the other.
REMEMBERED = 160_000
#: Texts are decoded this many at a time, so that few of them are in memory twice.
AT_ONCE = 500


def _byte_letters() -> dict[str, str]:
    """The letters that stand for the 256 bytes in tokenizer files: printable bytes are themselves, others follow from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class Tokenizer:
    """Encodes texts to ids and back as the file's own library does, special tokens in the text included."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        letters, vocabulary = _byte_letters(), file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.texts = {i: "".join(map(letters.get, t)) for t, i in vocabulary.items() if t not in self.special}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.halves = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in pairs}
        self.rank = dict.fromkeys(self.texts, -1) | {i: self.merges[h] for i, h in self.halves.items()}
        self.endings = ahocorasick.Automaton()
        for i, t in self.texts.items():
            if len(t) > 1:
                self.endings.add_word(t, (i, len(t)))
        self.single = {t: i for i, t in self.texts.items() if len(t) == 1}
        self.endings.make_automaton()
        self.follows: dict[tuple[int, int], bool] = {}
        self.no_token, self.no_merge = max(self.texts) + 1, len(pairs)
        self.letters = np.array([self.single.get(chr(b), self.no_token) for b in range(256)])
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        ranks = sorted((self._pair(a, b), rank) for (a, b), rank in self.merges.items())
        self.pairs, self.pair_ranks = np.array([*ranks, (np.iinfo(np.int64).max, self.no_merge)], np.int64).T.copy()
        self.bytes = {i: t.encode("latin-1") for i, t in self.texts.items()} | {i: t.encode() for t, i in self.special.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def may_follow(self, a: int, b: int) -> bool:
        """Whether merging leaves a boundary between these two tokens.

        Undoes the merges beside the boundary, the latest first. If the two tokens that then meet there would have
        merged before the merge just undone, the boundary would not have lasted. Of equal merges, the left one comes first.
        """
        x, y, before = a, b, len(self.merges)
        while lasts := self.merges.get((x, y), before) >= before:
            if self.rank[x] > self.rank[y]:
                before, x = self.rank[x], self.halves[x][1]
            elif self.rank[y] >= 0:
                before, y = self.rank[y] + 1, self.halves[y][0]
            else:
                break
        if len(self.follows) >= REMEMBERED:
            self.follows.clear()
        self.follows[a, b] = lasts
        return lasts

    def _word(self, word: str) -> bytes:
        """The ids of one word."""
        word = word.encode().decode("latin-1")
        # A prefix ends in its last byte alone unless a longer token may follow what stands before that token.
        last, sizes, known = [-1, *map(self.single.__getitem__, word)], [1] * (len(word) + 1), self.follows
        for end, (token, size) in self.endings.iter(word):
            end += 1
            if sizes[end] > 1:
                continue
            before = last[end - size]
            follows = size == end or known.get((before, token))
            if follows or (follows is None and self.may_follow(before, token)):
                last[end], sizes[end] = token, size
        ids, end = array("i"), len(word)
        while end:
            ids.append(last[end])
            end -= sizes[end]
        ids.reverse()
        return ids.tobytes()

    def _pair(self, a, b):
        """One number for two tokens."""
        return a * (self.no_token + 1) + b

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs = self._pair(a, b)
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], self.no_merge)

    def _merge(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of words of similar length: in each step, every word merges its pair of lowest rank, of equal ones the left one."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        columns = np.arange(sizes.max() + 1)
        result = np.full((len(words), len(columns)), self.no_token)
        result[columns < sizes[:, None]] = self.letters[np.frombuffer(b"".join(words), np.uint8)]
        tokens, ranks, rows = result.copy(), self._ranks(result[:, :-1], result[:, 1:]), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            if (ended := best == self.no_merge).any():
                result[rows[ended]] = tokens[ended]
                tokens, ranks, rows, at, best = (x[~ended] for x in (tokens, ranks, rows, at, best))
            behind, row = columns[:-1] > at[:, None], np.arange(len(rows))
            tokens[:, :-1] = np.where(behind, tokens[:, 1:], tokens[:, :-1])
            ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            tokens[row, at] = self.merged[best]
            ranks[row, at] = self._ranks(tokens[row, at], tokens[row, at + 1])
            row, at = row[at > 0], at[at > 0]
            ranks[row, at - 1] = self._ranks(tokens[row, at - 1], tokens[row, at])
        there = result != self.no_token
        ids, ends = result[there].astype(np.int32).tobytes(), (4 * there.sum(1).cumsum()).tolist()
        return (ids[start:end] for start, end in zip([0, *ends], ends))

    def _words(self, text: str) -> list[str]:
        """The words and special tokens of a text."""
        if self.special and any(s in text for s in self.special):
            return [word for part in self.special_split.split(text) for word in ([part] if part in self.special else WORD.findall(part))]
        return WORD.findall(text)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of different words, four bytes each."""
        coded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        ids = [np.int32(self.special[word]).tobytes() if word in self.special else self._word(word) if size > LONGEST else b"" for word, size in zip(words, sizes.tolist())]
        short = [i for i in np.argsort(sizes, kind="stable").tolist() if not ids[i]]
        for start in range(0, len(short), WORDS):
            alike = short[start : start + WORDS]
            for i, merged in zip(alike, self._merge([coded[i] for i in alike])):
                ids[i] = merged
        return ids

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        """The ids of each whole text."""
        words, counts = [pa.array([], pa.string())], [0]
        for text in texts:
            words.append(pa.array(self._words(text), pa.string()))
            counts.append(len(words[-1]))
        found = pa.concat_arrays(words).dictionary_encode()
        ids = self._encode_words(found.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        each = pa.ListArray.from_arrays(pa.array([0, *sizes.cumsum()], pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        ends = np.concatenate([[0], sizes[found.indices.to_numpy()].cumsum()])[np.cumsum(counts)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each.take(found.indices).flatten())

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        return self.encode_all([text]).values.to_numpy().tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character give U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Codec(NamedTuple):
    """Column functions of one tokenizer; null stays null.

    Spark would encode anew for a decoder put on an encoder, so two of them do both at once.
    """

    encode: Callable[[Column], Column]  #: text to ``array<int>``
    decode: Callable[[Column], Column]  #: ids to text
    both: Callable[[Column], Column]  #: text to a struct of ``ids`` and ``decoded``
    checked: Callable[[Column], Column]  #: text to a struct of ``ids`` and ``exact``, whether decoding them gives the text back


def codec(spark: SparkSession, file: str | None = None) -> Codec:
    """The functions of a tokenizer file.

    ``file`` is on the driver, by default ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    Executors get its content (a few MB) from Spark.
    """
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    ready: dict[str, Tokenizer] = {}  # a task's own, so that idle workers hold none

    def tokenizer() -> Tokenizer:
        if not ready:
            ready["tokenizer"] = Tokenizer(definition.value)
        return ready["tokenizer"]

    def encoded(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # what this worker's earlier tasks and batches left
        done, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size >= CHARACTERS:
                done.append(tokenizer().encode_all(waiting))
                waiting, size = [], 0
        ids = pa.concat_arrays([*done, tokenizer().encode_all(waiting)])
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decoded(ids: pa.Array) -> pa.Array:
        decode = tokenizer().decode
        return pa.array([decode(one.values.to_numpy()) if one.is_valid else None for one in ids], pa.string())

    def both(texts: pa.Array) -> pa.Array:
        ids = encoded(texts)
        parts = [decoded(ids.slice(start, AT_ONCE)) for start in range(0, max(len(ids), 1), AT_ONCE)]
        return pa.StructArray.from_arrays([ids, pa.concat_arrays(parts)], ["ids", "decoded"])

    def checked(texts: pa.Array) -> pa.Array:
        ids, decode = encoded(texts), tokenizer().decode
        exact = [decode(one.values.to_numpy()) == text.as_py() if one.is_valid else None for one, text in zip(ids, texts)]
        return pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], ["ids", "exact"])

    ids_type = ArrayType(IntegerType())
    both_type = StructType([StructField("ids", ids_type), StructField("decoded", StringType())])
    checked_type = StructType([StructField("ids", ids_type), StructField("exact", BooleanType())])
    return Codec(F.arrow_udf(encoded, ids_type), F.arrow_udf(decoded, StringType()), F.arrow_udf(both, both_type), F.arrow_udf(checked, checked_type))


def ids_text(ids: Column) -> Column:
    """Ids in decimal, joined by commas."""
    return F.concat_ws(",", ids.cast("array<string>"))
