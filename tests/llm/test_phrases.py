"""Mined phrases and passages against plain counting, on small invented texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, words string"
LEAST = 3


def pieces(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower)]


def counted(rows):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for words in pieces(text):
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def plainly_mined(rows, top):
    out = []
    for lang, f in counted(rows).items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < LEAST:
                continue
            if len(phrase) == 2 and any(len(t) == 3 and phrase in (t[:2], t[1:]) and n >= LEAST and 100 * n >= 50 * a for t, n in f.items()):
                continue
            score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Random words of a small vocabulary, a long passage in several texts, one word over and over, odd spacing and nulls."""
    rng = random.Random(13)
    some = lambda n: "".join(rng.choice(["a", "B", "c", "dé", "E", "漢", "x\x00", "+", '"q"']) + rng.choice([" ", " ", "\t", "  ", ", ", ".\n", " \x1f "]) for _ in range(n))
    passage = " ".join(f"w{i}" for i in range(75))
    texts = [some(rng.randint(0, 60)) for _ in range(60)] + [f"{some(4)} {passage} {some(3)}" for _ in range(4)] + [passage] * 2
    texts += ["ha " * 40, "ho hi " * 30, None, "", " \t", "...", "alone", "two words", "\r\n"]
    langs = ["en", "en", "fr", None, "a b\tc"]
    return [(text, langs[i % 5]) for i, text in enumerate(texts)] + [(passage, "en")] * 4


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(None if i % 7 == 0 else 5, text, lang, 1, "clash", "clash") for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(3)


@pytest.mark.parametrize("top", [2000, 4])
def test_phrases_equal_plain_counting(docs, rows, top):
    found = phrases.mine(docs, least=LEAST, top=top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sorted(map(tuple, found.collect())) == plainly_mined(rows, top)


def test_slices_do_not_change_the_counts(docs, rows, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 300)
    assert sorted(map(tuple, phrases.mine(docs, least=LEAST).collect())) == plainly_mined(rows, 2000)


def test_passages_are_the_paths_without_branches(docs, rows):
    found = phrases.repeated_passages(phrases.count_phrases(docs, LEAST)).collect()
    counts = counted(rows)
    edges = Counter((r.lang, *r.passage[i : i + 3]) for r in found for i in range(len(r.passage) - 2))
    assert edges == Counter((lang, *p) for lang, f in counts.items() for p, n in f.items() if len(p) == 3 and n >= LEAST)
    for r in found:
        f = counts[r.lang]
        assert {f[tuple(r.passage[i : i + 3])] for i in range(len(r.passage) - 2)} == {r.n}
        assert {f[tuple(r.passage[i : i + 2])] for i in range(1, len(r.passage) - 2)} <= {r.n}
    assert max(len(r.passage) for r in found if r.lang == "en") >= 75


def test_no_texts(spark):
    assert phrases.mine(spark.createDataFrame([], SCHEMA)).count() == 0
