"""Each job on small made-up texts against a plain reckoning of the same result, odd rows included."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from ledgerflow.llm import bpe, fingerprints, host_quality, language, licenses, line_dedup, mixing, near_dedup, sharding, url_filter
from ledgerflow.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, `row` string, lines string"
GAP = re.compile(r"[\x20\x09-\x0D]+")


def invented(rng, n):
    return " ".join(rng.choice(["ba", "do", "ki", "lu", "me", "no", "Ra", "ти"]) + str(rng.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: null, empty, blank, one word, exact and near copies, shared lines, one very long."""
    rng = random.Random(4)
    base = [invented(rng, n) for n in (60, 45, 80, 200, 30, 12)]
    near = [" ".join(w if i != k else "edited" for i, w in enumerate(base[0].split(" "))) for k in (3, 20, 58)]
    shared = "This invented line stands in many of them"
    lined = [f"{invented(rng, 8)}\n  {shared.upper() if i % 2 else shared} \n{invented(rng, 9)}" for i in range(5)]
    return [None, "", " \n\t", "word", "a b c", *base, *near, base[1], base[1].upper(), *lined, "long " * 50_000, invented(rng, 20_000), "no end\r\n" * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "aa", "bb"][i % 3], [None, "s1", "s2", "s3"][min(i % 9, 3)], None, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[6], None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_bpe_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    with open(path, encoding="utf-8") as f:
        own, library, rng = bpe.Tokenizer(f.read()), Library.from_file(path), random.Random(1)
    parts = [*"ab e'st \n\t\r\x1c\x85\xa0é漢😀1²_-.,!", "  ", " the", "'re", "<|endoftext|>", "ing", "aaaa", "\n\n "]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<i4").tolist() == ids, text
        assert own.decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False)
    ids = [rng.randrange(library.get_vocab_size()) for _ in range(3000)]
    assert own.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)  # not valid UTF-8


def test_bpe_encodes_many_texts_at_once(texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    with open(path, encoding="utf-8") as f:
        own, library = bpe.Tokenizer(f.read()), Library.from_file(path)
    texts = [t or "" for t in texts] + ["antidisestablishmentarian" * 9 + " <|endoftext|> the", "漢字" * 40, "x" * 63 + " " + "y" * 64]
    one_by_one, word = [], own._word
    monkeypatch.setattr(own, "_word", lambda w: one_by_one.append(w) or word(w))
    monkeypatch.setattr(bpe, "WORDS", 50)
    assert own.encode_all(texts).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert one_by_one and all(len(w.encode()) > 63 for w in one_by_one)  # short words are merged together


def test_bpe_columns(spark, docs, texts, empty, monkeypatch):
    monkeypatch.setattr(bpe, "AT_ONCE", 3)
    monkeypatch.setattr(bpe, "CHARACTERS", 1000)
    encode, decode, both, checked = bpe.codec(spark)
    rows = by_id(docs.select("doc_id", encode("text").alias("ids"), decode(encode("text")).alias("back"), both("text").alias("both"), checked("text").alias("checked")))
    assert all(rows[i].back == t for i, t in enumerate(texts)) and rows[0].ids is None and rows[1].ids == []
    assert all(r.both.asDict() == {"ids": r.ids, "decoded": r.back} for r in rows.values())
    assert all(r.checked.asDict() == {"ids": r.ids, "exact": None if r.ids is None else True} for r in rows.values())
    assert empty.select(encode("text"), both("text")).count() == 0


def test_components(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(60)] + [(5, 5), (None, 3)]
    near = defaultdict(set)
    for a, b in pairs:
        if a is not None and a != b:
            near[a].add(b), near[b].add(a)
    expected = {}
    for node in sorted(near):
        reached = [] if node in expected else [node]
        while reached:
            if (one := reached.pop()) not in expected:
                expected[one] = node
                reached += near[one]
    assert {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()} == expected


def plain_groups(texts):
    def shingles(text):
        words = [w for w in GAP.split(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


def test_crowded_regions_are_compared_completely(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "REGION_TEXTS", 3)
    crowded = spark.createDataFrame([(r, 4, i, 10) for r in (7, 8) for i in range(12)], "region long, parts long, id long, weight long")
    groups = spark.createDataFrame([(i, 0) for i in range(6)] + [(6, 6), (7, 6)], "node long, component long")
    blocks = defaultdict(set)
    for row in near_dedup._across(crowded, groups).collect():
        blocks[row.region].add(row.id)
    together = {(a, b) for block in blocks.values() for a in block for b in block}
    assert {(a, b) for a in range(6, 12) for b in range(12)} <= together


def test_links_survive_the_division_of_regions(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "REGION_TEXTS", 2)
    texts = []
    for seed in (32, 74, 133):  # invented texts: ten near copies, and one linked with two of them that shares no longer prefix with any
        rng = random.Random(seed)
        words = [f"w{rng.randrange(10**6)}" for _ in range(304)]
        texts += [" ".join("new" if i in places else w for i, w in enumerate(words)) for places in (*({i} for i in range(10)), range(30, 300, 36))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows).collect()}
    assert [found[i] for i in range(len(texts))] == plain_groups(texts)[1]


@pytest.mark.parametrize("most", [1000, 2])
def test_near_duplicates(docs, texts, empty, monkeypatch, most):
    monkeypatch.setattr(near_dedup, "REGION_TEXTS", most)
    rows, (sets, group) = by_id(near_dedup.near_duplicates(docs)), plain_groups(texts)
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert all(r.kept == (i == r.component_id) for i, r in rows.items())
    assert near_dedup.near_duplicates(empty).count() == 0


def test_repeated_lines(docs, texts, empty, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
    monkeypatch.setattr(line_dedup, "WORKER_BYTES", 100)
    rows = docs.where("doc_id is not null")
    found = {r.doc_id: r.lines for r in line_dedup.drop_repeated_lines(rows).collect()}
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in enumerate(texts):
        kept = [x for x in (text or "").split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (found[i].kept, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), (text or "").count("\n") + 1, (text or "").count("\n") + 1 - len(kept))
    assert sum(r.n_dropped for r in found.values()) >= 4
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_index_finds_exactly_its_lines():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**63, (5000, 2), dtype=np.uint64)
    table = pa.table({"line": pa.array([k.tobytes() for k in keys[:3000]], pa.binary()), "n": np.arange(3, 3003), "last": np.arange(3000) * 7})
    keys[1, 0] = keys[0, 0]
    keys[2:4, 1] = keys[0, 1]
    table = table.set_column(0, "line", pa.array([k.tobytes() for k in keys[:3000]], pa.binary()))
    counts, last = line_dedup.lookup(line_dedup.build_shard(table).to_pylist()[0], keys)
    assert counts.tolist() == [*range(3, 3003), *[0] * 2000] and last[:3000].tolist() == [i * 7 for i in range(3000)]


def test_fingerprints(docs, texts, monkeypatch, spark, empty):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 5)
    rows = by_id(fingerprints.with_next(docs.where("doc_id is not null"), "doc_id", ["text"]))
    assert [rows[i].next_text for i in range(len(texts))] == [texts[i - 1] for i in range(len(texts))]
    assert fingerprints.with_next(empty, "doc_id", ["text"]).count() == 0
    text, other = texts[8].encode(), texts[7].encode()
    one, changed, far = (fingerprints.fingerprint(t) for t in (text, text[:400] + b"new words" + text[400:], other))
    assert fingerprints.likeness(one, one) == 1 and fingerprints.likeness(one, changed) > 0.8 and fingerprints.likeness(one, far) < 0.2
    assert fingerprints.fingerprint(b"") == "0::"


def test_repetitive_texts_have_enough_pieces():
    rng = random.Random(9)
    for passage in ("long ", "no end\r\n", "aaaa", invented(rng, 12) + " "):  # made up
        text = (passage * 4000)[:16_000].encode()
        changed = text[:8000] + invented(rng, 3000).encode()[:8000]
        assert 0.3 < fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(changed)) < 0.8


def test_mixing(docs, texts, empty):
    rows = mixing.mix(docs, [3, 1, 2], 1.5).collect()
    assert len(rows) == len(texts) + 1 and sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(2), [3, 1, 2], 1.5).collect()))
    assert all(0 <= r["copies"] <= 2 for r in rows) and all(r["target"] <= 2 * r["source_size"] for r in rows)
    assert abs(sum({r["source_size"]: r["target"] for r in rows}.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-3
    largest = max(r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source_size"]] += r["copies"] * r["size"]
        target[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= largest / 2 + 1 for s in target)
    assert mixing.mix(empty, [1]).count() == 0


def test_languages(spark, empty):
    rng = random.Random(6)
    sound = {"aa": ["tion", "ing", "the", "er"], "bb": ["ung", "sch", "der", "keit"]}  # invented languages
    say = lambda lang, n: " ".join("".join(rng.choices(sound[lang], k=rng.randint(1, 3))) for _ in range(n))
    rows = [(i, say(lang := ["aa", "bb"][i % 2], 40), lang) for i in range(300)]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", None), (902, "", "bb")], "doc_id long, text string, lang string").withColumn("held_out", language.held_out(F.col("doc_id")))
    identify = language.identifier(df, language.learn(df.where("not held_out")))
    found = {r.doc_id: r.p for r in df.select("doc_id", identify("text").alias("p")).collect()}
    assert sum(found[i].lang == lang for i, _, lang in rows) >= 295
    assert all(found[i].lang == "und" and not found[i].accepted for i in (900, 901, 902))
    nothing = language.identifier(empty, language.learn(empty))
    assert df.select(nothing("text").alias("p")).where("p.lang != 'und'").count() == 0


def test_long_texts_keep_their_language():
    rng = random.Random(7)
    stems = {lang: ["".join(rng.choices(sounds, k=rng.randint(2, 4))) for _ in range(3000)] for lang, sounds in (("aa", ["ti", "on", "the", "er", "a"]), ("bb", ["un", "sch", "er", "ei", "a"]))}  # invented languages
    say = lambda lang, n: " ".join(rng.choices(stems[lang], k=n))
    compressors = language.Compressors({lang: language.letters(say(lang, 5000)) for lang in stems})
    short, long = (language.predict(compressors, say("aa", n)) for n in (2000, 1_000_000))
    assert short[0] == long[0] == "aa" and short[2] and long[2] and long[1] > 0.8 * short[1]


def test_copies_take_one_place_in_the_sample(spark):
    texts = [f"text {chr(97 + i)}{chr(98 + i)}" for i in range(20)]  # made up
    rows = [(t, "aa") for t in texts for _ in range(language.SAMPLE_TEXTS)]
    sample = language.learn(spark.createDataFrame(rows, "text string, lang string"))["aa"].decode()
    assert sorted(sample.split()) == sorted(" ".join(texts).split())


def test_url_rules_reach_aliases(spark):
    canonical = '<link rel="canonical" href="http://{}">'.format
    pages = [  # invented addresses
        (1, "http://Bad.example/x", None), (2, "https://copy.example/y?a=1#z", canonical("bad.example/x/")), (3, "http://third.example/", '<meta http-equiv="refresh" content="0; url=https://copy.example/y?a=1">'),
        (4, "http://free.example/ok/1", canonical("bad.example/x")), (5, None, None), (6, "no scheme", ""), (7, "http://alone.example", "<p>"), (8, "http://late.example/", canonical("good.example/ok/")), (9, "http://bad.example/late", canonical("late.example")),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = [url_filter.Rule("block", "bad.example"), url_filter.Rule("allow", "good.example", "/ok")]
    rows = {r.page_id: r for r in url_filter.judge(df, rules).collect()}
    assert {i: r.verdict for i, r in rows.items()} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "block"}
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("bad.example", "/x", "bad.example/") and rows[5].host == rows[6].path == "" and rows[2].rule is None
    allowed = {r.page_id: r.verdict for r in url_filter.judge(df, [*rules, url_filter.Rule("allow", "free.example")]).collect()}
    assert [allowed[i] for i in (1, 2, 3, 4)] == ["block", "allow", "allow", "allow"]
    assert url_filter.judge(df.limit(0), rules).count() == 0


def test_relative_links_start_from_the_page(spark):
    links = {"de/x.html": "a.example/b/de/x.html", "../x": "a.example/x", "?p=2": "a.example/b/c?p=2", "/top/./y": "a.example/top/y", "../../../z": "a.example/z", "//b.example/q": "b.example/q", "mailto:me": None}  # invented addresses
    pages = spark.createDataFrame([("http://a.example/b/c?old=1", f'<link rel="canonical" href="{to}">') for to in links], "url string, html string")
    assert sorted(str(r.b) for r in url_filter.page_links(pages).collect()) == sorted(map(str, links.values()))


def test_shards(spark, docs, texts, empty, tmp_path):
    rows = sharding.shard(docs, 4, str(tmp_path)).collect()
    places = defaultdict(list)
    for r in rows:
        places[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) + 1 and all(sorted(p) == list(range(len(p))) for p in places.values())
    even = spark.range(20_000).selectExpr("id doc_id", "repeat('x', int(id % 50)) text")
    old = {r.doc_id: r.shard for r in sharding.shard(even, 5, str(tmp_path / "even")).collect()}
    new = {r.doc_id: r for r in sharding.shard(even, 6, str(tmp_path / "even"), version=1).collect()}
    moved = sum(old[i] != r["shard"] for i, r in new.items())
    loads = Counter()
    for r in new.values():
        loads[r["shard"]] += r["size"]
    assert moved < 5000 and max(loads.values()) < 1.03 * min(loads.values())
    assert sharding.shard(empty, 3).count() == 0


def test_host_quality(docs, texts, empty, spark):
    rows = by_id(host_quality.measures(docs).withColumnRenamed("key", "doc_id"))
    for i, text in enumerate(texts):
        words = [w for w in GAP.split(text or "") if w]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            if times[w] > 1:
                covered.update(range(k, k + 8))
        assert (rows[i].n_words, rows[i].n_repeat_words, rows[i].word_chars) == (len(words), len(covered), sum(map(len, words)))
    good, bad = " ".join(f"w{i}" for i in range(40)), "few words"
    hosts = spark.createDataFrame([(i, good if i % 10 == 0 or i < 100 else bad, "clean" if i < 100 else "poor") for i in range(200)] + [(900, good, None), (901, good, "small")], "doc_id long, text string, source string")
    kept = {r.doc_id for r in host_quality.judge(hosts).where("kept").collect()}
    assert kept == {*range(100), 900, 901}
    assert host_quality.judge(empty).count() == 0


def test_hosts_fail_by_any_rule(spark):
    good = " ".join(f"word{i}" for i in range(40))
    odd = {  # made-up junk
        "symbols": " ".join(f"fr{i}om***" for i in range(40)), "short": " ".join("abcdefghijklmnopqrstuvwxyz0123456789"), "long": " ".join(f"{i}abcdefghijkl" for i in range(40)),
        "lines": "\n".join([good, *["one more", "and on"] * 3]),
    }
    chinese = " ".join(chr(0x4E00 + i) * 15 for i in range(40))
    rows = [(host, text if i % 10 else good) for host, text in odd.items() for i in range(100)] + [(host, text) for host, text in (("clean", good), ("unspaced", chinese)) for _ in range(100)]
    judged = host_quality.judge(spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string"))
    assert judged.where("base_failed").count() == 0
    assert {r.source: r["count"] for r in judged.where("kept").groupBy("source").count().collect()} == {"clean": 100, "unspaced": 100}


def test_licenses(docs, spark):
    rng = random.Random(8)
    lines = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 3.", "All of it is under a license of our own."]
    rows = [(i, f"{invented(rng, 12)}\n{lines[i % 5] if i % 5 < 4 else invented(rng, 9)}") for i in range(60)]
    found = {(r.doc_id, r.line): r.family for r in licenses.find_licenses(spark.createDataFrame([*rows, (99, None), (98, "")], "doc_id long, text string")).collect()}
    families = ["MIT", "Apache", "GPL"]
    assert {k: v for k, v in found.items() if v != "unknown"} == {(i, 1): families[i % 5] for i in range(60) if i % 5 < 3}


def test_wrapped_and_tagged_licenses(docs, spark):
    """Made-up documents around public notices: wrapped lines, tags, comment marks, a notice deep in a long line, and talk of permission."""
    rng = random.Random(9)
    mit = "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated documentation files, to deal\nin it without restriction."
    texts = {
        1: (f"{invented(rng, 20)}.\n\n{mit}", {(2, "MIT")}),
        2: ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public\n# License as published by the Free Software Foundation.", {(1, "GPL")}),
        3: ("SPDX-License-Identifier: MIT", {(0, "MIT")}),
        4: (f"{invented(rng, 9)}.\r\n \r\nISC License", {(2, "ISC")}),
        5: (f"{invented(rng, 400)} Licensed under the Apache License, Version 2.0. {invented(rng, 400)}", {(0, "Apache")}),
        6: ("She asked for permission.", set()),
        7: ("", set()),
        8: (None, set()),
    }
    rows = [(i, text, "clash", "clash") for i, (text, _) in texts.items()] + [(100 + i, f"{invented(rng, 30)}.\n{invented(rng, 12)}.", "", "") for i in range(200)]
    schema = "doc_id long, text string, words string, `row` string"
    found = licenses.find_licenses(spark.createDataFrame([*rows, rows[2]], schema)).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == sorted([(i, *f) for i, (_, wanted) in texts.items() for f in wanted] + [(3, 0, "MIT")])
    assert licenses.find_licenses(spark.createDataFrame([], schema)).count() == 0
