"""All stages of the corpus pipeline on small invented documents."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "This invented line stands in many of the documents."


@pytest.fixture(scope="module")
def texts():
    """Two made-up languages with words of their own; copies, near copies, shared lines, texts without letters and a long one."""
    rng = random.Random(8)
    word = {"xa": lambda: "".join(rng.choice(["ba", "do", "ki", "lu"]) for _ in range(3)), "yo": lambda: "".join(rng.choice(["ñor", "eth", "wis", "zzu"]) for _ in range(2))}
    some = lambda lang, n: " ".join(word[lang]() for _ in range(n))
    rows = [(some(lang, 80), lang) for lang in ("xa", "yo") for _ in range(15)]
    words = rows[0][0].split()
    rows += [(rows[3][0], "xa"), (" ".join([*words[:40], "new", *words[41:]]), "xa"), (None, "xa"), ("", "yo"), ("12 34 !?", None), (some("yo", 30_000), "yo")]
    return rows + [(f"{some('xa', 30)}\n{SHARED}\n{some('xa', 30)}", None) for _ in range(4)]


def test_stages_do_what_they_say(spark, texts, out_dir):
    rows = [(i, text, lang, ["s1", "s2", None][i % 3], len(text or "")) for i, (text, lang) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    docs, kept = spark.read.parquet(f"{out_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, out_dir), name)
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        kept.append({r.doc_id: r.text for r in docs.collect()})
    language, lines, near, mixed = kept
    assert set(language) == {i for i, (text, _) in enumerate(texts) if text and any(map(str.isalpha, text))}
    assert set(lines) == set(language) and [SHARED in (lines[i] or "") for i in range(36, 40)] == [False, False, False, True]
    assert set(lines) - set(near) == {30, 31} and set(mixed) <= set(near)
    sources = Counter(r.source for r in docs.collect())
    assert set(sources) == {"s1", "s2", None}

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE))
    encoded = corpus_pipeline.run(spark, out_dir).collect()
    assert Counter(r.doc_id for r in encoded) == Counter(r.doc_id for r in docs.collect())
    for r in encoded:
        assert r.exact and list(r.ids) == library.encode(near[r.doc_id], add_special_tokens=False).ids and r.n_tokens == len(r.ids)


def test_no_documents(spark, out_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, out_dir).count() == 0
