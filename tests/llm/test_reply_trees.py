"""Branches of reply trees against a plain walk, and texts that survive their own mark-up. All messages are invented."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import reply_trees

SCHEMA = "tree long, id long, parent long, score double, role string, text string, place string, turns string"
PARTS = ["<", "[", "\\", "|", "|im_start|>", "<|im_end|>\n", "<|im_sep|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "s>", "a", "é ", "$1", "\n", "INST]"]


@pytest.fixture(scope="module")
def messages():
    rng, rows = random.Random(11), []
    some = lambda: rng.choice([None, "", "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 12)))])
    for tree in range(25):
        ids = sorted(rng.sample(range(-20, 200), rng.randint(1, 18)))
        for i, own in enumerate(ids):
            parent = rng.choice([*ids[max(0, i - 3) : i], *ids[:i][-1:] * 3, None, 999, own, ids[-1]])
            rows.append((tree, own, parent, rng.choice([None, 0.5, 1.0, 2.0]), rng.choice(["user", "assistant", None, "odd\n<s>role"]), some()))
    chain = [(77, i, i - 1, None, "user" if i % 2 else "assistant", f"turn {i}") for i in range(150)]
    return rows + chain


@pytest.fixture(scope="module")
def table(spark, messages):
    odd = [(None, 1, None, None, "user", "no tree"), (5, None, None, None, "user", "no id"), messages[0], messages[0]]
    return spark.createDataFrame([(*row, "clash", "clash") for row in [*messages, *odd]], SCHEMA).repartition(3)


def walked(messages, best):
    trees, out = defaultdict(dict), {}
    for tree, own, parent, *rest in messages:
        trees[tree][own] = (parent, *rest)
    for tree, nodes in trees.items():
        up = {i: m[0] if m[0] in nodes and m[0] < i else None for i, m in nodes.items()}
        branches = []
        for leaf in set(nodes) - set(up.values()):
            path = [leaf]
            while up[path[0]] is not None:
                path.insert(0, up[path[0]])
            branches.append((-sum(nodes[i][1] or 0 for i in path) / len(path), leaf, [(nodes[i][2] or "", nodes[i][3] or "") for i in path]))
        out |= {(tree, leaf): (rank, turns) for rank, (_, leaf, turns) in enumerate(sorted(branches)[:best], 1)}
    return out


@pytest.mark.parametrize("best", [None, 2])
def test_branches_equal_a_plain_walk(table, messages, best):
    found = reply_trees.format_branches(table, best)
    text = reply_trees.whole_text(F.col("segments"))
    rows = found.select("tree", "leaf", "rank", reply_trees.read_turns(text).alias("read"), reply_trees.read_learned(F.col("segments")).alias("learned"), text.alias("text")).collect()
    want = walked(messages, best)
    assert len(rows) == len(want)
    for r in rows:
        rank, turns = want[r.tree, r.leaf]
        assert (r.rank, [tuple(t) for t in r.read]) == (rank, turns)
        assert r.learned == "".join(text for role, text in turns if role == "assistant")
        assert r.text.count("<|im_start|>") == r.text.count("<|im_end|>") == len(turns) and "[INST]" not in r.text and "</s>" not in r.text


def test_conversations_are_chains(spark):
    rows = [(1, 2, "user", "b"), (1, None, "system", "a"), (1, 2, "user", "b"), (2, 0, None, None)]
    found = reply_trees.format_branches(reply_trees.chains(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    read = found.select("tree", reply_trees.read_turns(reply_trees.whole_text(F.col("segments"))).alias("turns"))
    assert {r.tree: [tuple(t) for t in r.turns] for r in read.collect()} == {1: [("system", "a"), ("user", "b"), ("user", "b")], 2: [("", "")]}


def test_no_messages(table):
    assert reply_trees.format_branches(table.limit(0)).count() == 0
