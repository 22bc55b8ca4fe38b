"""Repaired conversations against a search over all edits, on short invented conversations."""

import random
from functools import lru_cache

import pytest

from ledgerflow.llm import turn_repair

SCHEMA = "conv_id long, turn int, role string, text string, cost string, turns string"


def cheapest(turns):
    """Cheapest cost and least edits, tried one by one: state is what was written last."""

    @lru_cache(None)
    def best(i, before, inserted):
        options = [(0, "")] if i == len(turns) and before in ("", "a") else []
        due, after = ("a", "a") if before == "u" else ("u", "u")
        steps = [(3, "I", i, after, inserted + 1)] if inserted < 3 else []
        if i < len(turns):
            steps.append((4, "D", i + 1, before, 0))
            if turns[i] != "x":
                cut = 3 * turns[i].isupper()
                steps.append((3 + cut, "R", i + 1, after, 0))
                if turns[i].lower() == due:
                    steps.append((cut, "K", i + 1, after, 0))
                if turns[i].lower() == "s" and not before:
                    steps.append((cut, "K", i + 1, "s", 0))
        for cost, edit, *rest in steps:
            if (found := best(*rest)) is not None:
                options.append((cost + found[0], edit + found[1]))
        return min(options, default=None)

    return best(0, "", 0)


@pytest.mark.parametrize("segment", [1, 3, 32])
def test_edits_are_the_cheapest(monkeypatch, segment):
    monkeypatch.setattr(turn_repair, "SEGMENT", segment)
    rng = random.Random(segment)
    for _ in range(4000):
        turns = "".join(rng.choice("suaoSUAOxuaua") for _ in range(rng.randint(0, 10)))
        assert turn_repair.cheapest_edits(turns) == cheapest(turns), turns


def test_long_conversations_take_linear_time():
    rng = random.Random(5)
    turns = "".join(rng.choice("uaUAxs") if rng.random() < 0.2 else "ua"[i % 2] for i in range(20_000))
    cost, edits = turn_repair.cheapest_edits(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost >= 4 * turns.count("x")
    assert turn_repair.cheapest_edits(turns[:150]) == cheapest(turns[:150])


@pytest.fixture(scope="module")
def conversations(spark):
    """Invented turns: sound, damaged, null in every column, repeated rows, one very long text, names that clash."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "cut off"), (2, 5, "assistant", " \n"),
        (3, None, None, None), (3, 2, "tool", "Ran."), (3, None, "assistant", "Done! "),
        (None, 1, "user", "x" * 200_000 + "."), (4, 9, "assistant", ""),
    ]
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(4)


def test_faults_and_repairs(conversations):
    found = {r.conv_id: r for r in turn_repair.repair(conversations).collect()}
    counts = {k: tuple(r[c] for c in turn_repair.COUNTS) + (r.audit,) for k, r in found.items()}
    assert counts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 14, "KDRD"), 3: (0, 1, 0, 0, 2, *cheapest("xao")),
        None: (0, 0, 0, 0, 0, 3, "KI"), 4: (0, 1, 0, 0, 0, 4, "D"),
    }
    assert [tuple(t) for t in found[2].turns] == [("user", "One."), ("assistant", "cut off")]
    assert found[4].turns == [] and [t.role for t in found[None].turns] == ["user", "assistant"]
    assert turn_repair.repair(conversations.limit(0)).count() == 0
