"""Repair of conversations whose turns are missing, repeated, empty or under the wrong role.

A sound conversation has a system turn or none, then user and assistant turns by turns. Each conversation is aligned with that
pattern at every length that is worth it, by edit distance: the table of distances to the longest pattern also holds those to all shorter ones, as
they are its ends. Any repair found bounds how far the best one can leave the table's diagonal, so only that band is filled.
Where several repairs cost the same, the one whose edits come first in the alphabet is taken.

Long conversations are aligned in segments. A segment depends on the one before it only by the turn that is due next, so it is aligned for
each case, and the time grows with the number of turns and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SEGMENT = 32
GAP = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
OTHER = {"u": "a", "a": "u"}
#: What may come next: anything (nothing is there yet), the first user turn after a system turn, a user turn or an assistant turn.
START, AFTER_SYSTEM = "start", "after system"
TURN = StructType([StructField("role", StringType()), StructField("text", StringType())])
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _distances(turns: str, last: str, final: bool, most: int) -> list[dict[int, int]]:
    """For each turn, the cost of aligning it and all later ones with the last 0, 1, 2 ... letters of a pattern that ends with ``last``."""
    n = len(turns)
    table = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row, below = table[i], table[i + 1] if i < n else {}
        for k in range(max(0, n - i - most // DELETE), n - i + most // INSERT + 1):
            costs = [0] if i == n and k == 0 else []
            if k and k - 1 in row and (final or i < n):
                costs.append(row[k - 1] + INSERT)
            if k in below:
                costs.append(below[k] + DELETE)
            if k - 1 in below and turns[i] != "x":
                costs.append(below[k - 1] + _taken(turns[i], _letter(last, k)))
            if costs:
                row[k] = min(costs)
    return table


def _letter(last: str, k: int) -> str:
    """The ``k``-th letter from the end of a pattern."""
    return last if k % 2 else OTHER[last]


def _taken(turn: str, letter: str) -> int:
    return (turn.lower() != letter) * REROLE + turn.isupper() * TRUNCATED


def _edits(turns: str, last: str, final: bool, table: list[dict[int, int]], i: int, k: int) -> str:
    """The first edits in the alphabet that align the turns from ``i`` on with ``k`` letters at the cost in the table."""
    edits, n = [], len(turns)
    while i < n or k:
        cost, below = table[i][k], table[i + 1] if i < n else {}
        taken = _taken(turns[i], _letter(last, k)) if i < n and k and turns[i] != "x" and k - 1 in below else None
        if k in below and below[k] + DELETE == cost:
            edits, i = [*edits, "D"], i + 1
        elif k and (final or i < n) and k - 1 in table[i] and table[i][k - 1] + INSERT == cost:
            edits, k = [*edits, "I"], k - 1
        else:
            kept = turns[i].lower() == _letter(last, k)
            assert taken is not None and below[k - 1] + taken == cost
            edits, i, k = [*edits, "K" if kept else "R"], i + 1, k - 1
    return "".join(edits)


@lru_cache(2**16)
def _aligned(turns: str, final: bool) -> dict[tuple[str, str], tuple[int, str]]:
    """The cheapest cost and edits of a segment for each turn that may be due before and after it.

    ``turns`` has a letter for each turn: u, a, s or o (other roles), in upper case if truncated, or x if it has to go. Only the ``final``
    segment may end with an insertion; elsewhere it belongs to the next one.
    """
    n, best = len(turns), {}

    def offer(before: str, after: str, cost: int, edits: str) -> None:
        best[before, after] = min(best.get((before, after), (cost, edits)), (cost, edits))

    for state in (START, AFTER_SYSTEM, "u", "a"):
        offer(state, state, DELETE * n, "D" * n)
    system = [i for i, turn in enumerate(turns) if turn in "sS"]
    for i in system:
        offer(START, AFTER_SYSTEM, DELETE * (n - 1) + (turns[i] == "S") * TRUNCATED, "D" * i + "K" + "D" * (n - i - 1))
    for last in "ua":
        kept = [turn for turn in turns if turn != "x"]
        most = DELETE * (n - len(kept)) + sum(_taken(turn, _letter(last, len(kept) - i)) for i, turn in enumerate(kept)) + INSERT
        table, after = _distances(turns, last, final, most + INSERT), OTHER[last]
        for first in "ua":
            lengths = [k for k in table[0] if k and _letter(last, k) == first]
            cost = min((table[0][k] for k in lengths), default=None)
            for k in lengths:
                if table[0][k] == cost:
                    edits = _edits(turns, last, final, table, 0, k)
                    for before in (START, AFTER_SYSTEM, "u") if first == "u" else ("a",):
                        offer(before, after, cost, edits)
        for i in system:
            for k, rest in table[i + 1].items():
                cost = DELETE * i + (turns[i] == "S") * TRUNCATED + rest
                if k and _letter(last, k) == "u" and cost <= best.get((START, after), (cost,))[0]:
                    offer(START, after, cost, "D" * i + "K" + _edits(turns, last, final, table, i + 1, k))
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits (Delete, Insert, Keep, Rerole) of the cheapest repair of a whole conversation."""
    best = {START: (0, "")}
    for begin in range(0, len(turns), SEGMENT):
        found: dict[str, tuple[int, str]] = {}
        for (before, after), (cost, edits) in _aligned(turns[begin : begin + SEGMENT], begin + SEGMENT >= len(turns)).items():
            if before in best:
                total = (best[before][0] + cost, best[before][1] + edits)
                found[after] = min(found.get(after, total), total)
        best = found
    return min(best[state] for state in (START, "u") if state in best)


def _repaired(rows: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    out, due, turn = [], "u", iter(rows)
    for edit in edits:
        role, text = (ROLES[due], "") if edit == "I" else next(turn)
        if edit == "D":
            continue
        if edit == "R":
            role = ROLES[due]
        out.append({"role": role, "text": text})
        due = OTHER.get(role[:1], "u")
    return out


def _examined(turns: list[int | None], rows: list[tuple[str, str]]) -> dict:
    """Faults of one conversation and its repair."""
    faults, seen, letters = dict.fromkeys(COUNTS, 0), set(), []
    for role, text in rows:
        body = text.strip(GAP)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        if fault:
            faults[fault] += 1
    known = {turn for turn in turns if turn is not None}
    faults["gaps"] = max(known) - min(known) + 1 - len(known) if known else 0
    faults["illegal"] = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    faults["cost"], audit = cheapest_edits("".join(letters))
    return faults | {"audit": audit, "turns": _repaired(rows, audit)}


def _batches(found: list[dict], schema: StructType) -> list[pa.RecordBatch]:
    return pa.Table.from_pylist(found, to_arrow_schema(schema)).to_batches()


def repair(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, counts of faults, ``cost``, ``audit`` (initials of the edits) and the repaired ``turns``.

    Turns are taken by ``turn``, nulls first; those with the same number by role and text. A turn's first fault counts: ``blank``, ``duplicate`` (role
    and text came before) or ``truncated`` (no ``.``, ``!`` or ``?`` at its end). ``gaps`` are missing turn numbers, ``illegal`` the neighbours whose
    roles don't follow each other. Blank and duplicate turns are deleted. Null roles and texts are empty, null ids one conversation.

    A conversation is one record of the result, so one task reads it whole; of the others in its partition, none is kept in memory.
    """
    key = conversations.schema["conv_id"]
    schema = StructType([key, *(StructField(name, LongType()) for name in COUNTS), StructField("audit", StringType()), StructField("turns", ArrayType(TURN))])
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text"))))
        found, size = [], 0
        for conv_id, group in groupby(turns, key=lambda row: row[0]):
            group = list(group)
            found.append({"conv_id": conv_id} | _examined([row[1] for row in group], [row[2:] for row in group]))
            size += len(group)
            if size > 2000:
                yield from _batches(found, schema)
                found, size = [], 0
        yield from _batches(found, schema)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(examine, schema)
