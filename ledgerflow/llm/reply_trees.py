"""Conversations for training, taken from trees of replies: every branch from its first message to a last one, marked up as one text.

Branches are found by joining the table of replies with itself: each last message knows the one before it, then the two before that, then four
more, so the longest branch takes as many joins as its length has binary digits. Branches are ranked by the scores of their messages.

Each turn is ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line end. Where a role or text itself holds such a mark, or
one that other chat formats use, a backslash behind the mark's first character takes its force away. A backslash already there gets
another, so that reading the text gives back what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

BEGIN, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: What follows the first character of a control string: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
CONTROL = r"\|\w+\|>|/?s>|/?INST\]|</?SYS>>"


def escape(text: Column) -> Column:
    """Take the force from control strings in a text."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Give back the text that was escaped."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL})", "$1$2")


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (``role`` and ``text``) that a marked-up conversation holds."""
    turns = F.filter(F.split(text, rf"\Q{END}\E"), lambda turn: turn != "")
    role = lambda turn: F.substring(F.substring_index(turn, MIDDLE, 1), len(BEGIN) + 1, 2**31 - 1)
    return F.transform(turns, lambda turn: F.struct(unescape(role(turn)).alias("role"), unescape(F.substring_index(turn, MIDDLE, -1)).alias("text")))


def read_learned(segments: Column) -> Column:
    """What the loss mask covers, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chains(conversations: DataFrame) -> DataFrame:
    """Messages of conversations without branches (``conv_id``, ``turn``, ``role``, ``text``): each turn answers the one before it.

    Turns are taken by ``turn``, nulls first; those with the same number by role and text.
    """
    rows = conversations.select("conv_id", "turn", "role", "text", F.xxhash64("role", "text").alias("content"))
    rows = rows.withColumn("id", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "content")).cast("long"))
    return rows.select(F.col("conv_id").alias("tree"), "id", (F.col("id") - 1).alias("parent"), F.lit(None).cast("double").alias("score"), "role", "text")


def _branches(messages: DataFrame) -> DataFrame:
    """Columns ``tree``, ``leaf``, ``score`` (the mean of the branch's messages) and ``path``: the places of its messages, first message first."""
    nodes = stored(messages.select("tree", "id", "place", "parent", F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    older = nodes.select("tree", F.col("id").alias("parent"), F.col("place").alias("up"), F.col("score").alias("above"))
    up = stored(nodes.where("parent < id").join(older, ["tree", "parent"]).select("tree", "place", "up", "above"), "replies")
    leaves = nodes.join(up.select("tree", F.col("up").alias("place")), ["tree", "place"], "left_anti")
    found = leaves.select("tree", F.col("place").alias("leaf"), "place", "score")
    while not up.isEmpty():
        more = found.join(up, ["tree", "place"]).select("tree", "leaf", F.col("up").alias("place"), F.col("above").alias("score"))
        found = stored(found.unionByName(more), "branches")
        further = up.select("tree", F.col("place").alias("up"), F.col("up").alias("next"), F.col("above").alias("score"))
        up = stored(up.join(further, ["tree", "up"]).select("tree", "place", F.col("next").alias("up"), F.col("score").alias("above")), "replies")
    return found.groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.array_sort(F.collect_list("place")).alias("path"))


def _segments(turns: Column) -> Column:
    segment = lambda text, loss=F.lit(False): F.struct(text.alias("text"), loss.alias("loss"))
    marked = lambda turn: F.array(segment(F.concat(F.lit(BEGIN), escape(turn["role"]), F.lit(MIDDLE))), segment(escape(turn["text"]), turn["learn"]), segment(F.lit(END)))
    return F.flatten(F.transform(turns, marked))


def format_branches(messages: DataFrame, best: int | None = None, learn: str = "assistant") -> DataFrame:
    """One row per branch: ``tree``, ``leaf``, ``rank``, ``score`` and ``segments``, which joined are the marked-up conversation.

    ``messages`` has ``tree``, ``id`` (whole numbers that grow as a tree does), ``parent``, ``score``, ``role`` and ``text``. The ``best`` branches
    of each tree are kept, or all: those with the highest mean score first, null scores counting 0, then those whose last message is older.
    A segment has ``text`` and ``loss``, which is true for the texts of the role to ``learn``. Null roles and texts are empty.

    A message whose parent is missing, or not older than itself, begins a tree of its own. Of messages that repeat an id, one is
    kept. Messages without a tree or an id are left out. A tree is gathered in one task, as each of its branches is in the result.
    """
    rows = messages.select("tree", "id", "parent", "score", "role", "text", F.xxhash64("parent", "score", "role", "text").alias("content"))
    rows = rows.where("tree is not null and id is not null").withColumn("place", F.dense_rank().over(Window.partitionBy("tree").orderBy("id")))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("tree", "id").orderBy("content"))).where("copy = 1")
    turn = F.struct("place", "id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.coalesce(F.col("role") == learn, F.lit(False)).alias("learn"))
    trees = rows.groupBy("tree").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    branches = _branches(rows).withColumn("rank", rank)
    branches = branches if best is None else branches.where(F.col("rank") <= best)
    turns = F.transform("path", lambda place: F.element_at("turns", place))
    return trees.join(branches, "tree").select("tree", F.element_at("turns", F.col("leaf"))["id"].alias("leaf"), "rank", "score", _segments(turns).alias("segments"))
