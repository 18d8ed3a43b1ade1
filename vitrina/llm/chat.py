"""Reply trees as training conversations.

Messages name the message they reply to.  Self-joins that double their reach
each time list the messages on the way from every leaf to its root.  The best
rated of a tree's branches are formatted, each as one conversation, with a mask
over what the assistant said.  All of it runs on built-in functions.

A turn is written as ``<|role|>text<|end|>`` and a line break.  A backslash goes
into every control string of this and other common formats that stands in a
text, and before every backslash, so the text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.llm.staging import staged

END = "<|end|>\n"
TRAINED_ROLE = "assistant"
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|/?SYS>|</?SYS>>)"
_TURN = r"(?s)^<\|((?:[^|\\]|\\.)*+)\|>(.*)$"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branches(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``node`` and ``depth`` (0 at the leaf) of every message on every way from a leaf to its root.

    ``messages`` has ``tree``, ``node`` and ``parent``.  A reply comes after
    what it replies to: a message whose parent is missing, absent from its tree
    or not of a lower ``node`` is a root.
    """
    known = messages.select("tree", F.col("node").alias("parent"))
    jumps = messages.where("parent < node").select("tree", "node", "parent").join(known, ["tree", "parent"], "left_semi").select("tree", "node", "parent")
    leaves = messages.select("tree", "node").join(jumps.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    reached, step = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("depth")), 1
    jumps = staged(jumps, "reply-links")
    while not jumps.isEmpty():
        further = reached.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("parent").alias("node"), (F.col("depth") + step).alias("depth"))
        reached = staged(reached.union(further), "reply-branches")
        onward = jumps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumps = staged(jumps.join(onward, ["tree", "parent"]).select("tree", "node", F.col("above").alias("parent")), "reply-links")
        step *= 2
    return reached


def conversations(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """The ``best`` branches of each tree as conversations (all if None), with their ``rank`` in the tree.

    ``messages`` has ``tree``, ``node`` (one row each), ``parent``, ``role``,
    ``text`` and ``score``.  Branches rank by the mean score of their messages,
    unrated ones counting 0, then by the earlier leaf.  ``formatted`` is the
    conversation; ``loss`` lists the ranges of code points in it, ``first`` up
    to ``last``, that the assistant said.  Null roles and texts count as empty.
    """
    messages = messages.select("tree", "node", "parent", "role", "text", "score")
    paths = branches(messages)
    rated = paths.join(messages.select("tree", "node", "score"), ["tree", "node"])
    ranked = rated.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    chosen = ranked if best is None else ranked.where(F.col("rank") <= best)
    text, role = escape(F.coalesce("text", F.lit(""))), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("|"), F.lit("\\|"))
    turn = F.struct((-F.col("depth")).alias("place"), F.concat(F.lit("<|"), role, F.lit("|>")).alias("head"), text.alias("text"),
                    F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"))
    turns = paths.join(chosen.select("tree", "leaf", "rank"), ["tree", "leaf"]).join(
        messages.select("tree", "node", "role", "text"), ["tree", "node"]).groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def add(state: Column, t: Column) -> Column:
        first = state["at"] + F.length(t["head"])
        last = first + F.length(t["text"])
        return F.struct(
            F.when(t["trained"], F.concat(state["loss"], F.array(F.struct(first.alias("first"), last.alias("last"))))).otherwise(state["loss"]).alias("loss"),
            (last + len(END)).alias("at"))

    start = F.struct(F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("loss"), F.lit(0).alias("at"))
    return turns.select(
        "tree", "leaf", "rank", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", start, add, lambda s: s["loss"]).alias("loss"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, each with ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|end\|>\n", -1)
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.struct(
        unescape(F.regexp_extract(t, _TURN, 1)).alias("role"), unescape(F.regexp_extract(t, _TURN, 2)).alias("text")))


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(loss, lambda r: unescape(F.substring(formatted, r["first"] + 1, r["last"] - r["first"]))), "")


def linear_trees(turns: DataFrame) -> DataFrame:
    """Messages in which each turn replies to the one before it, from rows with ``conv_id``, ``turn``, ``role`` and ``text``."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node")).select(
        F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format whole conversations and describe each as read back from its formatted text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns with equal
    numbers stand by role, then text.  Rows without a conversation are left out.
    """
    messages = staged(linear_trees(turns.where("conv_id is not null")), "conversation-turns")
    done = conversations(messages).select(
        F.col("tree").alias("conv_id"), read_back(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss")).alias("said"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"), F.length("said").cast("long").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"), "formatted_chars")
