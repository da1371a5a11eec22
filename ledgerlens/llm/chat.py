"""Conversations from trees of replies, formatted for training.

A message names the one it answers, so several replies make a tree and each path from
its root to a leaf is a possible conversation. Paths come from self-joins that double
the distance each time: after the first, every message knows its parent's parent, then
the one four steps up, and so on. The same jumps add up the scores along a path, which
rank a tree's branches, and then list the messages of the chosen ones.

The template puts each turn between ``<|im_start|>role`` and ``<|im_end|>``. Control
strings inside a text are changed so that they can't end a turn, and ``read_turns`` gives
back exactly what was formatted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without ``<|`` followed by anything but another ``|``."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escaped_role(role: Column) -> Column:
    """A role also may not hold the line break that ends it."""
    return F.replace(escaped(role), F.lit("\n"), F.lit("<|n"))


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit("<|n"), F.lit("\n")))


def thread(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each answering the one before.

    Rows with equal turns follow each other by role, then text; a null turn comes first.
    """
    nth = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select(F.col("conv_id").alias("tree_id"), nth.alias("message_id"), (nth - 1).alias("parent_id"),
                       "role", "text", F.lit(0.0).alias("score"))


def _jumps(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each message's total score back to its root, and where 1, 2, 4, ... steps up lead."""
    nodes = messages.select("tree_id", F.col("message_id").alias("node"))
    parents = nodes.withColumnRenamed("node", "up")
    at = stored(messages.select("tree_id", F.col("message_id").alias("node"), F.col("parent_id").alias("up"),
                                F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
                .join(parents.withColumn("_known", F.lit(True)), ["tree_id", "up"], "left")
                .select("tree_id", "node", F.when(F.col("_known"), F.col("up")).alias("up"), "total"), "jumps")
    rows, jumps = at.count(), []
    done, climbing = at.where("up is null"), at.where("up is not null")
    while not climbing.isEmpty() and 1 << len(jumps) <= rows:  # a ring of replies never ends
        jumps.append(climbing.select("tree_id", "node", "up"))
        above = done.union(climbing).select("tree_id", F.col("node").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"))
        moved = stored(climbing.join(above, ["tree_id", "up"]).select(
            "tree_id", "node", F.col("_up").alias("up"), (F.col("total") + F.col("_total")).alias("total")), "jumps")
        done, climbing = done.union(moved.where("up is null")), moved.where("up is not null")
    return done.select("tree_id", "node", "total"), jumps


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages on the ``branches`` root-to-leaf paths of each tree with the highest total scores.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. Returns tree_id,
    branch (from 1, the best; ties go to the smaller leaf), step (from 0 at the leaf up),
    role and text. A message whose parent is null or absent is a root; a null score counts
    as zero. Rows with a null tree_id or message_id and replies that answer each other in a
    ring belong to no path. Ids must be unique in their tree.
    """
    messages = messages.where("tree_id is not null and message_id is not null")
    totals, jumps = _jumps(messages)
    answered = messages.select("tree_id", F.col("parent_id").alias("node"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("total"), "node")
    path = stored(totals.join(answered, ["tree_id", "node"], "left_anti")
                  .withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
                  .select("tree_id", "branch", "node", F.lit(0).cast("long").alias("step")), "paths")
    for power, jump in enumerate(jumps):
        path = stored(path.union(path.join(jump, ["tree_id", "node"]).select(  # else each round's plan holds the last one twice
            "tree_id", "branch", F.col("up").alias("node"), (F.col("step") + (1 << power)).alias("step"))), "paths")
    texts = messages.select("tree_id", F.col("message_id").alias("node"), "role", "text")
    return path.join(texts, ["tree_id", "node"]).select("tree_id", "branch", "step", "role", "text")


def format_paths(paths: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per path: tree_id, branch, formatted and loss.

    ``loss`` lists start and end (exclusive, in characters) of every text of ``learned_role``
    within ``formatted``. Null roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), _escaped_role(role), F.lit("\n"))
    before = Window.partitionBy("tree_id", "branch").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    turns = (paths.select("tree_id", "branch", "step", (role == learned_role).alias("learned"), head.alias("head"), escaped(text).alias("body"))
             .withColumn("piece", F.concat("head", "body", F.lit(END)))
             .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head"))
             .withColumn("end", F.col("start") + F.length("body")))
    return (turns.groupBy("tree_id", "branch")
            .agg(F.array_sort(F.collect_list(F.struct("start", "end", "learned", "piece"))).alias("turns"))
            .select("tree_id", "branch", F.array_join("turns.piece", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda turn: turn["learned"]),
                                lambda turn: F.struct(turn["start"].alias("start"), turn["end"].alias("end"))).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of role and text."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)
    line = len(START) + 1

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(_unescaped_role(F.substr(role, F.lit(line))).alias("role"),
                        unescaped(F.substr(part, F.length(role) + 2)).alias("text"))

    return F.transform(turns, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda span: unescaped(F.substr(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format plain conversations (conv_id, turn, role, text): conv_id, formatted and loss."""
    return format_paths(best_paths(stored(thread(rows), "messages"))).select(F.col("tree_id").alias("conv_id"), "formatted", "loss")
