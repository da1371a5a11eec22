"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

Every group's rows, in order, are the leaves of a binary tree, and the trees' roots are in
turn the leaves of one more tree, whose root stands for the dataset. A row's proof holds the
digests beside its way to the root, so that the row can be checked without any other.

Trees are built in blocks of ``LEVELS`` levels. Within a block, the binary digits of a row's
rank are columns that are grouped away one after another, the last digit first; each time,
a parent takes in its children as nested structs. The rows of a block stay where they are
throughout. A finished block unfolds into its rows with their proofs, without a join. Only
what lies above a block comes by one, with a row for each block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored, with_row_numbers
from ledgerlens.operators.joins import broadcast_if_small

#: Levels of a tree that are built together: a block has at most 2 ** LEVELS rows.
LEVELS = 8

#: A step of a proof: the texts that stand before and after the row's own digest.
STEP = "struct<before:string,after:string>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row, in hexadecimal: each value's length in bytes, a colon and its text; ``-`` for null."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof; any other leaf leads elsewhere."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def with_proofs(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """Add subroot, root and proof to ``rows``, whose column ``leaf`` holds their digests.

    The rows of each ``group`` are sorted by ``order``. Every two neighbours become the digest
    of their digests, an odd last one that of its own, until one is left: the group's
    ``subroot``. The subroots, sorted by group with null first, lead to ``root`` likewise. ``proof``
    is an array of ``STEP`` from the leaf to the root; ``folded`` applies it. Rows equal in all
    of ``order`` are sorted by digest. Columns of these three names are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null before every text
    listed = rows.select(key.alias("_key"), *(F.col(c).alias(f"_by{at}") for at, c in enumerate([*order, leaf])), F.struct(*kept).alias("item"))
    by = ["_key", *(f"_by{at}" for at in range(len(order) + 1))]
    leaves = _in_groups(with_row_numbers(listed, by, "_number").select("_key", "_number", F.col(f"item.{leaf}").alias("digest"), "item"))
    return _proven(leaves, levels).select("item.*", "subroot", "root", "proof")


def _in_groups(numbered: DataFrame) -> DataFrame:
    """Each node's place in its group, and the levels of the group's tree, from numbers over all groups."""
    groups = numbered.groupBy("_key").agg(F.min("_number").alias("_first"), F.count(F.lit(1)).alias("_n"))
    height = F.length(F.regexp_replace(F.bin(F.col("_n") - 1), "^0$", "")).alias("_height")
    return (numbered.join(broadcast_if_small(groups.select("_key", "_first", height)), "_key")
            .withColumn("_at", F.col("_number") - F.col("_first")).drop("_number", "_first"))


def _proven(nodes: DataFrame, levels: int, last: bool = False) -> DataFrame:
    """Subroot, root and proof of every node (_key, _height, _at, digest, item)."""
    blocks = stored(_blocks(nodes, levels), "blocks")
    tallest = blocks.agg(F.max("_height")).first()[0] or 0
    top = blocks.select("_key", "_at", F.greatest(F.col("_height") - levels, F.lit(0)).alias("_height"), F.col("tree.digest").alias("digest"))
    if tallest > levels:
        above = _proven(top.withColumn("item", F.struct("_key", "_at")), levels, last).select("item.*", "subroot", "root", "proof")
    elif last:
        above = top.select("_key", "_at", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.expr(f"cast(array() as array<{STEP}>)").alias("proof"))
    else:  # one block a group is left: the subroots are the leaves of the last tree
        roots = with_row_numbers(top.select("_key", "digest"), ["_key"], "_number").select(
            F.lit("").alias("_key"), "_number", "digest", F.struct("_key", "digest").alias("item"))
        above = _proven(_in_groups(roots), levels, last=True).select(
            "item._key", F.lit(0).cast("long").alias("_at"), F.col("item.digest").alias("subroot"), "root", "proof")
    joined = blocks.join(above, ["_key", "_at"]).select("subroot", "root", F.array(F.struct("tree", "proof")).alias("nodes"))
    unfolded = reduce(lambda found, _: found.withColumn("nodes", F.flatten(F.transform("nodes", _children))), range(levels), joined)
    return (unfolded.select("subroot", "root", F.explode("nodes").alias("node"))
            .select("node.tree.item", "subroot", "root", "node.proof"))


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """One row a block: the tree over its nodes, as nested structs."""
    digits = [f"_digit{level}" for level in range(levels)]
    rows = nodes.select(
        "_key", "_height", F.shiftright("_at", levels).alias("_block"), F.struct("digest", "item").alias("tree"),
        *(F.shiftright("_at", level).bitwiseAND(F.lit(1)).cast("int").alias(digit) for level, digit in enumerate(digits)))
    rows = rows.repartition("_key", "_block")
    for level, digit in enumerate(digits):
        run = F.array_sort(F.collect_list(F.struct(digit, "tree")))
        rows = rows.groupBy("_key", "_height", "_block", *digits[level + 1:]).agg(run.alias("_run"))
        children = F.transform("_run", lambda child: child["tree"])
        joined = F.array_join(F.transform("_run", lambda child: child["tree"]["digest"]), "")
        grown = F.col("_height") > level  # a smaller tree is complete: its root moves up as it is
        rows = rows.withColumn("tree", F.struct(F.when(grown, F.sha2(joined, 256)).otherwise(joined).alias("digest"), grown.alias("grown"), children.alias("children")))
    return rows.select("_key", "_height", F.col("_block").alias("_at"), "tree")


def _children(node: Column) -> Column:
    """The children of a node, each with its own proof."""
    tree = node["tree"]

    def child(own: Column, at: Column) -> Column:
        other = F.coalesce(F.get(tree["children"]["digest"], 1 - at), F.lit(""))
        step = F.struct(F.when(at == 1, other).otherwise("").alias("before"), F.when(at == 0, other).otherwise("").alias("after"))
        return F.struct(own.alias("tree"), F.when(tree["grown"], F.concat(F.array(step), node["proof"])).otherwise(node["proof"]).alias("proof"))

    return F.transform(tree["children"], child)
