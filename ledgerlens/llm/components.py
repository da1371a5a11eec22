"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns node and component.

    ``links`` has columns a and b (long); repeated links, links of a node to itself and
    either direction are fine. Every round hangs each node's larger neighbours, then the
    node itself and its smaller neighbours, on the smallest of them, until only stars are
    left. Rounds grow with the logarithm of the longest chain. A node's smallest neighbour
    is found by a partial aggregation and stored, so that adaptive execution can split a hub's
    links in the join with it.
    """
    links = stored(_apart(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    state = _state(links)
    while state[0]:
        links = stored(_hang(_hang(links, both=True), both=False), "links")
        last, state = state, _state(links)
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b")).distinct()


def _apart(links: DataFrame) -> DataFrame:
    return links.where("a != b").distinct()


def _hang(links: DataFrame, both: bool) -> DataFrame:
    """Hang neighbours on each node's smallest one: its larger ones if ``both`` directions
    are looked at, else its smaller ones and itself."""
    near = links.union(links.select("b", "a")) if both else links
    least = stored(near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")), "least")
    moved = near.join(least, "a").where(F.col("b") > F.col("a") if both else F.lit(True))
    hung = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not both:
        hung = hung.union(least.select("a", "least"))
    return _apart(hung)


def _state(links: DataFrame) -> tuple:
    """The number of links and a sum over them: equal only if a round changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
