"""A reproducible shuffle of documents into shards, computed from row numbers.

A Feistel network mixes the two digits of a row number and can be undone, so it is a
permutation: no two rows get the same place. It permutes a square of cells, slightly
more than there are rows; a row that lands outside is sent on until it lands inside.
Any row's shard and slot follow from its number, the row count and the seed alone.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import with_row_numbers

ROUNDS = 4


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place of each row ``number`` (0 to ``rows`` - 1) in a shuffled order of all rows."""
    side = isqrt(max(rows, 1) - 1) + 1  # the least square that holds all rows

    def mixed(cell: Column) -> Column:
        right = F.pmod(cell, F.lit(side))
        left = ((cell - right) / side).cast("long")
        for turn in range(ROUNDS):
            left, right = right, F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), right), F.lit(side)), F.lit(side))
        return left * side + right

    # At most 2 * side cells lie outside, and a walk meets none of them twice.
    once = mixed(number)
    walked = F.aggregate(F.sequence(F.lit(0), F.lit(2 * side)), once,
                         lambda cell, _: F.when(cell < rows, cell).otherwise(mixed(cell)))
    return F.when(once < rows, once).otherwise(walked)


def shuffled_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (from 0, without gaps) to ``rows``.

    Rows are numbered in the order of the columns ``order``; nulls come first. The same rows
    and seed always give the same places, and shard sizes differ by one at most. Rows
    equal in all of ``order`` share their places in an arbitrary order. Columns named shard
    or slot are replaced.
    """
    numbered = with_row_numbers(rows.drop("shard", "slot"), order, "_number")
    place = permuted(F.col("_number"), numbered.count(), seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.expr(f"_place div {shards}"))
            .drop("_number", "_place"))
