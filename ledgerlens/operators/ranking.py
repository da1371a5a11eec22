"""Ranking operators that never gather a large group into one task.

* ``first_per_group`` keeps, per group, the row that sorts first. It is a hash
  aggregation of ``min(struct(sort keys, payload))``, so every map task reduces its
  rows to one candidate per group before the shuffle and a hot group costs nothing
  extra.
* ``top_rows`` is a global top-k for a small fixed k (Spark plans it as
  ``TakeOrderedAndProject``: a per-partition top-k, then a merge of k rows per task).
* ``leading_tiles`` keeps the rows in the first tiles of a global ``ntile`` split.
  Its size grows with the input (5% of all rows), so instead of a single-partition
  window it range-sorts the rows across all tasks, checkpoints the sorted result and
  numbers the rows from per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.lineage import reliable_checkpoint


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def descending(c) -> list[Column]:
    """Sort-key parts for a numeric column, largest first, NULL last."""
    c = _col(c)
    return [c.isNull(), -c]


def ascending(c, nulls_first: bool = True) -> list[Column]:
    """Sort-key parts for a column, smallest first, NULL first unless told otherwise."""
    c = _col(c)
    return [c.isNotNull() if nulls_first else c.isNull(), c]


def first_per_group(df: DataFrame, by: Sequence[str], key: Sequence[Column],
                    payload: Sequence[str]) -> DataFrame:
    """One row per ``by`` group: the ``payload`` columns of the row with the smallest ``key``.

    ``key`` is a list of columns compared in order (build it from ``descending`` and
    ``ascending``); include a unique tie-breaker so the choice is deterministic.
    """
    fields = [k.alias(f"_k{i}") for i, k in enumerate(key)]
    fields += [F.col(p).alias(p) for p in payload]
    best = df.groupBy(*by).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*by, *[F.col(f"_best.{p}").alias(p) for p in payload])


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (a small, fixed n)."""
    return df.orderBy(*order).limit(n)


def leading_tile_rows(total: Column, tiles: int, keep: int) -> Column:
    """How many rows tiles 1..keep hold when ``total`` rows split into ``tiles`` near-equal tiles.

    Earlier tiles take one extra row each while the remainder lasts.
    """
    return F.lit(keep) * F.floor(total / F.lit(tiles)) + F.least(F.lit(keep), total % F.lit(tiles))


def _numbered(df: DataFrame, order: Sequence[Column]) -> tuple[DataFrame, int]:
    """``df`` sorted by ``order`` with a global 1-based ``_rank``, and its row count.

    A range-partitioned sort spreads the rows over all tasks; a checkpoint fixes the
    sorted partitions so that counting them and numbering them see the same rows;
    the rank is the partition's offset plus the row's position inside it. The offsets
    table has one row per partition, so it is bounded and broadcast.
    """
    fixed = reliable_checkpoint(df.orderBy(*order))
    numbered = (fixed
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id()))
    per_part = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"), "_rows")
    total = sum(r["_rows"] for r in offsets.select("_rows").collect())
    ranked = numbered.join(F.broadcast(offsets.drop("_rows")), "_part").withColumn(
        "_rank",
        F.col("_offset") + (F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)) + F.lit(1),
    )
    return ranked, total


def first_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (a total order), for a k that grows with the data."""
    ranked, _ = _numbered(df, order)
    return ranked.filter(F.col("_rank") <= k).select(*df.columns)


def tile_rows(n: int, tiles: int, keep: int) -> int:
    """Rows in tiles 1..keep when ``n`` rows split into ``tiles`` near-equal tiles."""
    return keep * (n // tiles) + min(keep, n % tiles)


# Below this many rows a full sort is cheaper than the extra quantile pass.
PRUNE_MIN_ROWS = 1_000_000


def leading_tiles(df: DataFrame, order: Sequence[Column], tiles: int = 100, keep: int = 5,
                  prune_on: str | None = None, relative_error: float = 0.001,
                  prune_min_rows: int = PRUNE_MIN_ROWS) -> DataFrame:
    """Rows of ``df`` in tiles 1..``keep`` of ``ntile(tiles)`` over ``order``.

    ``order`` must be a total order (end it with a unique column). The result equals
    ``ntile(tiles).over(Window.orderBy(*order)) <= keep`` without moving every row to
    one partition.

    With ``prune_on`` (a numeric column that ``order`` sorts first, descending with
    NULLs last) and at least ``prune_min_rows`` rows, only rows at or above an
    approximate quantile of that column are sorted, about ``keep / tiles + 3 *
    relative_error`` of them. Those rows form an upper set of the order, so their
    ranks are the global ranks; if they number fewer than the rows wanted, the sort
    falls back to every row. The answer is exact either way.

    ``df`` is persisted while its row count, the quantile and the sorted checkpoint
    are taken, so its own plan runs once; the result reads only the checkpoint.
    """
    base = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        key = F.col(prune_on) if prune_on else F.lit(None)
        counts = base.agg(F.count(F.lit(1)).alias("n"), F.count(key).alias("m")).first()
        k = tile_rows(counts["n"], tiles, keep)
        if k == 0:
            return df.limit(0)
        if prune_on and counts["m"] >= max(k, prune_min_rows):
            share = 1.0 - k / counts["m"] - 3 * relative_error
            if share > 0:
                values = base.select(key.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
                (threshold,) = values.approxQuantile("_v", [share], relative_error)
                ranked, total = _numbered(base.filter(key.cast("double") >= F.lit(threshold)), order)
                if total >= k:
                    return ranked.filter(F.col("_rank") <= k).select(*df.columns)
        ranked, _ = _numbered(base, order)
        return ranked.filter(F.col("_rank") <= k).select(*df.columns)
    finally:
        base.unpersist()
