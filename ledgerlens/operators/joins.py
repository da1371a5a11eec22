"""Join helpers.

Dimension tables (merchants, products) are tiny next to the payment and order facts,
so joining them by broadcast avoids shuffling the facts at all. A broadcast is only
safe for a side of bounded size, so ``broadcast_if_small`` counts at most
``max_rows + 1`` rows of the candidate first and falls back to an ordinary join,
which Spark plans as a sort-merge join (and adaptive execution may still re-plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast without question; dimensions here have a few narrow columns.
DIMENSION_ROWS = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else ``df`` itself."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def rollup_by_dimension(facts: DataFrame, dimension: DataFrame, key: str, attributes: list[str],
                        fact_keys: list[str], sums: dict[str, object],
                        max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """Sum fact measures per (dimension ``attributes``, ``fact_keys``), facts joined on ``key``.

    ``sums`` maps output names to columns of ``facts`` whose sums are wanted (write a
    count as a sum of 1 or 0). When the dimension is provably small it is broadcast
    and the facts are aggregated once, after the map-side join. Otherwise the facts
    are first aggregated per ``key``, so the shuffle join sees one row per key, and
    the partial sums are added up per attribute.
    """
    dim = dimension.select(key, *attributes)
    if dim.limit(max_rows + 1).count() <= max_rows:
        joined = facts.join(F.broadcast(dim), key)
        return joined.groupBy(*attributes, *fact_keys).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    per_key = facts.groupBy(key, *fact_keys).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    return per_key.join(dim, key).groupBy(*attributes, *fact_keys).agg(*[F.sum(n).alias(n) for n in sums])


def small_sorted(df: DataFrame, *order) -> DataFrame:
    """Sort a result that is small by construction (bounded by a dimension or the calendar).

    The rows move to one task and are sorted there, which skips the sampling pass a
    range-partitioned global sort needs; the work before it keeps its parallelism.
    """
    return df.repartition(1).sortWithinPartitions(*order)
