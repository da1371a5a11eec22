"""Distributed ranking against brute force on rows built by the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import ascending, descending, first_per_group, leading_tile_rows, leading_tiles


@pytest.mark.parametrize("prune", [None, "spending"])
@pytest.mark.parametrize("n", [1, 3, 40, 99, 100, 103, 150, 1000, 2345])
def test_leading_tiles_equal_ntile(spark, n, prune):
    rng = random.Random(n)
    # Many equal spends and some NULL spends, so the tie-breaker decides.
    rows = [(f"name{i:05d}" if i % 17 else None if i == 17 else f"x{i}", rng.choice([None, 1, 2, 3, 5, 8]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "name string, spending int").repartition(7)
    order = [F.desc_nulls_last("spending"), F.asc_nulls_first("name")]
    got = sorted((r.name or "", r.spending or -1) for r in leading_tiles(df, order, 100, 5, prune_on=prune, prune_min_rows=0).collect())
    brute = df.withColumn("t", F.ntile(100).over(Window.orderBy(*order))).filter("t <= 5")
    want = sorted((r.name or "", r.spending or -1) for r in brute.collect())
    assert got == want
    assert len(got) == 5 * (n // 100) + min(5, n % 100)


def test_leading_tile_row_count_formula(spark):
    df = spark.createDataFrame([(n,) for n in (3, 40, 100, 103, 150)], "n long")
    got = [r.k for r in df.select(leading_tile_rows(F.col("n"), 100, 5).alias("k")).collect()]
    assert got == [3, 5, 5, 8, 10]


def test_first_per_group_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 1, 2, 2, 3]), f"p{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, p string").repartition(5)
    got = {r.g: (r.p, r.v) for r in first_per_group(df, ["g"], descending("v") + ascending("p"), ["p", "v"]).collect()}
    want = {}
    for g, v, p in rows:
        key = (v is None, -(v or 0), p)
        if g not in want or key < want[g][0]:
            want[g] = (key, (p, v))
    assert got == {g: pv for g, (_, pv) in want.items()}


def test_pruned_tiles_on_mostly_null_values(spark):
    rows = [(f"n{i:04d}", None if i % 10 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, spending int").repartition(5)
    order = [F.desc_nulls_last("spending"), F.asc_nulls_first("name")]
    got = sorted(r.name for r in leading_tiles(df, order, 100, 5, prune_on="spending", prune_min_rows=0).collect())
    brute = df.withColumn("t", F.ntile(100).over(Window.orderBy(*order))).filter("t <= 5")
    assert got == sorted(r.name for r in brute.collect())
