"""Exact percentages and means against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.measures import exact_mean, full_name, round_ratio


def _expected(num: int, den: int, digits: int, times: int):
    if den == 0:
        return None
    q = Decimal(num * times) / Decimal(den)
    return float(q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_round_ratio_half_away_from_zero(spark):
    rows = [(1, 8), (1, 3), (2, 3), (-1, 8), (1, -8), (0, 5), (5, 0), (None, 4), (4, None),
            (1249999, 10000000), (125, 100000), (-125, 100000), (10**18, 3)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select(round_ratio("a", "b").alias("r")).collect()
    for (a, b), row in zip(rows, got):
        want = None if a is None or b is None else _expected(a, b, 2, 100)
        assert row.r == want, (a, b, row.r, want)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**9, 10**9)), min_size=1, max_size=20),
       st.sampled_from([0, 2, 4]))
def test_round_ratio_matches_decimal(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.r for r in df.select(round_ratio("a", "b", digits=digits).alias("r")).collect()]
    assert got == [_expected(a, b, digits, 100) for a, b in pairs]


def test_exact_mean_of_money(spark):
    df = spark.createDataFrame([(1, "0.01"), (1, "0.02"), (2, "10.00"), (2, None), (3, None)],
                               "k int, v string").select("k", F.col("v").cast("decimal(12,2)").alias("v"))
    got = {r.k: r.m for r in df.groupBy("k").agg(exact_mean(F.sum("v"), F.count("v")).alias("m")).collect()}
    assert got == {1: 0.02, 2: 10.0, 3: None}


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana ", "Diaz"), (None, "Diaz"), ("Ana", None)], "first_name string, last_name string")
    assert [r.n for r in df.select(full_name().alias("n")).collect()] == ["Ana  Diaz", None, None]
