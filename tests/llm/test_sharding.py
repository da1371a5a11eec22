import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import sharding


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 17, 1000, 4097])
def test_places_are_a_permutation(spark, rows):
    places = [row[0] for row in spark.range(rows).select(sharding.permuted(F.col("id"), rows, seed=3)).collect()]
    assert sorted(places) == list(range(rows))
    assert rows < 1000 or sum(a == b for a, b in enumerate(places)) < 20


def test_shards_are_even_and_repeatable(spark):
    # A third of the rows share one key, and some are null.
    table = spark.range(1003).select(F.when(F.col("id") % 3 == 0, 5).when(F.col("id") < 20, None).otherwise(F.col("id")).alias("key"),
                                     F.col("id").alias("value"), F.lit("x").alias("shard"))
    first = sharding.shuffled_shards(table, ["key", "value"], 8).collect()
    again = sharding.shuffled_shards(table.repartition(7), ["key", "value"], 8).collect()
    assert {row["value"]: (row["shard"], row["slot"]) for row in first} == {row["value"]: (row["shard"], row["slot"]) for row in again}
    slots = {}
    for row in first:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} == {125, 126}
    assert sharding.shuffled_shards(table.where("false"), ["key"], 8).count() == 0
