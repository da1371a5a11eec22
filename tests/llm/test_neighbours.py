import numpy as np
import pytest

from ledgerlens.llm import neighbours


def _brute(rows, query_id, k):
    usable = {i: np.array(v, "f8") for i, v in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)}
    if query_id not in usable:
        return []
    scores = sorted((-float(usable[query_id] @ v), i) for i, v in usable.items() if i != query_id)
    return [i for _, i in scores[:k]]


@pytest.mark.parametrize("factor", [1.0, neighbours.FACTOR])
def test_neighbours_equal_brute_force(spark, monkeypatch, factor):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 30)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8)) * 3
    points = (centres[draw.integers(0, 12, 2500)] + draw.normal(size=(2500, 8))).astype("f4")
    points[100:700] = points[100]  # many copies of one vector
    rows = [(i, [float(x) for x in point]) for i, point in enumerate(points)]
    rows += [(9000, None), (9020, [0.0] * 8), (9040, [None] + [1.0] * 7), (9060, [float("nan")] * 8), (9080, [float("inf")] * 8), (9100, [1.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for row in neighbours.nearest(table.where("vec_id % 20 = 0"), table, 20, factor).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    expected = {i: near for i, _ in rows if i % 20 == 0 and (near := _brute(rows, i, 20))}
    assert found.keys() == expected.keys()
    if factor == 1:
        assert found == expected
    recall = np.mean([len(set(found[i]) & set(expected[i])) / 20 for i in expected])
    assert recall >= 0.98


def test_blocks_go_only_to_cells_that_may_hold_a_nearer_vector(spark):
    pivots, length = np.array([[10.0, 0.0], [0.0, 10.0]]), 10.0
    cells = {0: (3, 0.0, 1.0), 1: (2, 0.0, 1.0)}

    def shards(bound):
        block = neighbours._question(1, 1, np.array([7]), np.array([[10.0, 0.0]]), np.array([bound]))
        wanted = neighbours._wanted(spark.createDataFrame([block], neighbours._QUESTIONS), cells, pivots, length)
        return sorted(row["shard"] for row in wanted.collect())

    assert shards(99.0) == [0, 2]  # shard 1 was searched before, and the other cell is too far
    assert shards(-np.inf) == [0, 2, 1 << 32, (1 << 32) + 1]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(row) for row in neighbours.nearest(table.where("vec_id = 0"), table).collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
    assert neighbours.nearest(table.where("false"), table).count() == 0
    assert neighbours.nearest(table, table.where("false")).count() == 0
