"""Nearest vectors by inner product, with a vantage-point tree per shard.

Adding one coordinate that gives all vectors the same length turns the largest inner
product into the smallest Euclidean distance, for which the triangle inequality holds. A
tree node is a vantage vector with its nearer half inside and the rest outside; a side
is skipped if no vector in it can be near enough. ``factor`` relaxes this: above one, a
side is also skipped if it could only just hold a nearer vector; one gives exact results.

All rows are indexed. Each belongs to the cell of its nearest pivot, and a hash of the id
deals a cell's vectors to shards of bounded size, each built and searched in a task of its
own. A query first searches one shard of its own cell. What it finds there bounds how far
away its neighbours can be, and by the same inequality, never relaxed here, it then skips
whole cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlens.llm.storage import stored

#: Vectors of a shard, about.
SHARD_VECTORS = 8192

#: Most pivots; the driver holds them, so their number must not grow with the vectors.
CELLS = 1024

#: Queries that search a shard together, at most about.
BLOCK_QUERIES = 1024

#: How much nearer than needed a skipped side may come; measured recall is in the tests.
FACTOR = 2.0

_LEAF = 512
_SLACK = 1e-6  # rounding of distances must never skip a side that ties


class VantageTree:
    """A tree laid out in one array: the node of rows [low, high) has its vantage vector at
    ``low``, then its inner half up to ``middle(low, high)``, then its outer half."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, inner: np.ndarray, outer: np.ndarray, length: float):
        self.ids, self.vectors, self.inner, self.outer, self.length = ids, vectors, inner, outer, length

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, length: float) -> VantageTree:
        """Build over ``vectors``, none of them longer than ``length``."""
        order = np.argsort(ids, kind="stable")
        raised = _raised(vectors, length)
        inner, outer = np.zeros(len(ids)), np.zeros(len(ids))
        nodes = [(0, len(ids))]
        for low, high in nodes:
            if high - low <= _LEAF:
                continue
            distance = np.sqrt(((raised[order[low + 1:high]] - raised[order[low]]) ** 2).sum(1))
            by = np.argsort(distance, kind="stable")
            order[low + 1:high] = order[low + 1:high][by]
            middle = _middle(low, high)
            inner[low], outer[low] = distance[by[middle - low - 2]], distance[by[middle - low - 1]]
            nodes += [(low + 1, middle), (middle, high)]
        return cls(ids[order], vectors[order], inner, outer, length)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float,
               bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's ``k`` nearest but itself, nearest first; unused places have score -inf.

        Vectors that score less than the query's ``bound`` may be left out.
        """
        found = np.full((len(queries), k), np.iinfo("i8").max), np.full((len(queries), k), -np.inf)
        square = (queries ** 2).sum(1)
        reach = _distance(square, bound, self.length) + _SLACK * self.length

        def least(at: np.ndarray) -> np.ndarray:
            return np.maximum(found[1][at, -1], bound[at])

        def look(low: int, high: int, at: np.ndarray) -> np.ndarray:
            """Compare the queries ``at`` with rows [low, high) and return their scores."""
            scores = queries[at] @ self.vectors[low:high].T
            row, column = np.nonzero(scores >= least(at)[:, None] - _SLACK * self.length ** 2)
            other = self.ids[low + column] != query_ids[at[row]]
            row, column = row[other], column[other] + low
            # Scored again one by one: a blocked product may score equal vectors differently.
            exact = np.einsum("ij,ij->i", queries[at[row]], self.vectors[column])
            row = np.concatenate([np.repeat(np.arange(len(at)), k), row])
            ids = np.concatenate([found[0][at].ravel(), self.ids[column]])
            exact = np.concatenate([found[1][at].ravel(), exact])
            order = np.lexsort((ids, -exact, row))
            size = np.bincount(row, minlength=len(at))
            best = order[(np.cumsum(size) - size)[:, None] + np.arange(k)]
            found[0][at], found[1][at] = ids[best], exact[best]
            return scores

        def far(at: np.ndarray, score: np.ndarray) -> np.ndarray:
            return _distance(square[at], score, self.length)

        def visit(low: int, high: int, at: np.ndarray) -> None:
            if not len(at) or low >= high:
                return
            if high - low <= _LEAF:
                look(low, high, at)
                return
            distance = far(at, look(low, low + 1, at)[:, 0])
            middle = _middle(low, high)
            inside = distance * 2 < self.inner[low] + self.outer[low]
            for first in (True, False):  # the likelier side, then the other
                for inner_side in (True, False):
                    gap = distance - self.inner[low] if inner_side else self.outer[low] - distance
                    chosen = (inside == inner_side) == first
                    chosen &= gap * factor <= far(at, found[1][at, -1]) + _SLACK * self.length
                    chosen &= gap <= reach[at]  # not relaxed, or a good bound would cost recall
                    visit(*((low + 1, middle) if inner_side else (middle, high)), at[chosen])

        visit(0, len(self.ids), np.arange(len(queries)))
        return found


def _middle(low: int, high: int) -> int:
    return low + 1 + (high - low) // 2


def _raised(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more coordinate, which gives all of them the same length."""
    return np.column_stack([vectors, np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(1), 0))])


def _distance(square: np.ndarray, score: np.ndarray, length: float) -> np.ndarray:
    """Distance of queries, given their squared lengths, from the raised vectors that they score so."""
    return np.sqrt(np.maximum(square + length ** 2 - 2 * score, 0))


def _packed(rows: DataFrame, group: str, build, schema: str) -> DataFrame:
    """One row per value of ``group``, made from that value, its ids and its vectors."""
    def run(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        return pa.Table.from_pylist([{group: table[group][0].as_py(), **build(table[group][0].as_py(), ids, vectors)}])

    return rows.groupBy(group).applyInArrow(run, schema)


def _usable(vectors: DataFrame) -> DataFrame:
    """Ids and vectors in double precision, without those that have no direction or length."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select("vec_id", vector.alias("vector")))


def _dealt(rows: DataFrame, components: int, pivots: np.ndarray, size: int, group: str) -> tuple[DataFrame, dict[int, int]]:
    """Deal vectors to groups of about ``size`` that share their nearest pivot.

    A group's number holds its cell in the high half and its part of the cell in the low
    half. Also returns each cell's number of parts.
    """
    @F.arrow_udf(LongType())
    def cell(vectors: pa.Array) -> pa.Array:
        points = vectors.flatten().to_numpy().reshape(-1, components)
        if components < pivots.shape[1]:  # raised pivots
            points = _raised(points, np.sqrt((pivots[0] ** 2).sum()))
        return pa.array((points @ pivots.T).argmax(1))

    rows = rows.withColumn("cell", cell("vector"))
    parts = {row["cell"]: ceil(row["count"] / size) for row in rows.groupBy("cell").count().collect()}  # a row per pivot
    of_cell = F.get(F.lit([parts.get(at, 1) for at in range(len(pivots))]), F.col("cell").cast("int"))
    part = F.pmod(F.xxhash64("vec_id"), of_cell)
    return rows.select("vec_id", "vector", (F.shiftleft("cell", 32) + part).alias(group)), parts


_QUESTIONS = "shard long, searched long, query_ids binary, queries binary, bounds binary"


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["query_ids"], "i8")
    return ids, np.frombuffer(row["queries"]).reshape(len(ids), -1), np.frombuffer(row["bounds"])


def _question(shard: int, searched: int, ids: np.ndarray, points: np.ndarray, bounds: np.ndarray) -> dict:
    return {"shard": shard, "searched": searched, "query_ids": ids.tobytes(), "queries": points.tobytes(), "bounds": bounds.tobytes()}


def _wanted(questions: DataFrame, cells: dict[int, tuple], pivots: np.ndarray, length: float) -> DataFrame:
    """Copies of blocks of queries for every shard that may hold a nearer vector than those found.

    ``cells`` has each cell's number of parts and its smallest and largest distance from the pivot.
    """
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, points, bounds = _unpacked(row)
                square = (points ** 2).sum(1)
                reach = _distance(square, bounds, length) + _SLACK * length
                for cell, (parts, low, high) in cells.items():
                    distance = _distance(square, points @ pivots[cell], length)
                    near = np.maximum(distance - high, low - distance) <= reach
                    if near.any():
                        block = _question(0, row["searched"], ids[near], points[near], bounds[near])
                        for shard in range(cell << 32, (cell << 32) + parts):
                            if shard != row["searched"]:
                                yield pa.RecordBatch.from_pylist([block | {"shard": shard}], batch.schema)

    return questions.mapInArrow(chosen, _QUESTIONS)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, factor: float = FACTOR) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, the query's own id left out.

    Both inputs have vec_id and embedding; other columns are not read. Vectors that are
    null, zero, or hold a null or non-finite component take no part, nor do those with
    another number of components than most of ``vectors``. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id, and a query has fewer rows if there are
    fewer vectors. Repeated ids count each time.
    """
    rows, asked = _usable(vectors), _usable(queries)
    components = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    rows, asked = (side.where(F.size("vector") == components) for side in (rows, asked))
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, length = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(size), F.lit(0.0))).first()
    cells = min(CELLS, max(1, ceil(n / SHARD_VECTORS)))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vector").limit(cells).collect()  # at most CELLS vectors
    pivots = np.unique(np.array([row["vector"] for row in sample] or np.zeros((1, components))), axis=0)
    raised = _raised(pivots, length)

    def index(shard: int, ids: np.ndarray, points: np.ndarray) -> dict:
        tree = VantageTree.of(ids, points, length)
        away = np.sqrt(((_raised(points, length) - raised[shard >> 32]) ** 2).sum(1))
        return {"low": float(away.min()), "high": float(away.max()), "ids": tree.ids.tobytes(),
                "vectors": tree.vectors.tobytes(), "inner": tree.inner.tobytes(), "outer": tree.outer.tobytes()}

    # Stored, so that a lost task searches a shard again without building it again.
    dealt, parts = _dealt(rows, components, raised, SHARD_VECTORS, "shard")
    trees = stored(_packed(dealt, "shard", index, "shard long, low double, high double, ids binary, vectors binary,"
                           " inner binary, outer binary"), "trees", large_rows=True)
    rings = trees.groupBy(F.shiftright("shard", 32).alias("cell")).agg(F.min("low"), F.max("high")).collect()  # a row per pivot
    rings = {cell: (parts.get(cell, 1), low, high) for cell, low, high in rings}

    def ask(block: int, ids: np.ndarray, points: np.ndarray) -> dict:
        cell, part = block >> 32, block & 0xFFFFFFFF
        home = (cell << 32) + part % parts.get(cell, 1)
        return _question(home, home, ids, points, np.full(len(ids), -np.inf))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block of queries with what it finds in its shard."""
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, points, bounds = _unpacked(row)
                near, score = np.empty((len(points), 0), "i8"), np.empty((len(points), 0))
                if row["ids"]:
                    ids = np.frombuffer(row["ids"], "i8")
                    tree = VantageTree(ids, np.frombuffer(row["vectors"]).reshape(len(ids), -1),
                                       np.frombuffer(row["inner"]), np.frombuffer(row["outer"]), length)
                    near, score = tree.search(query_ids, points, k, factor, bounds)
                    bounds = np.maximum(bounds, score[:, -1])
                used = score > -np.inf
                found = {"found_by": np.repeat(query_ids, used.sum(1)), "vec_ids": near[used], "scores": score[used]}
                yield pa.RecordBatch.from_pylist([_question(row["shard"], row["searched"], query_ids, points, bounds) | found], answers)

    answers = pa.schema([("shard", pa.int64()), ("searched", pa.int64()), *((name, pa.binary()) for name in ("query_ids", "queries", "bounds")),
                         ("found_by", pa.list_(pa.int64())), ("vec_ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))])
    schema = f"{_QUESTIONS}, found_by array<long>, vec_ids array<long>, scores array<double>"
    blocks, _ = _dealt(asked, components, pivots, BLOCK_QUERIES, "block")
    questions = _packed(blocks, "block", ask, f"block long, {_QUESTIONS}").drop("block")
    trees = trees.drop("low", "high")
    home = stored(questions.join(trees, "shard", "left").mapInArrow(searched, schema), "home", large_rows=True)
    others = _wanted(home.select("shard", "searched", "query_ids", "queries", "bounds"), rings, pivots, length)
    found = (home.union(others.join(trees, "shard").mapInArrow(searched, schema))
             .select(F.inline(F.arrays_zip("found_by", "vec_ids", "scores"))).toDF("query_id", "vec_id", "score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
