"""Token ids of a corpus in compressed files that can be searched without unpacking.

A wavelet matrix stores a sequence of ids as bit planes, highest bit first; after each
plane the ids with a zero bit are moved before those with a one bit. Counts of ones at
regular steps then give any id's place, count or occurrences in one step per plane.

A table of token files is a Parquet folder with one row per shard: its place among the
shards, its documents and their ends, the planes and their counts. Any store that Spark
can write will do, and a lost task writes its file again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import starts
from ledgerlens.llm.tokens import encoder, slices

#: Ids after which a shard is closed; a document is never divided between shards.
SHARD_TOKENS = 1 << 18

#: Ids between two counts of ones.
STEP = 512

SHARD_SCHEMA = ("part int, nth int, first long, size long, documents array<struct<doc_id:long,end:long>>,"
                " planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """A sequence of ``size`` ids, from its bit planes and counts of ones."""

    def __init__(self, size: int, planes: list[bytes], ones: list[bytes]):
        self.size = size
        self.planes = [np.frombuffer(plane, "u1") for plane in planes]
        self.ones = [np.frombuffer(counts, "<u4") for counts in ones]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = int(ids.max()).bit_length() if len(ids) else 0
        ids = ids.astype("u2" if depth <= 16 else "u4")
        planes, ones = [], []
        for level in range(depth):
            bit = np.zeros(-(-len(ids) // STEP) * STEP, bool)  # whole steps
            bit[:len(ids)] = ids & ids.dtype.type(1 << depth - 1 - level)
            planes.append(np.packbits(bit, bitorder="little")[:-(-len(ids) // 8)].tobytes())
            steps = bit.view("u1").reshape(-1, STEP).sum(1, dtype="i8")
            ones.append(np.concatenate([[0], np.cumsum(steps)]).astype("<u4").tobytes())
            bit = bit[:len(ids)]
            ids = np.concatenate([ids.take(np.flatnonzero(~bit)), ids.take(np.flatnonzero(bit))])
        return cls(len(ids), planes, ones)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)

    def _zeros(self, level: int) -> int:
        return self.size - int(self.ones[level][-1])

    def _ones_before(self, level: int, at: int) -> int:
        step = at // STEP
        rest = self.planes[level][step * STEP // 8:(at + 7) // 8]
        return int(self.ones[level][step]) + int(np.unpackbits(rest, bitorder="little")[:at - step * STEP].sum())

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        found = np.zeros(self.size, "u2" if len(self.planes) <= 16 else "u4")
        for level in reversed(range(len(self.planes))):
            bit, zeros = self._bits(level), self._zeros(level)
            before = np.empty_like(found)
            before[np.flatnonzero(~bit)] = found[:zeros]
            before[np.flatnonzero(bit)] = found[zeros:] | found.dtype.type(1 << len(self.planes) - 1 - level)
            found = before
        return found.astype("<u4")

    def access(self, at: int) -> int:
        """The id at place ``at``."""
        found = 0
        for level in range(len(self.planes)):
            before = self._ones_before(level, at)
            bit = int(self.planes[level][at // 8] >> at % 8 & 1)
            found = found * 2 + bit
            at = self._zeros(level) + before if bit else at - before
        return found

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        low, high = 0, end
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._ones_before(level, low), self._ones_before(level, high)
            if token >> len(self.planes) - 1 - level & 1:
                low, high = (self._zeros(level) + x for x in ones)
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before place ``end``."""
        low, high = self._span(token, end)
        return high - low

    def count(self, token: int) -> int:
        return self.rank(token, self.size)

    def select(self, token: int, nth: int) -> int:
        """Place of the ``nth`` occurrence of ``token``, from 0."""
        low, high = self._span(token, self.size)
        if not 0 <= nth < high - low:
            raise IndexError(f"token {token} occurs {high - low} times")
        return int(self._places(token, np.array([low + nth]))[0])

    def occurrences(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending."""
        return self._places(token, np.arange(*self._span(token, self.size)))

    def _places(self, token: int, at: np.ndarray) -> np.ndarray:
        """Follow places after the last plane back to the sequence."""
        for level in reversed(range(len(self.planes))):
            if not len(at):
                break
            wanted = bool(token >> len(self.planes) - 1 - level & 1)
            counts = self.ones[level].astype("i8")
            if wanted:
                at = at - self._zeros(level)
            else:
                counts = np.minimum(np.arange(len(counts)) * STEP, self.size) - counts
            step = np.searchsorted(counts, at, "right") - 1
            found = np.empty_like(at)
            for one in np.unique(step):  # only the blocks that hold a wanted place
                block = self.planes[level][one * STEP // 8:(one + 1) * STEP // 8]
                bits = np.unpackbits(block, bitorder="little")[:self.size - one * STEP]
                here = step == one
                found[here] = one * STEP + np.flatnonzero(bits == wanted)[at[here] - counts[one]]
            at = found
        return at


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``documents`` (doc_id, text) in ascending doc_id order into token files at ``path``.

    ``tokenizer`` is a tokenizer file's text. Every document ends with ``end_id``; a null
    text holds nothing else. Documents with equal ids are ordered by text, null ids come
    first. No documents give an empty table. Other columns are not read.
    """
    def shard(nth: int, first: int, doc_ids: list, codes: list) -> pa.RecordBatch:
        ids = np.concatenate(codes)
        ends = np.cumsum([len(code) for code in codes])
        matrix = WaveletMatrix.of(ids)
        row = {"part": TaskContext.get().partitionId(), "nth": nth, "first": first, "size": len(ids),
               "documents": [{"doc_id": d, "end": int(e)} for d, e in zip(doc_ids, ends)],
               "planes": [plane.tobytes() for plane in matrix.planes], "ones": [counts.tobytes() for counts in matrix.ones]}
        return pa.RecordBatch.from_pylist([row], _shard_type())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, nth, first, doc_ids, codes, held = encoder(tokenizer), 0, 0, [], [], 0
        end = np.array([end_id], "<u4")
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                for doc_id, code in zip(batch["doc_id"].slice(at, len(texts)).to_pylist(), encode.encode(texts)):
                    doc_ids.append(doc_id)
                    codes.append(np.concatenate([code, end]))
                    held += len(code) + 1
                    if held >= shard_tokens:
                        yield shard(nth, first, doc_ids, codes)
                        nth, first, doc_ids, codes, held = nth + 1, first + held, [], [], 0
                at += len(texts)
        if codes:
            yield shard(nth, first, doc_ids, codes)

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encoded, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def _shard_type() -> pa.Schema:
    document = pa.struct([("doc_id", pa.int64()), ("end", pa.int64())])
    return pa.schema([("part", pa.int32()), ("nth", pa.int32()), ("first", pa.int64()), ("size", pa.int64()),
                      ("documents", pa.list_(document)), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))])


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards at ``path``, with the number of ids in all shards before each."""
    table = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = starts(table.groupBy("part").agg(F.sum("size").alias("n")), "part", "n", "before")
    return table.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("first"))  # a row per task


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the token files: doc_id, start (ids of all documents before it), and
    ids as little-endian unsigned 32-bit integers."""
    def decoded(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["size"], row["planes"], row["ones"]).ids()
                ends = np.array([d["end"] for d in row["documents"]])
                offsets = np.concatenate([[0], ends * 4]).astype("i4")
                codes = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d["doc_id"] for d in row["documents"]], pa.int64()),
                     pa.array(row["start"] + offsets[:-1].astype("i8") // 4), codes], ["doc_id", "start", "ids"])

    return (_shards(spark, path).select("start", "size", "documents", "planes", "ones")
            .mapInArrow(decoded, "doc_id long, start long, ids binary"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of ``token``: doc_id and the place in its document, from 0."""
    def found(batches):
        for batch in batches:
            for row in batch.to_pylist():
                places = WaveletMatrix(row["size"], row["planes"], row["ones"]).occurrences(token)
                ends = np.array([0, *(d["end"] for d in row["documents"])])
                document = np.searchsorted(ends, places, "right") - 1
                doc_ids = pa.array([d["doc_id"] for d in row["documents"]], pa.int64())
                yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(document)), pa.array(places - ends[document], pa.int64())],
                                                 ["doc_id", "place"])

    return (spark.read.schema(SHARD_SCHEMA).parquet(path).select("size", "documents", "planes", "ones")
            .mapInArrow(found, "doc_id long, place long"))


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often ``token`` occurs in all token files."""
    def counted(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n = WaveletMatrix(row["size"], row["planes"], row["ones"]).count(token)
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], ["n"])

    return (spark.read.schema(SHARD_SCHEMA).parquet(path).select("size", "planes", "ones")
            .mapInArrow(counted, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
