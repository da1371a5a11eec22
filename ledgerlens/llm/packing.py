"""Packing documents into training sequences by shortest-pack-first on the length histogram.

Documents are tokenised and cut into pieces of at most a sequence. Only how often each
length occurs matters for packing: from the longest length down, all pieces of a length
go to the packs with the most room, and packs of equal filling are kept as one pattern
with a count. This takes as long for a trillion pieces as for a thousand. Each slot of a
pattern stands for a run of ranks among the pieces of its length, which leads every
piece to its sequence and offset.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.tokens import encoder, slices

SEQUENCE_TOKENS = 2048

#: Rows of the table of first ranks up to which it is sent whole to every executor (32 bytes each).
BROADCAST_ROWS = 1_000_000


class Slots(NamedTuple):
    """Runs of pieces, sorted by length and first rank: where the first goes, and at what offset."""

    length: np.ndarray
    first_rank: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray


def pack_histogram(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Slots:
    """Place ``counts[length]`` pieces of every length into packs of ``capacity``."""
    open_packs: list[tuple[int, int, int, list]] = []  # least filled first: filled, tie-breaker, packs, slots
    made = 0

    def put(filled: int, packs: int, slots: list) -> None:
        nonlocal made
        made += 1
        heapq.heappush(open_packs, (filled, made, packs, slots))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                filled, _, packs, slots = heapq.heappop(open_packs)
            else:
                filled, packs, slots = 0, left, []
            taken = min(left, packs)
            if taken < packs:  # the rest of these packs stay as they are
                put(filled, packs - taken, [(size, first + taken, offset) for size, first, offset in slots])
            put(filled + length, taken, [*slots, (length, rank, filled)])
            left, rank = left - taken, rank + taken
    found, sequence = [], 0
    for _, _, packs, slots in sorted(open_packs, key=lambda pack: pack[1]):
        found += [(length, first, sequence, offset) for length, first, offset in slots]
        sequence += packs
    return Slots(*np.array(sorted(found), "i8").reshape(-1, 4).T)


def cut_pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and cut them into pieces of at most ``capacity`` ids.

    Returns doc_id, start, length, ids (little-endian unsigned 32-bit integers), doc_tokens,
    and the piece's task and nth place among the task's pieces of its length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, part = encoder(tokenizer), np.zeros(capacity + 1, "i8"), TaskContext.get().partitionId()
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                codes = encode.encode(texts)
                tokens = np.array([len(code) + 1 for code in codes])
                pieces = -(-tokens // capacity)
                document = np.repeat(np.arange(len(codes)), pieces)
                start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(tokens[document] - start, capacity)
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length)
                nth = np.empty(len(length), "i8")
                nth[order] = np.arange(len(length))
                nth += seen[length] - first
                seen += np.bincount(length, minlength=capacity + 1)
                ids = np.concatenate([part for code in codes for part in (code, np.array([end_id], "<u4"))])
                ends = pa.py_buffer(np.concatenate([[0], np.cumsum(length) * 4]).astype("i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)).take(pa.array(document)), pa.array(start), pa.array(length),
                     pa.Array.from_buffers(pa.binary(), len(length), [None, ends, pa.py_buffer(ids)]),
                     pa.array(tokens[document]), pa.array(np.full(len(length), part)), pa.array(nth)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "part", "nth"])
                at += len(texts)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, part long, nth long")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``capacity`` ids.

    ``tokenizer`` is a tokenizer file's text; every document ends with ``end_id``, and a null
    text holds nothing else. Returns a row per piece: doc_id, start (its document's ids
    before it), length, ids, doc_tokens, sequence_id, and offset in the sequence. Repeated
    doc_ids are packed each; other columns are not read.
    """
    pieces = stored(cut_pieces(documents, tokenizer, end_id, capacity), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "lengths")
    total = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most capacity rows
    slots = pack_histogram(total, capacity)

    # A piece's rank among all of its length: those of earlier tasks, then its place in its own.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first"))
    if counts.count() <= BROADCAST_ROWS:
        first = F.broadcast(first)

    @F.arrow_udf("sequence_id long, offset long")
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        found = np.zeros((2, len(length)), "i8")
        for size in np.unique(length):
            here = length == size
            low, high = np.searchsorted(slots.length, [size, size + 1])
            at = low + np.searchsorted(slots.first_rank[low:high], rank[here], "right") - 1
            found[0, here] = slots.first_sequence[at] + rank[here] - slots.first_rank[at]
            found[1, here] = slots.offset[at]
        return pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1])], ["sequence_id", "offset"])

    return (pieces.join(first, ["length", "part"])
            .withColumn("_at", placed("length", F.col("_first") + F.col("nth")))
            .select("doc_id", "start", "length", "ids", "doc_tokens", "_at.sequence_id", "_at.offset"))
