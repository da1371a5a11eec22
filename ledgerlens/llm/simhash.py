"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint's bits are the majority over the hashes of a text's shingles, so similar
texts differ in few bits. To find fingerprints that differ in at most ``MAX_BITS`` bits
without comparing all, they are cut into segments and each segment is decoded with the
perfect (23, 12) Golay code: every 23-bit word lies within three bits of exactly one
codeword. The codewords of a word and of its 23 neighbours are one or six, and any two
words at most two bits apart share one of them. So with segments A, B and C:

* up to two differing bits in A and in B: a codeword of A and one of B are shared;
* three or more in A: at most one is left for B and C, so one of them is equal and the
  other shares a codeword; the same holds for A and C if B has three or more.

Fingerprints that share such a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import stored

#: Words of a shingle.
SHINGLE_WORDS = 4

#: Most differing bits of two linked fingerprints; the keys below are complete up to this.
MAX_BITS = 4

#: Fingerprints under one key that are compared in one task; larger groups are split.
BLOCK = 8192

#: The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101

_SEED = 42


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included; of the whole text if it has fewer."""
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, "u8")
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), "i8", len(found)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    pieces = map(joined.__getitem__, map(slice, begins[:n].tolist(), ends[-n:].tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(_SEED)), "u8", n)


def fingerprint_of(hashes: np.ndarray) -> int:
    """The bits set in over half the hashes; zero if there are none."""
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        part = hashes[at:at + (1 << 16)].astype("<u8").view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype="i8")
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each whole text, as a signed integer; zero for a null text."""
    found = [fingerprint_of(shingle_hashes(text.as_py() or "")) for text in texts]
    return pa.array(np.array(found, "u8").view("i8"))


def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each 23-bit word by its low and high bits, and the error of each remainder."""
    single = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= _GENERATOR << high - 11
        single.append(rest)
    remainder = np.zeros((2, 1 << 12), "i4")
    for half, bits in enumerate((range(12), range(12, 23))):
        for at, bit in enumerate(bits):
            remainder[half] ^= np.where(np.arange(1 << 12) >> at & 1, single[bit], 0).astype("i4")
    error = np.zeros(1 << 11, "i4")
    for a in range(-1, 23):
        for b in range(a, 23):
            for c in range(b, 23):
                bits = {x for x in (a, b, c) if x >= 0}
                rest = 0
                for x in bits:
                    rest ^= single[x]
                error[rest] = sum(1 << x for x in bits)
    return remainder, error


_REMAINDER, _ERROR = _syndromes()


def codewords(segment: np.ndarray) -> np.ndarray:
    """Numbers (12 bits) of the codewords nearest to each 23-bit word and to its neighbours.

    A row per word; places beyond its distinct codewords repeat one of them.
    """
    near = segment[:, None] ^ np.array([0, *(1 << bit for bit in range(23))])
    error = _ERROR[_REMAINDER[0][near & 4095] ^ _REMAINDER[1][near >> 12]]
    found = np.sort((near ^ error) >> 11, axis=1)
    fresh = np.concatenate([np.ones((len(found), 1), bool), np.diff(found, axis=1) > 0], axis=1)
    place = np.where(fresh, np.cumsum(fresh, axis=1) - 1, 0)
    distinct = np.repeat(found[:, :1], 6, axis=1)
    np.put_along_axis(distinct, place, np.where(fresh, found, found[:, :1]), axis=1)
    distinct[:, 0] = found[:, 0]
    return distinct


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """A row of keys for each fingerprint; any two within ``MAX_BITS`` bits share one."""
    bits = fingerprints.view("u8")
    a, b, c = ((bits >> np.uint64(shift) & np.uint64((1 << size) - 1)).astype("i8") for shift, size in ((0, 23), (23, 23), (46, 18)))
    codes = {name: codewords(part) for name, part in (("a", a), ("b", b), ("c", c))}
    both = (codes["a"][:, :, None] << 12 | codes["b"][:, None, :]).reshape(len(bits), -1)
    kinds = [both, b[:, None] << 12 | codes["c"], c[:, None] << 12 | codes["b"],
             a[:, None] << 12 | codes["c"], c[:, None] << 12 | codes["a"]]
    return np.concatenate([kind | at << 40 for at, kind in enumerate(kinds)], axis=1)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            prints = batch["fingerprint"].slice(at, 4096).to_numpy()
            keys = np.sort(fuzzy_keys(prints), axis=1)
            fresh = np.concatenate([np.ones((len(keys), 1), bool), np.diff(keys, axis=1) > 0], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(keys[fresh]), pa.array(np.repeat(prints, fresh.sum(1)))], ["key", "fingerprint"])


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of the places a and b, which ``root`` maps to their smallest place."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def _linked(group: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the similar fingerprints of each group: at most one for each row.

    Rows of a group are adjacent; each is compared with the one 1, 2, ... places on.
    """
    root = np.arange(len(prints))
    left = root
    step = 1
    while True:
        left = left[left + step < len(prints)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= MAX_BITS]
        _join(root, near, near + step)
        step += 1
    hung = np.flatnonzero(root != np.arange(len(root)))
    return prints[hung], prints[root[hung]]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows sorted by group; a group may span batches."""
    held = np.empty((2, 0), "i8")

    def links(rows: np.ndarray) -> pa.RecordBatch:
        a, b = _linked(rows[0], rows[1].view("u8"))
        return pa.RecordBatch.from_arrays([pa.array(a.view("i8")), pa.array(b.view("i8"))], ["a", "b"])

    for batch in batches:
        held = np.concatenate([held, np.stack([batch["group"].to_numpy(), batch["fingerprint"].to_numpy()])], axis=1)
        if not held.shape[1]:
            continue
        done = np.searchsorted(held[0], held[0, -1])
        if done:
            yield links(held[:, :done])
            held = held[:, done:]
    if held.shape[1]:
        yield links(held)


def similar_links(fingerprints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) of at most ``MAX_BITS`` bits.

    Not every pair is returned, but any two linked fingerprints stay connected. A key that
    more than ``BLOCK`` fingerprints share is split into blocks, and every two blocks are
    compared in a group of their own.
    """
    keyed = stored(fingerprints.mapInArrow(_keyed, "key long, fingerprint long"), "keys")
    large = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BLOCK)
             .select("key", F.ceil(F.col("_n") / BLOCK).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_blocks")).cast("int")
    split = (keyed.join(large, "key").withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select(F.xxhash64("key", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("group"), "fingerprint"))
    groups = keyed.join(large, "key", "left_anti").select(F.col("key").alias("group"), "fingerprint").union(split)
    return (groups.repartition("group").sortWithinPartitions("group", "fingerprint")
            .mapInArrow(_compared, "a long, b long").distinct())


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group ``documents`` (doc_id, text) by SimHash: doc_id, fingerprint, component_id.

    ``fingerprint`` is a signed integer. Two documents are linked if their fingerprints
    differ in at most ``MAX_BITS`` bits; ``component_id`` is the smallest doc_id that links
    lead to. Texts without words, null ones too, have fingerprint zero and link like any
    other. Equal fingerprints are grouped before anything is compared, so a text copied a
    million times costs one comparison. Repeated doc_ids give a row each; other columns
    are not read.
    """
    prints = stored(documents.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    parts = connected_components(similar_links(distinct.select("fingerprint")))
    grouped = (distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    # Stored, so that adaptive execution can split a large component's rows in the join.
    grouped = stored(grouped, "grouped")
    least = stored(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "least")
    labels = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without near-duplicates: of each group, the document of the smallest doc_id.

    All columns stay. Of rows that repeat a doc_id each stays if the document does. Rows with
    a null doc_id can't be told apart and stay.
    """
    first = near_duplicates(documents).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi").select(documents.columns).union(documents.where("doc_id is null"))
