"""Phrases whose words stand together more often than chance, by set-oriented mining (SETM).

The occurrences of all phrases of one length are a relation of piece, place and phrase,
kept sorted by place in stored tables. Each longer relation is made from the one before:
rows of rare phrases go, the rest is merge-joined with itself at the next place of the same
piece, and the result is stored, grouped and counted. Only phrases that are frequent
themselves can begin or end a longer frequent one, so nothing is lost.

A stored row holds the occurrences of a few megabytes of text in one language as columns,
so every join runs inside a task, over arrays, and no piece is ever divided between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.tokens import slices
from ledgerlens.operators.joins import broadcast_if_small

#: Occurrences that make a phrase frequent.
LEAST_COUNT = 100

#: Words of the longest phrases.
MOST_WORDS = 5

#: Language of texts that have none.
UNDETERMINED = "und"

#: A row's distinct words; by place in the phrase, which of them each phrase has; and the occurrences'
#: places, as steps from the one before (mostly 1), and phrases. Numbers are stored by ``_packed``.
_RELATION = "lang string, words array<string>, members array<binary>, steps binary, codes binary"
_COUNTS = "lang string, phrase string, n long"
_SLICE_BYTES = 4 << 20  # of text whose occurrences make one stored row
_FILTER_BITS = 26
_KEY_BITS, _RANGE_BITS = 28, 20  # of the keys that phrases are first counted by, and of those counted together
_SALTS = 64
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, with evenly mixed bits
_PIECE_END = "."  # every mark that ends a piece becomes this one, so no word can equal it


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32 with all their lowest bytes first, then the next ones, which compresses well."""
    return numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(4, -1).T.copy().view("<u4").ravel().astype("i8")


def _occurrences(lang: str, words: pa.Array, members: np.ndarray, place: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
    """One stored row of the relation."""
    def single(value, kind: pa.DataType) -> pa.Array:
        return pa.array([value], kind)

    texts = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string()))
    return pa.RecordBatch.from_arrays(
        [single(lang, pa.string()), texts, single([_packed(member) for member in members], pa.list_(pa.binary())),
         single(_packed(np.diff(place, prepend=0)), pa.binary()), single(_packed(code), pa.binary())],
        ["lang", "words", "members", "steps", "codes"])


def _relations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, words, each phrase's members, and the occurrences' places and codes, of every stored row."""
    for batch in batches:
        for row in range(batch.num_rows):
            steps, codes = (_unpacked(batch[name][row].as_py()) for name in ("steps", "codes"))
            members = np.stack([_unpacked(member) for member in batch["members"][row].as_py()])
            yield batch["lang"][row].as_py(), batch["words"][row].values, members, np.cumsum(steps), codes


def _single_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of single words: places run through all texts of a row, with a gap after each piece."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for lang in pc.unique(table["lang"]):
            for texts in slices(table.filter(pc.equal(table["lang"], lang))["text"].combine_chunks(), _SLICE_BYTES):
                marked = pc.replace_substring_regex(pc.ascii_lower(texts).cast(pa.large_string()), r"[.,;:!?\n-\r]", f" {_PIECE_END} ")
                marked = pc.binary_join_element_wise(pc.replace_substring(marked, "\t", " "), pa.scalar(_PIECE_END, pa.large_string()),
                                                     pa.scalar(" ", pa.large_string()))
                words = pc.split_pattern(marked, " ").values.dictionary_encode()
                code = words.indices.to_numpy()
                code = code[~pc.equal(words.dictionary, "").to_numpy(zero_copy_only=False)[code]]
                place = np.flatnonzero(~pc.equal(words.dictionary, _PIECE_END).to_numpy(zero_copy_only=False)[code])
                yield _occurrences(lang.as_py(), words.dictionary, np.arange(len(words.dictionary))[None], place, code[place])


def _hashes(words: pa.Array, members: np.ndarray) -> np.ndarray:
    """A hash of every phrase, from those of its words."""
    known = np.fromiter((xxhash.xxh64_intdigest(word, 42) for word in words.to_pylist()), "u8", len(words))
    total = known[members[0]]
    for member in members[1:]:
        total = (total ^ total >> np.uint64(32)) * np.uint64(_MULTIPLIER) + known[member]
    return total ^ total >> np.uint64(32)


def _text_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same hashes from the texts of phrases with equal numbers of words."""
    for batch in batches:
        if batch.num_rows:
            words = pc.split_pattern(batch["phrase"], " ").flatten().dictionary_encode()
            members = words.indices.to_numpy().reshape(batch.num_rows, -1).T
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(words.dictionary, members).view("i8"))], ["hash"])


def _passing(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the filter lets each phrase through."""
    bit = hashes & np.uint64((1 << _FILTER_BITS) - 1)
    return bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) > 0


def _counts(likely: np.ndarray | None = None) -> Callable:
    """Counts the phrases of each row, or those that the filter ``likely`` lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, members, _, code in _relations(batches):
            n = np.bincount(code, minlength=members.shape[1])
            if likely is not None:
                n *= _passing(_hashes(words, members), likely)
            used = np.flatnonzero(n)
            phrases = pc.binary_join_element_wise(*(words.take(pa.array(member[used])) for member in members), " ")
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), phrases, pa.array(n[used])], ["lang", "phrase", "n"])

    return run


def _key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by short keys, sorted and cut into ranges; steps between keys take a byte or two each."""
    for _, words, members, _, code in _relations(batches):
        n = np.bincount(code, minlength=members.shape[1])
        keys = _hashes(words, members) & np.uint64((1 << _KEY_BITS) - 1)
        order = np.argsort(keys)
        order = order[n[order] > 0]
        keys, n = keys[order].astype("i8"), n[order]
        part = keys >> _RANGE_BITS
        ends = np.searchsorted(part, np.arange((1 << _KEY_BITS - _RANGE_BITS) + 1))
        used = np.flatnonzero(np.diff(ends))
        steps = [_packed(np.diff(keys[a:b], prepend=at << _RANGE_BITS)) for at, a, b in zip(used, ends[used], ends[used + 1])]
        counts = [_packed(n[a:b]) for a, b in zip(ends[used], ends[used + 1])]
        yield pa.RecordBatch.from_arrays([pa.array(used.astype("i4")), pa.array(steps, pa.binary()), pa.array(counts, pa.binary())], ["part", "steps", "counts"])


def _frequent_keys(least_count: int) -> Callable:
    """Adds up the counts of each range, whose rows are adjacent, in an array of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(1 << _RANGE_BITS, "i8")

        def found() -> pa.RecordBatch:
            keys = np.flatnonzero(total >= least_count) + ((part or 0) << _RANGE_BITS)
            return pa.RecordBatch.from_arrays([pa.array(keys.astype("i8"))], ["hash"])

        for batch in batches:
            for row in range(batch.num_rows):
                if part != batch["part"][row].as_py():
                    yield found()
                    part = batch["part"][row].as_py()
                    total[:] = 0
                np.add.at(total, np.cumsum(_unpacked(batch["steps"][row].as_py())), _unpacked(batch["counts"][row].as_py()))
        yield found()

    return run


def _extended(frequent: np.ndarray) -> Callable:
    """Makes the relation of phrases one word longer from those that the filter ``frequent`` lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, members, place, code in _relations(batches):
            kept = _passing(_hashes(words, members), frequent)[code]
            place, code = place[kept], code[kept]
            left = np.flatnonzero(np.diff(place) == 1)  # both sides are sorted by place, and pieces lie apart
            pairs, joined = np.unique(code[left] * members.shape[1] + code[left + 1], return_inverse=True)
            if len(pairs):
                first, second = np.divmod(pairs, members.shape[1])
                used, longer = np.unique(np.vstack([members[:, first], members[-1:, second]]), return_inverse=True)
                yield _occurrences(lang, words.take(pa.array(used)), longer.reshape(-1, len(pairs)), place[left], joined)

    return run


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit for the hash of every phrase; its size doesn't depend on their number.

    Phrases let through by chance cost time only: they are counted again at the next length.
    """
    bit = F.col("hash").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    found = (hashes.select(F.shiftright(bit, 6).alias("at"), F.expr("1L").alias("one"), bit.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("at").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow())
    bits = np.zeros(1 << _FILTER_BITS - 6, "u8")
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view("u8")
    return bits


def frequent_phrases(documents: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of up to ``most_words`` words in ``documents`` (text, lang), by language.

    Returns the frequent phrases (lang, words, phrase, n) and the number of all words of each
    language (lang, total). The letters A to Z count as a to z. A phrase lies within a piece
    of text: marks of punctuation ``. , ; : ! ?`` and line breaks end one. Words are divided by
    spaces and tabs. Null texts have no words; texts without a language count as ``und``.
    """
    rows = documents.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    relation = stored(rows.mapInArrow(_single_words, _RELATION), "words", large_rows=True)
    found = []
    for words in range(1, most_words + 1):
        likely = None
        if words > 1:  # most longer phrases are rare: count short keys first, and texts only where a key is frequent
            keys = relation.mapInArrow(_key_counts, "part int, steps binary, counts binary").repartition("part").sortWithinPartitions("part")
            likely = _filter(keys.mapInArrow(_frequent_keys(least_count), "hash long"))
        counts = relation.mapInArrow(_counts(likely), _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        if words == 1:
            counts = stored(counts, "word-counts")
            totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        found.append(stored(counts.where(F.col("n") >= least_count).select("lang", F.lit(words).alias("words"), "phrase", "n"), "phrases"))
        if words < most_words:
            relation = stored(relation.mapInArrow(_extended(_filter(found[-1].select("phrase").mapInArrow(_text_hashes, "hash long"))), _RELATION), "occurrences", large_rows=True)
    return reduce(DataFrame.union, found), totals


def collocations(documents: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase of two words or more that occurs ``a`` times is cut in two where that looks most
    like chance: its parts occur ``l`` and ``r`` times among the language's ``n`` words, and
    ``score`` is 1000 times the ratio of ``a`` to what chance would give, rounded down. Ties go
    to the earlier cut. A phrase that only occurs inside one and the same longer frequent
    phrase is left out. Ranks begin at 1; ties in score go to the more frequent phrase,
    then to the smaller text. See ``frequent_phrases`` for what counts as a phrase.
    """
    frequent, totals = frequent_phrases(documents, least_count, most_words)
    parts = broadcast_if_small(frequent.select("lang", "phrase", "n"))
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("_words"))

    def part(start, words) -> F.Column:
        return F.array_join(F.slice("_words", start, words), " ")

    def counted(side: str, n: str) -> DataFrame:
        return parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))

    cut = (phrases.withColumn("_cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
           .select("lang", "phrase", "a", "_cut", part(F.lit(1), F.col("_cut")).alias("_left"), part(F.col("_cut") + 1, F.col("words") - F.col("_cut")).alias("_right"))
           .join(counted("_left", "l"), ["lang", "_left"]).join(counted("_right", "r"), ["lang", "_right"])
           .join(broadcast_if_small(totals.withColumnRenamed("total", "n")), "lang"))
    whole = "cast({} as decimal(19, 0))".format  # products may pass 64 bits
    score = F.expr(f"(1000 * {whole('a')} * {whole('n')}) div ({whole('l')} * {whole('r')})")
    scored = (cut.withColumn("_score", score).groupBy("lang", "phrase")
              .agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct("_score", "_cut", "l", "r")).alias("_cut"))
              .select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", F.col("_cut._score").alias("score")))

    inner = (phrases.where("words > 2").withColumn("_size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("_start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_size") + 1)))
             .select("lang", part(F.col("_start"), F.col("_size")).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("_longer is null or _longer < a").drop("_longer")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = kept.withColumn("_salt", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)))  # no task sorts a whole language
    first = (salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_salt").orderBy(*order))).where(F.col("rank") <= best))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
