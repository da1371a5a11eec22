"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to four bytes deep, holds how often each
byte followed. A byte's probability comes from the longest known context; a byte that
the context has not seen pays the context's escape probability and is looked up one
byte shorter, leaving out bytes the longer context would have coded. The counts are
frozen after training, so all of this is worked out once: the trees of all languages
become one automaton whose table holds each byte's exact code length in every language.
A text belongs to the language that gives it the shortest code.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import slices

#: Documents of each language that the statistics are learned from, about; more would
#: hardly change them, and the bound keeps the trees small enough for the Spark driver.
SAMPLE_DOCUMENTS = 1500

#: Bytes of context of the longest tree nodes.
DEPTH = 4

#: A context counts as a tree node if it occurs this often in some language's sample.
LEAST_SEEN = 150

#: Language given to texts without a letter.
UNDETERMINED = "und"

_SLICE_BYTES = 4 << 20  # of text judged at a time
_RUN = 512  # bytes that the automaton reads in one row of its vectorised scan
_START = 10  # a text begins as if after line breaks


class Model(NamedTuple):
    """The automaton: ``after[state, class]`` and ``bits[state, class, language]``."""

    languages: list[str]
    classes: np.ndarray  # class of each of the 256 bytes
    after: np.ndarray
    bits: np.ndarray


def grams(texts: pa.Array) -> np.ndarray:
    """Each byte of the texts with the ``DEPTH`` bytes before it, packed into an integer."""
    found = []
    for text in texts.cast(pa.large_binary()):
        data = np.frombuffer(bytes([_START]) * DEPTH + text.as_py(), "u1").astype("i8")
        size = len(data) - DEPTH
        found.append(sum(data[at:at + size] << 8 * (DEPTH - at) for at in range(DEPTH + 1)))
    return np.concatenate(found) if found else np.empty(0, "i8")


def _count_grams(batches):
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for language in pc.unique(table["lang"]):
            chosen = table.filter(pc.equal(table["lang"], language))["text"].combine_chunks()
            gram, n = np.unique(grams(chosen), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language.as_py()] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])


def learn(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn the statistics of every language in ``labelled`` (doc_id, text, lang).

    About ``sample_documents`` whole texts of each language are read, chosen by a hash of
    their id. Rows with a null text or language teach nothing.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    share = {row["lang"]: sample_documents / row["n"] for row in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not share:
        return build(pa.array([], pa.string()), np.empty(0, "i8"), np.empty(0, "i8"))
    shares = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))  # the model holds every language too
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counted = (rows.where(place < shares[F.col("lang")]).select("lang", "text")
               .mapInArrow(_count_grams, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    return build(counted["lang"].combine_chunks(), counted["gram"].to_numpy(), counted["n"].to_numpy())


def build(lang: pa.Array, gram: np.ndarray, n: np.ndarray) -> Model:
    """Turn counts of byte sequences by language into the automaton."""
    languages = sorted(pc.unique(lang).to_pylist())
    of = pc.index_in(lang, value_set=pa.array(languages, pa.string())).to_numpy(zero_copy_only=False)
    classes = np.zeros(256, "i8")  # class 0: bytes that no sample holds
    seen = np.unique(gram & 255)
    classes[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    context, size = gram >> 8, len(languages)

    # Nodes by depth: each depth's contexts as sorted integers of the last bytes read.
    levels = [np.zeros(1, "i8")]
    for depth in range(1, DEPTH + 1):
        names, at = np.unique(context & ((1 << 8 * depth) - 1), return_inverse=True)
        often = np.zeros((len(names), max(size, 1)))
        np.add.at(often, (at, of), n)
        levels.append(names[often.max(1) >= LEAST_SEEN])
    first = np.cumsum([0, *map(len, levels)])
    shorter = [np.searchsorted(levels[max(depth - 1, 0)], names & ((1 << 8 * max(depth - 1, 0)) - 1)) for depth, names in enumerate(levels)]

    # The next state is the longest node that ends the bytes read so far.
    after = np.zeros((first[-1], width), "i4")
    for depth, names in enumerate(levels):
        rows = after[first[depth]:first[depth + 1]]
        if depth:
            rows[:] = after[first[depth - 1] + shorter[depth]]
        if depth < DEPTH and len(levels[depth + 1]):
            longer = (names[:, None] << 8) | seen[None, :]
            at = np.minimum(np.searchsorted(levels[depth + 1], longer), len(levels[depth + 1]) - 1)
            rows[:, 1:] = np.where(levels[depth + 1][at] == longer, first[depth + 1] + at, rows[:, 1:])

    bits = np.zeros((first[-1], width, size), "f4")
    for language in range(size):
        mine = of == language
        before = escaped = np.empty(0)
        for depth, names in enumerate(levels):
            counts = _followers(names, context[mine] & ((1 << 8 * depth) - 1), classes[gram[mine] & 255], n[mine], width)
            if depth:  # after an escape, the shorter context codes only bytes not seen in the longer one
                escaped = _chances(np.where(counts > 0, 0, before[shorter[depth]]), escaped[shorter[depth]])
            else:
                escaped = np.full(counts.shape, 1 / max(1, 256 - int((counts > 0).sum())))
            bits[first[depth]:first[depth + 1], :, language] = -np.log2(_chances(counts, escaped))
            before = counts
    return Model(languages, classes.astype("u1"), after, bits)


def _followers(names: np.ndarray, context: np.ndarray, symbol: np.ndarray, n: np.ndarray, width: int) -> np.ndarray:
    """How often each class of byte follows each of the sorted contexts ``names``."""
    counts = np.zeros((len(names), width))
    if len(names):
        at = np.minimum(np.searchsorted(names, context), len(names) - 1)
        known = names[at] == context
        np.add.at(counts, (at[known], symbol[known]), n[known])
    return counts


def _chances(counts: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """Probability of each byte: its share of the counts, or the escape's times ``escaped``.

    An escape counts once for each kind of byte seen; where none was, it is certain.
    """
    kinds = (counts > 0).sum(1, keepdims=True)
    total = np.maximum(counts.sum(1, keepdims=True) + kinds, 1)
    return np.where(counts > 0, counts / total, np.where(kinds > 0, kinds / total, 1) * escaped)


def code_lengths(texts: pa.Array, model: Model) -> np.ndarray:
    """Bits that each text (a binary or string array without nulls) takes in each language.

    Contexts have at most ``DEPTH`` bytes, so texts are cut into runs that each begin by
    reading the bytes before them; all runs then advance together, a byte at a time.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[ends[0]:ends[-1]]
    ends = ends - ends[0]
    sizes = np.diff(ends)
    runs = -(-sizes // _RUN)
    owner = np.repeat(np.arange(len(texts)), runs)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    length = np.minimum(sizes[owner] - nth * _RUN, _RUN)
    order = np.argsort(-length, kind="stable")
    owner, nth, length = owner[order], nth[order], length[order]
    start = ends[owner] + nth * _RUN
    active = np.searchsorted(-length, -np.arange(_RUN), "left")  # runs longer than each place

    width = model.after.shape[1]
    after, bits = model.after.ravel(), model.bits.reshape(-1, len(model.languages))
    symbols = model.classes[data]
    state = np.zeros(len(start), "i8")
    for back in range(DEPTH, 0, -1):
        symbol = np.where(nth > 0, symbols[np.maximum(start - back, 0)], model.classes[_START]) if len(start) else state
        state = after[state * width + symbol].astype("i8")
    cost = np.zeros((len(start), len(model.languages)))
    for at in range(_RUN):
        m = active[at]
        if not m:
            break
        edge = state[:m] * width + symbols[start[:m] + at]
        cost[:m] += bits[edge]
        state[:m] = after[edge]
    total = np.zeros((len(texts), len(model.languages)))
    for language in range(len(model.languages)):
        total[:, language] = np.bincount(owner, cost[:, language], len(texts))
    return total


def _judge(model: Model):
    """A function of a text column that gives lang_pred and score."""
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def judge(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        if not model.languages:
            return np.zeros(len(texts), "i8"), np.zeros(len(texts))
        cost = code_lengths(texts, model)
        odds = np.exp2(np.maximum(cost.min(1, keepdims=True) - cost, -1000)).sum(1)
        return np.where(lettered, cost.argmin(1), len(model.languages)), np.where(lettered, 1 / odds, 0.0)

    @F.arrow_udf("lang_pred string, score double")
    def judged(texts: pa.Array) -> pa.Array:
        found = [judge(pc.fill_null(part, "")) for part in slices(texts, _SLICE_BYTES)]
        best, score = (np.concatenate(column) for column in zip(*found)) if found else (np.empty(0, "i8"), np.empty(0))
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang_pred", "score"])

    return judged


def identify(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``documents``, read from the whole text alone.

    ``score`` is the chosen language's probability when all languages are equally likely
    beforehand. Texts that are null or have no letter, and all texts if no language was
    learned, get ``und`` with score 0. Ties go to the first language in sorted order.
    A document's own columns stay, but for ones of these two names, which are replaced.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    found = "_" * (1 + max(map(len, documents.columns)))  # a name that no column has
    return documents.select(*kept, _judge(model)(text).alias(found)).select(*kept, f"{found}.lang_pred", f"{found}.score")


def in_some_language(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` whose ``text`` has a language; those that are null or have no letter go.

    If no language was learned, every text with a letter stays. All columns stay as they are.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    return documents.where(_judge(model)("text")["lang_pred"] != UNDETERMINED)
