"""Quality of documents by attention-based multiple-instance learning.

Labels are known for whole documents, while what makes one bad may be a passage. So every
passage of a text is encoded by itself, a gate of two learned layers gives it a weight among
the document's passages, and the weighted sum of the codes is scored. Encoding, attention and
score are learned together from the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import slices

#: Labelled documents that the weights are learned from, about; they fit the Spark driver.
SAMPLE_DOCUMENTS = 4000

#: Bytes of a passage. A text with more than ``MOST_PASSAGES`` has longer ones instead.
PASSAGE_BYTES = 512
MOST_PASSAGES = 64

#: Score of every document if no label is known.
UNKNOWN = 0.5

_CODE, _GATE = 24, 12  # sizes of a passage's code and of the gate's layers
_STEPS, _BATCH, _RATE = 1200, 64, 0.004
_SLICE_BYTES = 2 << 20  # of text encoded at a time


def _byte_kinds() -> np.ndarray:
    """What a byte is: a to z, A to Z, a digit, a space, a line's end, a stop or comma, another mark, or part of another letter."""
    kinds = np.full(256, 6)
    for kind, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,", (), range(128, 256))):
        kinds[list(members)] = kind
    return kinds


_KINDS = _byte_kinds()
FEATURES = 8 ** 3 + 256 + 1

#: Weights of the bytes of a word, by place, in the sum that words are compared by.
_PLACES = np.random.default_rng(0).integers(1, 1 << 62, 64, dtype="i8")


class Model(NamedTuple):
    """Learned weights by name; none if there was nothing to learn from."""

    weights: dict[str, np.ndarray]


def _next(values: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The value after each byte; a text, whose last bytes are ``last``, ends like a line."""
    after = np.append(values[1:], _KINDS[10])
    after[last] = _KINDS[10]
    return after


def _repeated_words(data: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and whether each is the same as the one before it in its text."""
    if not len(data):
        return np.empty(0, "i8"), np.empty(0, bool)
    letter = (data != 32) & (data != 10)
    begins = letter & np.concatenate([[True], ~letter[:-1] | (text[1:] != text[:-1])])
    at = np.arange(len(data))
    place = (at - np.maximum.accumulate(np.where(begins, at, 0))) % len(_PLACES)
    start = np.flatnonzero(begins)
    if not len(start):
        return start, np.empty(0, bool)
    sums = np.add.reduceat(data * letter * _PLACES[place], start)
    return start, np.concatenate([[False], (sums[1:] == sums[:-1]) & (text[start[1:]] == text[start[:-1]])])


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage of ``texts`` (no nulls), and the first row of each text.

    The features are the shares of every byte, of every three kinds of bytes in a row, and of
    words that repeat the one before. A text without a byte has one passage with no feature.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[ends[0]:ends[-1]]
    sizes = np.diff(ends)
    number = np.clip(-(-sizes // PASSAGE_BYTES), 1, MOST_PASSAGES)
    first = np.cumsum(number) - number
    length = np.maximum(-(-sizes // number), 1)
    text = np.repeat(np.arange(len(texts)), sizes)
    row = first[text] + (np.arange(len(data)) - (ends[:-1] - ends[0])[text]) // length[text]
    last = (ends[1:] - ends[0] - 1)[sizes > 0]
    kinds = _KINDS[data]
    after = _next(kinds, last)
    three = kinds * 64 + after * 8 + _next(after, last)
    rows = int(number.sum())

    def shares(code: np.ndarray, size: int, row: np.ndarray) -> np.ndarray:
        counts = np.bincount(row * size + code, minlength=rows * size).reshape(rows, size)
        return counts / np.maximum(np.bincount(row, minlength=rows), 1)[:, None]

    words, repeated = _repeated_words(data, text)
    found = [shares(three, 512, row), shares(data, 256, row), shares(repeated.astype("i8"), 2, row[words])[:, 1:]]
    return np.sqrt(np.concatenate(found, axis=1)).astype("f4"), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Code, gate and weight of every passage, and every document's code and score."""
    code = np.tanh(rows @ w["encode"] + w["shift"])
    value, gate = np.tanh(code @ w["value"]), _sigmoid(code @ w["gate"])
    energy = (value * gate) @ w["attend"]
    own = np.repeat(np.arange(len(first)), np.diff([*first, len(rows)]))
    share = np.exp(energy - np.maximum.reduceat(energy, first)[own])
    share /= np.add.reduceat(share, first)[own]
    whole = np.add.reduceat(share[:, None] * code, first)
    return {"code": code, "value": value, "gate": gate, "own": own, "share": share, "whole": whole, "score": _sigmoid(whole @ w["weigh"] + w["bias"])}


def _gradient(w: dict[str, np.ndarray], rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Derivative of the mean logarithmic loss by every weight."""
    f = _forward(w, rows, first)
    code, value, gate, own, share = f["code"], f["value"], f["gate"], f["own"], f["share"]
    off = (f["score"] - labels) / len(labels)
    pull = off[own][:, None] * w["weigh"]
    worth = (code * pull).sum(1) * share
    energy = worth - share * np.add.reduceat(worth, first)[own]
    gated = energy[:, None] * w["attend"]
    by_value, by_gate = gated * gate * (1 - value ** 2), gated * value * gate * (1 - gate)
    encoded = (share[:, None] * pull + by_value @ w["value"].T + by_gate @ w["gate"].T) * (1 - code ** 2)
    return {"encode": rows.T @ encoded, "shift": encoded.sum(0), "value": code.T @ by_value, "gate": code.T @ by_gate,
            "attend": energy @ (value * gate), "weigh": off @ f["whole"], "bias": off.sum(keepdims=True)}


def fit(rows: np.ndarray, first: np.ndarray, labels: np.ndarray, seed: int = 1) -> Model:
    """Learn the weights from encoded passages and their documents' labels (0 or 1), by gradient descent (Adam)."""
    draw = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, _CODE), "shift": (_CODE,), "value": (_CODE, _GATE), "gate": (_CODE, _GATE), "attend": (_GATE,), "weigh": (_CODE,), "bias": (1,)}
    w = {name: draw.normal(0, (2 / sum(shape)) ** 0.5, shape) if name not in ("shift", "bias") else np.zeros(shape) for name, shape in shapes.items()}
    mean, square = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
    sizes = np.diff([*first, len(rows)])
    order = np.empty(0, "i8")
    for step in range(1, _STEPS + 1):
        if len(order) < _BATCH:
            order = np.concatenate([order, draw.permutation(len(first))])
        chosen, order = order[:_BATCH], order[_BATCH:]
        begin = np.cumsum(sizes[chosen]) - sizes[chosen]
        taken = np.arange(sizes[chosen].sum()) + np.repeat(first[chosen] - begin, sizes[chosen])
        for name, slope in _gradient(w, rows[taken], begin, labels[chosen]).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.001 * (slope ** 2 - square[name])
            w[name] -= _RATE * mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
    return Model({name: value.astype("f4") for name, value in w.items()})


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in slices(batch["text"], _SLICE_BYTES):
            rows, first = passages(texts)
            ends = np.append(first[1:], len(rows))
            packed = [rows[start:end].astype("f2").tobytes() for start, end in zip(first, ends)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch["label"].slice(at, len(texts))], ["rows", "label"])
            at += len(texts)


def learn(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from ``documents`` (doc_id, text) and their ``labels`` (doc_id, label 0 or 1).

    About ``sample_documents`` labelled documents are read, chosen by a hash of their id, each
    with its whole text. Null labels and ids teach nothing; a null text is an empty one. A
    repeated label counts each time.
    """
    known = labels.select("doc_id", F.col("label").cast("double").alias("label")).where("doc_id is not null and label is not null")
    share = sample_documents / max(1, known.count())
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = F.broadcast(known.where(place < F.lit(share)))  # about sample_documents rows
    found = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
             .select("text", "label").mapInArrow(_encoded, "rows binary, label double").toArrow())
    if not len(found):
        return Model({})
    packed = found["rows"].combine_chunks()
    sizes = np.diff(np.frombuffer(packed.buffers()[1], "i4", len(packed) + 1, 4 * packed.offset)) // (2 * FEATURES)
    rows = np.frombuffer(packed.buffers()[2], "f2").reshape(-1, FEATURES)
    return fit(rows, np.cumsum(sizes) - sizes, found["label"].to_numpy())


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` to ``documents``: how likely label 1 is (0 to 1), from the whole text alone.

    A null text counts as an empty one. Without any label learned, every score is ``UNKNOWN``.
    A column named score is replaced; all others stay.
    """
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if not model.weights:
            return pa.array(np.full(len(texts), UNKNOWN))
        found = [_forward(model.weights, *passages(part))["score"] for part in slices(texts, _SLICE_BYTES)]
        return pa.array(np.concatenate([np.empty(0), *found]))

    return documents.withColumn("score", scored(F.coalesce("text", F.lit(""))))
