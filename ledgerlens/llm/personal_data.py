"""Personal data in texts: fixed patterns, and boosted trees over looser candidates.

Emails, IP addresses, card and phone numbers that match a strict pattern and its check
are always found. Looser generators propose further, overlapping spans, such as phone
numbers without a country code or written-out emails. Gradient-boosted trees judge each
by its format and surroundings. They learn from the strict matches, from the same matches
rewritten in looser forms, and from spans that a check proves to be something else, such
as dates; other proposals may be either and teach nothing. A threshold for each kind, set
on examples that the trees have not seen, decides which proposals are personal data.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Different examples that a task counts before it hands them on.
COUNTED_EXAMPLES = 20_000

#: Least share of true finds among a kind's accepted spans in the held-out examples.
LEAST_PRECISION = 0.98

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A match always begins at the start of a run of digits; saying so keeps long runs fast.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_NUMBERS = re.compile(r"[+(]?[0-9](?:[\x20()./-]{0,3}[0-9]){6,}")
_DOT = r"(?:\s?[(\[]dot[)\]]\s?|\sdot\s|\s\.\s|\.)"  # a full stop before a space ends a sentence
_WRITTEN_EMAIL = re.compile(
    rf"[\w.+-]{{1,64}}(?:\s?(?:[(\[]at[)\]]|@)\s?[\w-]{{1,64}}(?:{_DOT}[\w-]{{2,24}}){{1,4}}|\sat\s[\w-]{{1,64}}(?:\sdot\s[\w-]{{2,24}}){{1,4}})", re.I)
_WRITTEN_START = re.compile(r"(?:(?<![\w+-])[\w+-]{1,64}(?:\s?[(\[]dot[)\]]\s?|\sdot\s))+$", re.I)
_DATE = re.compile(r"(?:1[89]|20)\d\d([./-])[01]?\d\1[0-3]?\d|[0-3]?\d([./-])[0-3]?\d\2(?:1[89]|20)\d\d|(?:1[89]|20)\d\d ?[-/] ?(?:1[89]|20)\d\d")
_OTHER_NUMBER = re.compile(r"\b(?:order|invoice|item|serial|version|isbn|issn)(?: (?:no|number|id))?[\s.:#]*$", re.I)
_HINTS = {"email": "mail", "ip": "host|server|address", "card": "card|visa|credit", "phone": "phone|call|tel|fax|mobile"}
_HINTS = [re.compile(_HINTS[kind], re.I) for kind in KINDS]
_AROUND = 24  # characters of context on each side

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


class Tree(NamedTuple):
    """A regression tree: inner node i goes to ``left[i]`` if ``feature[i] <= limit[i]``, else to the next."""

    feature: list[int]
    limit: list[float]
    left: list[int]
    value: list[float]


class Detector(NamedTuple):
    """Weighted trees and each kind's least score; without trees only strict matches count."""

    trees: list[tuple[float, Tree]]
    thresholds: dict[str, float]


def passes_luhn(digits: str) -> bool:
    backwards = [int(digit) for digit in reversed(digits)]
    return (sum(backwards[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in backwards[1::2])) % 10 == 0


def _emails(text: str):
    end = 0
    at = text.find("@")
    while at >= 0:
        if found := _DOMAIN.match(text, at):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = found.end()
                yield start, end
        at = text.find("@", at + 1)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of every strict match, by kind and then place."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *match.span()) for match in _IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in match[0].split("."))]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *match.span()) for match in _PHONE.finditer(text)
                  if 8 <= sum(map(str.isdigit, match[0])) <= 15]
    return found


def _neighbours(numbers: str, offset: int) -> set[tuple[int, int]]:
    """The whole of a run of numbers, and all neighbouring words in it with up to 19 digits together."""
    words = [(part.start(), part.end(), sum(map(str.isdigit, part[0]))) for part in re.finditer(r"\S+", numbers)]
    found = {(offset, offset + len(numbers))}
    for at, (start, _, _) in enumerate(words):
        digits = 0
        for _, end, more in words[at:at + 19]:
            digits += more
            if digits > 19:
                break
            if digits >= 4:
                found.add((offset + start, offset + end))
    return found


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Spans that may be personal data, overlapping ones too."""
    found = set()
    for match in _NUMBERS.finditer(text):
        for start, end in _neighbours(match[0], match.start()):
            piece = text[start:end]
            digits = sum(map(str.isdigit, piece))
            kinds = [("ip", piece.count(".") == 3), ("card", 13 <= digits <= 19), ("phone", 7 <= digits <= 15)]
            found |= {(kind, start, end) for kind, fits in kinds if fits}
    lower = text.lower()
    if "@" in text or "at)" in lower or "at]" in lower or " dot " in lower:
        for match in _WRITTEN_EMAIL.finditer(text):
            begin = max(0, match.start() - 100)
            more = _WRITTEN_START.search(text[begin:match.start()])
            found.add(("email", begin + more.start() if more else match.start(), match.end()))
    return sorted(found)


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span, as numbers."""
    span, before, after = text[start:end], text[max(0, start - _AROUND):start], text[end:end + _AROUND]
    digits = "".join(filter(str.isdecimal, span))
    groups = re.findall(r"\d+", span)
    return [float(x) for x in (
        KINDS.index(kind), len(span), len(digits), len(groups), len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
        span.count("."), span.count("-"), span.count(" "), span.count("/"), span.count("("),
        passes_luhn(digits[:64]), max((min(int(group[:9]), 999) for group in groups), default=0),
        before[-1:].isalnum(), after[:1].isalnum(), before[-1:].isspace(), after[:1].isspace(), before[-1:] in "\"'=", sum(map(str.isdigit, before + after)),
        *(bool(hint.search(before)) for hint in _HINTS), bool(_OTHER_NUMBER.search(before)), bool(_DATE.fullmatch(span)), span[-2:].isalpha())]


def _score(trees: list[tuple[float, Tree]], values: list[float]) -> float:
    margin = 0.0
    for weight, tree in trees:
        at = 0
        while tree.left[at]:
            at = tree.left[at] + (values[tree.feature[at]] > tree.limit[at])
        margin += weight * tree.value[at]
    return float(1 / (1 + np.exp(-2 * np.clip(margin, -50, 50))))


class _Taken:
    """Spans of a text in order, to look up whether a place is free."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        self.spans = sorted((start, end) for _, start, end in spans)
        self.longest = max((end - start for start, end in self.spans), default=0)

    def free(self, start: int, end: int) -> bool:
        near = self.spans[bisect_left(self.spans, (start - self.longest, 0)):bisect_left(self.spans, (end, 0))]
        return all(other <= start for _, other in near)

    def add(self, start: int, end: int) -> None:
        insort(self.spans, (start, end))
        self.longest = max(self.longest, end - start)


def spans_of(text: str, detector: Detector) -> list[tuple[str, int, int, float]]:
    """Strict matches (score 1) and accepted proposals that overlap nothing better."""
    strict = strict_spans(text)
    if not detector.trees:
        return [(*span, 1.0) for span in strict]
    taken = _Taken(strict)
    scored = [(_score(detector.trees, features(text, *span)), span) for span in proposals(text) if taken.free(*span[1:])]
    scored = [(score, span) for score, span in scored if score >= detector.thresholds.get(span[0], 2.0)]
    kept = [(*span, 1.0) for span in strict]
    for score, (kind, start, end) in sorted(scored, key=lambda x: (-x[0], x[1][1] - x[1][2], x[1])):
        if taken.free(start, end):
            taken.add(start, end)
            kept.append((kind, start, end, score))
    return sorted(kept, key=lambda x: (KINDS.index(x[0]), x[1]))


def is_something_else(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a check proves that a proposal is not of its kind."""
    span = text[start:end]
    if kind == "email":
        return not re.search(r"[^\W\d_]{2,}$", span)  # no top-level domain
    if text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum():
        return True  # part of a longer word
    if kind == "card":
        return not passes_luhn("".join(filter(str.isdecimal, span)))
    if kind == "ip":
        return any(int(part[:9]) > 255 for part in re.findall(r"[0-9]+", span))
    return bool(_DATE.fullmatch(span) or _OTHER_NUMBER.search(text[max(0, start - _AROUND):start]))


def looser_forms(kind: str, match: str) -> list[str]:
    """A strict match as people also write it."""
    if kind == "email":
        local, domain = match.split("@")
        return [local + at + domain.replace(".", dot) for at, dot in
                ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", " dot "), (" (at) ", "."), (" @ ", "."))]
    if kind == "ip":
        return [match.replace(".", " . ")]
    digits = "".join(filter(str.isdecimal, match))
    if kind == "card":
        return [mark.join(re.findall(r"[0-9]{1,4}", digits)) for mark in (".", "/", " - ")]
    # Without the country code: up to the first mark, or else one digit for +1 and +7 and two for others.
    national = re.sub(r"^\+[0-9]{1,3}[\x20.-]*(?=[\x20(.-])[\x20.-]*|^\+[17]|^\+[0-9]{2}", "", match)
    digits = "".join(filter(str.isdecimal, national))
    groups = (digits[:-7], digits[-7:-4], digits[-4:])
    return [national, *(mark.join(filter(None, groups)) for mark in "- ."), *([f"({groups[0]}) {groups[1]}-{groups[2]}"] if groups[0] else [])]


def _something_else(kind: str, match: str) -> list[str]:
    """Text like a strict match that is none, by ``is_something_else``."""
    digits = "".join(filter(str.isdecimal, match))
    if kind == "email":
        return [f"{match.split('@')[0]} @ {len(match)}.30"]
    if kind == "ip":
        return [re.sub(r"^[0-9]+", str(256 + len(digits) * 37), match)]
    if kind == "card":
        return [digits[:-1] + str((int(digits[-1]) + 1) % 10)]
    year, month, day = 1900 + int(digits[-3:]) % 130, 1 + int(digits[-2:]) % 12, 1 + int(digits[-4:]) % 28
    return [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{year}-{year + 4}", f"order {digits[-8:]}", f"a{digits[-10:]}f"]


def _labelled(text: str) -> Iterator[tuple[list[float], float]]:
    """Features and labels of all spans in a text, or made from it, that are known to be personal data or not."""
    strict = strict_spans(text)
    taken = _Taken(strict)
    yield from ((features(text, *span), 1.0) for span in strict)
    yield from ((features(text, *span), 0.0) for span in proposals(text) if taken.free(*span[1:]) and is_something_else(text, *span))
    for kind, start, end in strict:
        before, after = text[max(0, start - _AROUND):start], text[end:end + _AROUND]
        for form in looser_forms(kind, text[start:end]):
            whole = (kind, len(before), len(before) + len(form))
            # Parts of the match are no finds, as masking them would leave the rest; nor are other kinds.
            for span in proposals(before + form + after):
                if whole[1] <= span[1] and span[2] <= whole[2]:
                    yield features(before + form + after, *span), float(span == whole)
        for form in _something_else(kind, text[start:end]):
            other = before + form + after
            for span in proposals(other):
                if len(before) <= span[1] and span[2] <= len(before) + len(form) and is_something_else(other, *span):
                    yield features(other, *span), 0.0


def _examples(batches):
    """Different examples of all texts, each with how often it occurs; one may come several times."""
    def batch_of(counts):
        values, labels = zip(*counts) if counts else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), pa.array(labels, pa.float64()),
                                           pa.array(counts.values(), pa.float64())], ["values", "label", "n"])

    counts = Counter()
    for batch in batches:
        for text in batch["text"]:
            for values, label in _labelled(text.as_py()):
                counts[tuple(values), label] += 1
                if len(counts) >= COUNTED_EXAMPLES:
                    yield batch_of(counts)
                    counts.clear()
    yield batch_of(counts)


def _exported(node) -> Tree:
    """A fitted tree's nodes, with the two children of each next to each other."""
    tree, open_nodes = Tree([], [], [], []), [node]
    for node in open_nodes:
        inner = node.subtreeDepth() > 0
        tree.feature.append(node.split().featureIndex() if inner else 0)
        tree.limit.append(node.split().threshold() if inner else 0.0)
        tree.left.append(len(open_nodes) if inner else 0)
        tree.value.append(node.prediction())
        if inner:
            open_nodes += [node.leftChild(), node.rightChild()]
    return tree


def learn(documents: DataFrame) -> Detector:
    """Learn to judge proposals from all texts of ``documents``.

    Equal examples are learned from as one that weighs as much as all of them. Four fifths of
    the different examples train the trees; on the rest, each kind gets the least threshold
    from 0.5 on at which ``LEAST_PRECISION`` of the accepted are personal data. Of a kind
    without a strict match in any text no proposal is accepted.
    """
    rows = (documents.where("text is not null").select("text")
            .mapInArrow(_examples, "values array<double>, label double, n double")
            .groupBy("values", "label").agg(F.sum("n").alias("n")).sortWithinPartitions("values", "label")
            .withColumn("held_out", F.pmod(F.xxhash64("values"), F.lit(5)) == 0)).cache()
    try:
        train = rows.where("not held_out").select(array_to_vector("values").alias("features"), "label", "n")
        if train.select("label").distinct().count() < 2:
            return Detector([], {})
        model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1, weightCol="n").fit(train)
        trees = [(weight, _exported(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees)]

        score = F.udf(lambda values: round(_score(trees, values), 3), "double")
        binned = (rows.where("held_out").select(F.col("values")[0].cast("int").alias("kind"), score("values").alias("score"), "label", "n")
                  .groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n")).collect())  # at most 1001 a kind
    finally:
        rows.unpersist()
    thresholds = {}
    for kind, name in enumerate(KINDS):
        hits = n = 0
        ranked = sorted((row for row in binned if row["kind"] == kind), key=lambda row: -row["score"])
        for row, lower in zip(ranked, [*(row["score"] for row in ranked[1:]), 0.0]):
            hits, n = hits + row["hits"], n + row["n"]
            if hits >= LEAST_PRECISION * n and row["score"] >= 0.5:
                thresholds[name] = max(0.5, (row["score"] + lower) / 2)  # halfway to the next, as new texts score in between
    return Detector(trees, thresholds)


def find_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add ``spans`` to ``documents``: kind, start, end (exclusive, in characters) and score.

    The whole text is searched. Strict matches have score 1 and always stay; proposals are
    added where they overlap none. Spans come by kind, then start. A null or empty text
    has none. A column of this name is replaced; all others stay.
    """
    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        spans = [spans_of(text.as_py() or "", detector) for text in texts]
        return pa.array([[dict(zip(("kind", "start", "end", "score"), span)) for span in row] for row in spans], _SPANS)

    return documents.withColumn("spans", found("text"))


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind in brackets.

    All other columns, null texts and texts without personal data stay as they are.
    """
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([None if text is None else _without(text, detector) for text in texts.to_pylist()], pa.string())

    return documents.withColumn("text", redacted("text"))


def _without(text: str, detector: Detector) -> str:
    parts, end = [], 0
    for kind, start, stop, _ in sorted(spans_of(text, detector), key=lambda span: span[1:3]):
        if start >= end:
            parts += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:] if parts else text
