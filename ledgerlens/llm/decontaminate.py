"""Benchmark questions inside training texts, also with other numbers, names or units.

Words are brought to one form: lower case without outer punctuation, and typed
placeholders for numbers, names (capitalised words inside a sentence) and units after a
number. Windows of such words form templates; a text and a benchmark item that share a
template are joined on its hash. As a text in capitals or lower case hides which words are
names, names also form windows as ordinary words. A re-parameterised question fills the same slots with
other values, but consistently: wherever the item repeats a value, the text repeats one
too. Windows where the values don't match up so are chance likenesses and don't count,
unless they hold the item's own values. Windows with few plain words and items shorter than
a window are no templates; they are found word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import slices

#: Words of a template window. Shorter benchmark items are found as a whole.
WINDOW = 8

#: Words of a template window that must be plain words, so that a row of numbers is no template.
LEAST_PLAIN = 5

#: Share of an item's windows that a text must hold to count as a leak of the item.
LEAST_SHARE = 0.5

#: Windows in a row, found word for word, that are a leak of an item of any length: 32 words.
LEAST_RUN = 25

#: Words of the shortest items whose documents are removed; shorter ones occur by chance.
LEAST_WORDS = 5

#: Units that become a placeholder after a number.
UNITS = frozenset("mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hrs hour hours day days "
                  "week weeks month months year years % eur usd gbp dollar dollars euro euros cent cents "
                  "meter meters metre metres mile miles gram grams liter liters litre litres degree degrees".split())

_NUMBER, _NAME, _UNIT = (np.uint64(xxhash.xxh64_intdigest(kind)) for kind in (" number", " name", " unit"))  # no word has a space
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 24
_SLICE_BYTES = 2 << 20  # of text whose words are held at a time

MATCH_SCHEMA = "window long, place int, slots array<string>, words int, template boolean"
_MATCH_TYPES = (pa.int64(), pa.int32(), pa.list_(pa.string()), pa.int32(), pa.bool_())


class Words:
    """The words of a column of texts in one array, with template codes and slot values."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern_regex(pc.fill_null(texts, "").cast(pa.large_string()), r"\s+")
        words = split.values.slice(split.offsets[0].as_py()).dictionary_encode()
        at = words.indices.to_numpy()
        kinds = words.dictionary
        lower = pc.replace_substring(pc.utf8_lower(kinds), "ß", "ss")  # as in a text in capitals
        plain = pc.replace_substring_regex(lower, r"^[^\pL\pN%]+|[^\pL\pN%]+$", "")
        number = pc.match_substring_regex(plain, r"^\pN").to_numpy(zero_copy_only=False)
        unit = pc.is_in(plain, value_set=pa.array(sorted(UNITS), plain.type)).to_numpy(zero_copy_only=False)
        capital = pc.match_substring_regex(kinds, r"^[^\pL\pN]*\p{Lu}\p{Ll}").to_numpy(zero_copy_only=False)
        closing = pc.match_substring_regex(kinds, r"[.!?:]\pP*$").to_numpy(zero_copy_only=False)
        empty = pc.equal(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)
        code = np.fromiter(map(xxhash.xxh64_intdigest, plain.to_pylist()), "u8", len(plain))

        text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        kept = ~empty[at]  # marks standing alone are no words
        after_stop = np.ones(len(at), bool)  # the first word of a text or sentence has a capital anyway
        after_stop[1:] = closing[at[:-1]] | (text[1:] != text[:-1])
        at, self.text, after_stop = at[kept], text[kept], after_stop[kept]
        number, name = number[at], capital[at] & ~after_stop
        unit_word = unit[at]
        unit = unit_word & np.concatenate([[False], number[:-1]])[:len(at)]
        named = np.where(number, _NUMBER, np.where(unit, _UNIT, code[at]))
        self.codes = [np.where(name & ~number & ~unit, _NAME, named), named, code[at]]
        self.filled = [number | name | unit, number | unit, np.zeros(len(at), bool)]
        self.unit = unit_word
        self.plain, self.at = plain, at

    def _hashes(self, code: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words from every place on, and whether they lie in one text."""
        n = max(0, len(code) - length + 1)
        total = np.zeros(n, "u8")
        for step in range(length):
            total = (total ^ code[step:step + n]) * _BASE
            total ^= total >> np.uint64(29)
        return total, self.text[:n] == self.text[length - 1:length - 1 + n]

    def _slots_in_window(self, form: int) -> np.ndarray:
        n = max(0, len(self.at) - WINDOW + 1)
        filled = np.concatenate([[0], np.cumsum(self.filled[form])])
        return filled[WINDOW:WINDOW + n] - filled[:n]

    def windows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """By form, first place and hash of every window that lies in one text, and whether it is a template.

        Names are placeholders in form 0 and ordinary words in form 1, which only windows
        with names have. Form 2 has no placeholders; it serves windows with many numbers, and
        those that begin with a unit, as the number before it may not belong to the item.
        """
        slots, unnamed = self._slots_in_window(0), self._slots_in_window(1)
        most = WINDOW - LEAST_PLAIN
        for form, usable in enumerate([slots <= most, (unnamed < slots) & (unnamed <= most), (unnamed > most) | self.unit[:len(slots)]]):
            total, whole = self._hashes(self.codes[form], WINDOW)
            first = np.flatnonzero(whole & usable)
            yield form, first, total[first], slots[first] <= most

    def short_texts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By number of words, first place and hash of every text shorter than a window."""
        texts, first, words = np.unique(self.text, return_index=True, return_counts=True)
        for length in range(1, WINDOW):
            if len(begin := first[words == length]):
                yield length, begin, self._hashes(self.codes[2], length)[0][begin]

    def passages(self, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By number of words, first place and hash of every passage of these lengths."""
        for length in lengths:
            total, whole = self._hashes(self.codes[2], length)
            first = np.flatnonzero(whole)
            yield length, first, total[first]

    def slots(self, form: int, first: int) -> list[str]:
        """Values in the slots of the window of this form that starts at ``first``, in order."""
        where = first + np.flatnonzero(self.filled[form][first:first + WINDOW])
        return self.plain.take(pa.array(self.at[where])).to_pylist()


def _passing(hashes: np.ndarray, wanted: np.ndarray | None) -> np.ndarray:
    """Places of the hashes that the filter lets through."""
    if wanted is None:
        return np.arange(len(hashes))
    bit = hashes & np.uint64((1 << _FILTER_BITS) - 1)
    return np.flatnonzero(wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("u1") & 1)


def _matches(texts: pa.Array, wanted: np.ndarray | None, lengths: list[int]) -> Iterator[tuple[np.ndarray, list]]:
    """Text numbers and ``MATCH_SCHEMA`` columns of the windows, and of short passages, that pass the filter.

    Without a filter the short passages are whole texts, else all of the given lengths, once a text.
    """
    begun = 0
    for part in slices(texts, _SLICE_BYTES):
        words = Words(part)

        def row(first, hashes, slots, length, template):
            begin = np.searchsorted(words.text, words.text[first])
            return begun + words.text[first], [
                hashes.view("i8"), (first - begin).astype("i4"), slots, np.full(len(first), length, "i4"), template]

        for form, first, hashes, template in words.windows():
            hit = _passing(hashes, wanted)
            yield row(first[hit], hashes[hit], [words.slots(form, at) for at in first[hit]], WINDOW, template[hit])
        for length, first, hashes in words.short_texts() if wanted is None else words.passages(lengths):
            hit = _passing(hashes, wanted)
            first, hashes = first[hit], hashes[hit]
            _, once = np.unique(np.stack([words.text[first].astype("u8"), hashes]), axis=1, return_index=True)
            yield row(first[once], hashes[once], [[]] * len(once), length, np.zeros(len(once), bool))
        begun += len(part)


def _mapper(key: str, wanted: np.ndarray | None = None, lengths: list[int] = ()):
    def run(batches):
        for batch in batches:
            for text, columns in _matches(batch["text"], wanted, lengths):
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(text)), *map(pa.array, columns, _MATCH_TYPES)],
                    [key, "window", "place", "slots", "words", "template"])

    return run


COUNTED = "struct<found:array<int>,templates:array<int>,literal:array<int>,seen:array<int>,run:int>"


def _counted(occurrences: pa.Array) -> pa.Array:
    """Of each occurrence, the item's windows that count, those of them that are templates, those with its own values, and all; and the most in a row with its own values."""
    rows = []
    for hits in occurrences.to_pylist():
        values = {}
        for hit in hits:
            for own, other in zip(hit["item"], hit["text"]):
                values.setdefault(own, set()).add(other)
        literal = {hit["place"] for hit in hits if hit["item"] == hit["text"]}
        found = literal | {hit["place"] for hit in hits if all(len(values[own]) == 1 for own in hit["item"])}
        run = longest = 0
        for place in sorted(literal):
            run = run + 1 if place - 1 in literal else 1
            longest = max(longest, run)
        templates = found & {hit["place"] for hit in hits if hit["template"]}
        rows.append({"found": list(found), "templates": list(templates), "literal": list(literal), "seen": list({hit["place"] for hit in hits}), "run": longest})
    places = pa.list_(pa.int32())
    return pa.array(rows, pa.struct([("found", places), ("templates", places), ("literal", places), ("seen", places), ("run", pa.int32())]))


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Benchmark items (item_id, text) that ``documents`` (doc_id, text) hold.

    Returns doc_id, item_id, share (of the item's windows found in the document, or of its
    templates alone if that is more)
    and same_values (whether every slot found holds the item's own value; false means that
    a name, number or unit was changed). A pair is returned from ``least_share`` on, and
    with any share if ``LEAST_RUN`` windows in a row are found word for word. Null texts
    hold nothing. Items under ``WINDOW`` words are found word for word, so one of a word or
    two is held by every text that uses them. Repeated
    documents or items give the result of one. Other columns are not read.
    """
    items = (benchmark.select("item_id", "text").mapInArrow(_mapper("item_id"), "item_id long, " + MATCH_SCHEMA)
             .select("item_id", "window", F.col("place").alias("_item_place"), F.col("slots").alias("_item_slots"), "words", "template").distinct())
    bits = items.select(F.col("window").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1)).alias("bit"), "words").distinct().toArrow()
    lengths = sorted(set(bits["words"].unique().to_pylist()) - {WINDOW})
    wanted = np.zeros(1 << _FILTER_BITS, bool)  # its size doesn't depend on the benchmark's
    wanted[bits["bit"].to_numpy()] = True
    wanted = np.packbits(wanted, bitorder="little")

    found = documents.select("doc_id", "text").mapInArrow(_mapper("doc_id", wanted, lengths), "doc_id long, " + MATCH_SCHEMA).drop("words", "template")
    # One occurrence of an item in a text is all its windows at one distance.
    occurrences = (found.join(items, "window").groupBy("doc_id", "item_id", F.col("place") - F.col("_item_place"))
                   .agg(F.collect_set(F.struct(F.col("_item_place").alias("place"), F.col("_item_slots").alias("item"), F.col("slots").alias("text"), "template")).alias("_hits"))
                   .select("doc_id", "item_id", F.arrow_udf(_counted, COUNTED)("_hits").alias("_places")))

    def number_of(places: str):
        return F.size(F.array_distinct(F.flatten(F.collect_list(f"_places.{places}"))))

    sizes = items.groupBy("item_id").agg(
        F.countDistinct("_item_place").alias("_windows"), F.countDistinct(F.when(F.col("template"), F.col("_item_place"))).alias("_templates"))
    return (occurrences.groupBy("doc_id", "item_id").agg(
                number_of("found").alias("_found"), number_of("templates").alias("_found_templates"), F.max("_places.run").alias("_run"),
                (number_of("literal") == number_of("seen")).alias("same_values"))
            .join(sizes, "item_id")
            .withColumn("share", F.greatest(F.col("_found") / F.col("_windows"), F.try_divide("_found_templates", "_templates")))
            .where((F.col("share") >= least_share) | (F.col("_run") >= LEAST_RUN))
            .select("doc_id", "item_id", "share", "same_values"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` without those that hold a benchmark item of ``least_words`` or more; all columns stay.

    Rows with a null doc_id can't be told apart and stay.
    """
    items = benchmark.where(F.size(F.split(F.trim("text"), r"\s+")) >= least_words)
    return documents.join(find_leaks(documents, items).select("doc_id").distinct(), "doc_id", "left_anti")
