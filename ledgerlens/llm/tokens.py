"""Fast exact tokenising of whole columns of text.

A byte-level tokenizer never joins text across certain gaps, such as the one before the
space that starts a word. A document's ids are therefore the ids of its words in turn.
Arrow splits a column into words and finds the distinct ones; only words that a worker
has not met before go through the tokenizer itself.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Two white-space characters in a row, or the mark put between words: such a text is not split.
_UNSPLIT = r"\x00|[\s\v\x1c-\x1f\x{85}\pZ][\s\v\x1c-\x1f\x{85}\pZ]"
_MARK = "\x00"

#: Words a worker remembers (about 40 bytes each) before it starts afresh.
REMEMBERED_WORDS = 3_000_000

#: Text encoded at a time, in bytes; one longer document is encoded alone.
SLICE_BYTES = 8 << 20


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, to be sent to the workers; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Cut a column into runs of rows of at most ``limit`` bytes of text, or of one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype("i8"))
    at = 0
    while at < len(texts):
        begun = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, begun + limit, "right")))
        yield texts.slice(at, end - at)
        at = end
        pa.default_memory_pool().release_unused()  # workers live long and share an executor's memory


class WordEncoder:
    """Encodes texts to the ids of a saved byte-level tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = (token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.unsplit = "|".join([_UNSPLIT, *(rf"\Q{token}\E" for token in added)])  # their strings in a text stand for one id
        self.words = pa.array([], pa.large_string())
        self.codes = pa.array([], pa.large_binary())

    def _learn(self, words: pa.Array) -> None:
        """Run the tokenizer on words not met before and remember their ids."""
        found = self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        ids = pa.array([code.ids for code in found], pa.large_list(pa.uint32()))
        ends = pa.py_buffer(ids.offsets.to_numpy() * 4)
        codes = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, ends, ids.values.buffers()[1]])
        self.words = pa.concat_arrays([self.words, words])
        self.codes = pa.concat_arrays([self.codes, codes])

    def _coded(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. Remembered words are looked up among these, as a table of the fewer is faster."""
        place = pc.index_in(self.words, value_set=words)
        at = np.full(len(words), -1, "i4")
        at[place.drop_null().to_numpy()] = np.flatnonzero(place.is_valid().to_numpy(zero_copy_only=False))
        fresh = at < 0
        if fresh.any():
            if len(self.words) + fresh.sum() > REMEMBERED_WORDS:  # start afresh
                self.words, self.codes = self.words.slice(0, 0), self.codes.slice(0, 0)
                fresh[:] = True
            known = len(self.words)
            self._learn(words.filter(pa.array(fresh)))
            at[fresh] = np.arange(known, len(self.words))
        return self.codes.take(pa.array(at))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids as unsigned 32-bit integers; none for a null text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.unsplit)
        marked = pc.replace_substring(pc.replace_substring(texts, " ", _MARK + " "), "\n", f"{_MARK}\n{_MARK}")
        marked = pc.replace_substring_regex(marked, r"([\pL\pN])([.,])", rf"\1{_MARK}\2")
        split = pc.split_pattern(pc.if_else(whole, "", marked), _MARK)
        words = split.values.dictionary_encode()
        codes = self._coded(words.dictionary).take(words.indices)
        ends = np.frombuffer(codes.buffers()[1], "i8", len(codes) + 1)[split.offsets.to_numpy()] // 4
        ids = np.frombuffer(codes.buffers()[2] or b"", "<u4", int(ends[-1]))
        found = [ids[start:end] for start, end in zip(ends[:-1], ends[1:])]
        for row in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            code = self.tokenizer.encode(texts[int(row)].as_py(), add_special_tokens=False)
            found[row] = np.array(code.ids, "<u4")
        return found


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """This worker's encoder, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return WordEncoder(definition)
