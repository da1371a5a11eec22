import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import packing
from ledgerlens.llm.tokens import tokenizer_text
from tests.llm.samples import ODD_TEXTS, documents, prose

TOKENIZER = "byte_bpe_50k.json"


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 200)))
def test_every_rank_gets_its_own_room(counts):
    slots = packing.pack_histogram(counts, 64)
    filled = {}
    for length, count in counts.items():
        for rank in range(count):
            at = np.flatnonzero((slots.length == length) & (slots.first_rank <= rank))[-1]
            sequence = int(slots.first_sequence[at] + rank - slots.first_rank[at])
            filled.setdefault(sequence, []).append((int(slots.offset[at]), length))
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert sorted(filled) == list(range(len(filled)))


def test_sequences_hold_every_id_once(spark):
    texts = ODD_TEXTS + [prose("de", 20 + 17 * n, n) for n in range(150)] + [None] * 5
    table = documents(spark, list(enumerate(texts))).repartition(5)
    rows = packing.pack_documents(table, tokenizer_text(TOKENIZER)).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    ids, room = {}, {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["start"])):
        piece = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(piece) == row["length"] and row["start"] == len(ids.setdefault(row["doc_id"], []))
        ids[row["doc_id"]] += piece
        room.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert ids == {n: [*plain.encode(text or "", add_special_tokens=False).ids, 1] for n, text in enumerate(texts)}
    assert all(row["doc_tokens"] == len(ids[row["doc_id"]]) for row in rows)
    for pieces in room.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert sum(map(len, ids.values())) >= 0.95 * packing.SEQUENCE_TOKENS * len(room)


def test_no_documents(spark):
    assert packing.pack_documents(documents(spark, []), tokenizer_text(TOKENIZER)).count() == 0
