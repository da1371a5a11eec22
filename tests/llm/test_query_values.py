"""Checksums, digests and counts of the queries over whole tables, against plain Python."""

import os
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerlens.llm import queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in queries.table(spark, folder, "documents").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    return {doc: plain.encode(text, add_special_tokens=False).ids for doc, text in texts.items()}


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_tokens(spark, folder, ids):
    start, expected = 0, []
    for doc in sorted(ids):
        expected.append((doc, start, len(ids[doc]) + 1, checksum([*ids[doc], 0])))
        start += len(ids[doc]) + 1
    found = queries.document_tokens(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == expected


def test_pieces(spark, folder, ids):
    covered = dict.fromkeys(ids, 0)
    for row in queries.packed_documents(spark, folder).orderBy("doc_id", "start").collect():
        whole = [*ids[row.doc_id], 1]
        assert (row.start, row.doc_tokens) == (covered[row.doc_id], len(whole))
        assert row.ids_crc32 == checksum(whole[row.start:row.start + row.length])
        covered[row.doc_id] += row.length
    assert covered == {doc: len(codes) + 1 for doc, codes in ids.items()}


def test_shards(spark, folder, texts):
    slots = {}
    for row in queries.document_shards(spark, folder).collect():
        data = texts[row.doc_id].encode()
        assert (row["size"], row.text_crc32) == (len(data) + 1, crc32(data))
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(slots) == list(range(8)) and sum(map(len, slots.values())) == len(texts)
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def is_personal(kind, match):
    digits = [int(digit) for digit in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) if at % 2 else digit for at, digit in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_strict_personal_data(spark, folder, texts):
    found = {row.doc_id: row for row in queries.document_personal_data(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        strict = {kind: [f"{kind}:{match.start()}:{match.end()}" for match in re.finditer(pattern, text) if is_personal(kind, match[0])]
                  for kind, pattern in PATTERNS.items()}
        listed = [span for spans in strict.values() for span in spans]
        assert [found[doc][f"n_{kind}"] for kind in PATTERNS] == [len(spans) for spans in strict.values()]
        assert found[doc].base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(found[doc].spans.split(","))


def plain_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[at:at + 4]), 42) for at in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(code >> bit & 1 for code in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, folder, texts):
    prints = {doc: plain_fingerprint(text) for doc, text in texts.items()}
    group = {doc: doc for doc in texts}
    docs = sorted(texts)
    codes = np.array([prints[doc] for doc in docs], "u8")
    changed = True
    while changed:  # each pass gives every document the smallest group among those linked to it
        changed = False
        for at, doc in enumerate(docs):
            near = np.flatnonzero(np.bitwise_count(codes ^ codes[at]) <= 4)
            least = min(group[docs[other]] for other in near)
            changed |= least < group[doc]
            group[doc] = least
    found = queries.near_duplicate_documents(spark, folder).collect()
    assert sorted(map(tuple, found)) == [(doc, f"{prints[doc]:016x}", group[doc]) for doc in docs]


def test_conversations(spark, folder):
    table = queries.table(spark, folder, "conversations")
    conversations = {}
    for row in table.select("conv_id", "turn", "role", "text").collect():
        conversations.setdefault(row.conv_id, []).append(row[1:])
    expected = []
    for conv, rows in conversations.items():
        rows.sort(key=lambda row: [(value is not None, value) if value is not None else (False,) for value in row])
        turns = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in rows)
        learned = "".join(text or "" for _, role, text in rows if role == "assistant")
        expected.append((conv, len(rows), sha256(turns.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest()))
    found = queries.formatted_conversations(table).select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
