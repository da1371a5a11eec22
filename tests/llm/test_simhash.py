import numpy as np
import xxhash

from ledgerlens.llm import simhash
from tests.llm.samples import ODD_TEXTS, documents, prose


def _fingerprint(text):
    words = [word for word in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(rows):
    """Smallest id reachable, by comparing all pairs."""
    label = {doc_id: doc_id for doc_id, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in rows:
            for b, y in rows:
                if (x ^ y).bit_count() <= 4 and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_any_two_near_fingerprints_share_a_key():
    draw = np.random.default_rng(5)
    one = draw.integers(0, 1 << 63, 3000, dtype="u8")
    other = one.copy()
    for at in range(len(other)):
        for bit in draw.choice(64, at % 5, replace=False):
            other[at] ^= np.uint64(1 << int(bit))
    assert all(set(a) & set(b) for a, b in zip(simhash.fuzzy_keys(one.view("i8")).tolist(), simhash.fuzzy_keys(other.view("i8")).tolist()))


def test_groups_equal_brute_force(spark):
    texts = ODD_TEXTS + [prose("en", 300, n) for n in range(25)]
    texts += [text.replace("river", "lake", 1) for text in texts[-10:]] + [texts[-1].upper()] * 3
    rows = list(enumerate(texts, 3))
    found = {row["doc_id"]: row for row in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = [(doc_id, _fingerprint(text)) for doc_id, text in rows]
    assert {doc_id: row["fingerprint"] % 2**64 for doc_id, row in found.items()} == dict(prints)
    assert {doc_id: row["component_id"] for doc_id, row in found.items()} == _components(prints)
    kept = simhash.keep_one_of_each(documents(spark, rows))
    assert {row["doc_id"] for row in kept.collect()} == set(_components(prints).values())
    assert kept.columns == documents(spark, []).columns


def test_chain_and_split_groups(spark, monkeypatch):
    """A chain whose ends are far apart is one group, also when a key's fingerprints are split into blocks."""
    draw, value, prints = np.random.default_rng(1), 0, []
    for _ in range(300):
        value ^= 1 << int(draw.integers(0, 64))
        prints.append(value)
    prints += [int(x) for x in draw.integers(0, 1 << 63, 50)]
    monkeypatch.setattr(simhash, "BLOCK", 16)
    table = spark.createDataFrame([(int(np.uint64(x).view("i8")),) for x in set(prints)], "fingerprint long")
    links = [(row["a"] % 2**64, row["b"] % 2**64) for row in simhash.similar_links(table).collect()]
    assert all((a ^ b).bit_count() <= 64 for a, b in links)
    nodes = sorted(set(prints))
    expected = _components([(at, value) for at, value in enumerate(nodes)])
    place = {value: at for at, value in enumerate(nodes)}
    label = list(range(len(nodes)))
    for _ in nodes:
        for a, b in links:
            label[place[a]] = label[place[b]] = min(label[place[a]], label[place[b]])
    assert label == [expected[at] for at in range(len(nodes))]


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_rows_without_an_id_stay(spark):
    rows = [(None, prose("en", 50, 1)), (None, prose("en", 50, 1)), (None, None), (1, prose("en", 50, 1)), (2, prose("en", 50, 1)), (3, prose("de", 50, 2))]
    kept = simhash.keep_one_of_each(documents(spark, rows))
    assert kept.columns == documents(spark, []).columns
    assert sorted((row["doc_id"] or 0, row["text"] or "") for row in kept.collect()) == sorted((n or 0, text or "") for n, text in rows if n != 2)
