import numpy as np
import pyarrow as pa

from ledgerlens.llm import language
from tests.llm.samples import ODD_TEXTS, WORDS, documents, prose


def _follow(samples: list[bytes]) -> dict[bytes, dict[int, int]]:
    """How often each byte followed each context."""
    counts: dict[bytes, dict[int, int]] = {}
    for sample in samples:
        data = b"\n" * language.DEPTH + sample
        for at in range(language.DEPTH, len(data)):
            for depth in range(language.DEPTH + 1):
                follow = counts.setdefault(data[at - depth:at], {})
                follow[data[at]] = follow.get(data[at], 0) + 1
    return counts


def _bits(text: bytes, counts: dict[bytes, dict[int, int]], nodes: set[bytes]) -> float:
    """Code length by the definition: look each byte up from the longest node down."""
    known = {context: counts.get(context, {}) for context in nodes}
    data, total = b"\n" * language.DEPTH + text, 0.0
    for at in range(language.DEPTH, len(data)):
        context = next(data[at - d:at] for d in range(language.DEPTH, -1, -1) if data[at - d:at] in known)
        chance, excluded = 1.0, set()
        while True:
            left = {byte: n for byte, n in known[context].items() if byte not in excluded}
            size = sum(left.values()) + len(left)
            if data[at] in left:
                chance *= left[data[at]] / size
                break
            chance *= len(left) / size if left else 1
            excluded |= set(known[context])
            if not context:
                chance /= 256 - len(excluded)
                break
            context = context[1:]
        total -= np.log2(chance)
    return total


def test_code_lengths_equal_the_definition():
    samples = {name: [prose(name, 600, seed).encode() for seed in range(3)] for name in WORDS}
    lang, gram = [], []
    for name, texts in samples.items():
        found = language.grams(pa.array(texts))
        lang += [name] * len(found)
        gram.append(found)
    model = language.build(pa.array(lang), np.concatenate(gram), np.ones(len(lang), "i8"))
    texts = [prose("de", 200, 9), "the house", "", "zebra ÿ 日本", prose("fr", 300, 8)]  # longer than one run, and unseen bytes
    got = language.code_lengths(pa.array(texts), model)
    counts = {name: _follow(texts) for name, texts in samples.items()}
    nodes = {context for follow in counts.values() for context, after in follow.items() if not context or sum(after.values()) >= language.LEAST_SEEN}
    expected = [[_bits(text.encode(), counts[name], nodes) for name in model.languages] for text in texts]
    np.testing.assert_allclose(got, expected, rtol=1e-4, atol=1e-3)


def test_held_out_texts_and_odd_rows(spark):
    labelled = documents(spark, [(n, prose(name, 120, n), name) for n, name in enumerate(list(WORDS) * 20)]
                         + [(900, None, "en"), (901, "no language", None)])
    model = language.learn(labelled)
    assert model.languages == sorted(WORDS)
    fresh = [(n, prose(name, 12, 1000 + n), name) for n, name in enumerate(list(WORDS) * 10)]
    found = language.identify(documents(spark, fresh), model).collect()
    assert sum(row["lang"] == row["lang_pred"] for row in found) >= 29
    odd = language.identify(documents(spark, list(enumerate(ODD_TEXTS))), model).collect()
    assert [row["lang_pred"] == "und" for row in sorted(odd)] == [text is None or not any(map(str.isalpha, text)) for text in ODD_TEXTS]
    assert all(0 <= row["score"] <= 1 for row in odd)


def test_nothing_to_learn_from(spark):
    model = language.learn(documents(spark, []))
    assert [row["lang_pred"] for row in language.identify(documents(spark, [(1, "text")]), model).collect()] == ["und"]
    assert language.identify(documents(spark, []), model).count() == 0
