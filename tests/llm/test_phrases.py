"""Collocations against counting every phrase in plain Python."""

import re
from collections import Counter

from ledgerlens.llm import phrases
from tests.llm.samples import ODD_TEXTS, documents, prose

LEAST = 3


def counted(rows):
    """Occurrences of every phrase of one to five words by language."""
    found = {}
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            found.setdefault(lang or "und", Counter()).update(
                " ".join(words[at:at + size]) for size in range(1, 6) for at in range(len(words) - size + 1))
    return found


def expected(rows, best):
    for lang, counts in counted(rows).items():
        total = sum(n for phrase, n in counts.items() if " " not in phrase)
        frequent = {phrase: n for phrase, n in counts.items() if n >= LEAST and " " in phrase}
        ranked = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {longer} " and phrase != longer and n >= a for longer, n in frequent.items()):
                continue
            words = phrase.split(" ")
            cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * total // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, phrase.encode(), phrase, a, left, right, total, score))
        for rank, row in enumerate(sorted(ranked)[:best], 1):
            yield lang, rank, *row[3:]


def test_equals_counting_all_phrases(spark):
    rows = [(at, prose("en", 60, at % 17) + "\tThe House! The house", "en") for at in range(40)]
    rows += [(100 + at, prose("fr", 80, at), None) for at in range(20)]
    rows += [(200 + at, text, ["en", "x"][at % 2]) for at, text in enumerate(ODD_TEXTS * 3)]
    rows += [(300, "a b c " * 50 + "é É a b", "de")]
    for best in (5, 100_000):
        found = phrases.collocations(documents(spark, rows), least_count=LEAST, best=best)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == sorted(expected(rows, best))


def test_no_rows(spark):
    assert phrases.collocations(documents(spark, [(1, "x", "en")]).where("false")).collect() == []
