"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

WORDS = {
    "en": "the of and to in that is was for with thing house river walking people reading".split(),
    "de": "der die und das ist nicht mit auf für über schön größer straße gehen wir lesen".split(),
    "fr": "le la les des est une dans pour être élève où voilà français nous marchons lire".split(),
}


def prose(language: str, words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[language]) + draw.choice(["", "", "", ",", "."]) for _ in range(words))


def documents(spark, rows):
    """A documents table from (doc_id, text) or (doc_id, text, lang), with a column that no operation knows."""
    full = [(*row, *[None] * (3 - len(row)), "x") for row in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, component_id string")


ODD_TEXTS = [None, "a <|endoftext|> b.<|endoftext|>", "", " \t\n", "?!", "\x00", "a", "ÉÀ", "x" * 5000, "word " * 30_000, "a\u00a0b\u2003c  d", "日本語 テキスト", "😀 " * 9]
