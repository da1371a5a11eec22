import os

import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlens.llm import tokens

TEXTS = ["one two, three.", "", None, "two  spaces\tand a\nline\n\nmore", "three two one", "né à Paris, l'an 1999.", " ends "]


def test_ids_stay_right_when_remembered_words_are_dropped(monkeypatch):
    definition = tokens.tokenizer_text("byte_bpe_50k.json")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [plain.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    for most in (1, 9, 1000):
        monkeypatch.setattr(tokens, "REMEMBERED_WORDS", most)
        encoder = tokens.WordEncoder(definition)
        for texts in (TEXTS, TEXTS[:3], TEXTS[3:], TEXTS):
            found = encoder.encode(pa.array(texts, pa.string()))
            assert [ids.tolist() for ids in found] == [expected[TEXTS.index(text)] for text in texts]
