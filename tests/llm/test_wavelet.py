import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import wavelet
from ledgerlens.llm.tokens import tokenizer_text
from tests.llm.samples import ODD_TEXTS, documents, prose

TOKENIZER = "byte_bpe_50k.json"


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**20), max_size=1500))
def test_matrix_equals_a_plain_list(ids):
    made = wavelet.WaveletMatrix.of(np.array(ids, "u4"))
    matrix = wavelet.WaveletMatrix(made.size, [plane.tobytes() for plane in made.planes], [ones.tobytes() for ones in made.ones])
    assert matrix.ids().tolist() == ids
    for token in {*ids[:5], 7, 2**21}:
        places = [at for at, other in enumerate(ids) if other == token]
        assert matrix.occurrences(token).tolist() == places
        assert matrix.count(token) == len(places)
        assert matrix.rank(token, len(ids) // 2) == sum(at < len(ids) // 2 for at in places)
        assert [matrix.select(token, nth) for nth in range(min(3, len(places)))] == places[:3]
    assert [matrix.access(at) for at in range(0, len(ids), 97)] == ids[::97]


def test_files_give_back_every_document(spark, scratch):
    texts = ODD_TEXTS + [prose("fr", 400, n) for n in range(40)] + ["<|endoftext|> it's  two\n\nlines"]
    rows = [(len(texts) - n, text) for n, text in enumerate(texts)]
    path = f"{scratch}/tokens"
    wavelet.write_token_files(documents(spark, rows), path, tokenizer_text(TOKENIZER), shard_tokens=1000)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, ids))
        start += len(ids)
    got = sorted((row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) for row in wavelet.read_token_files(spark, path).collect())
    assert got == expected
    token = expected[20][2][3]
    places = sorted((doc_id, at) for doc_id, _, ids in expected for at, other in enumerate(ids) if other == token)
    assert sorted(map(tuple, wavelet.find_token(spark, path, token).collect())) == places
    assert wavelet.count_token(spark, path, token) == len(places)


def test_no_documents(spark, scratch):
    wavelet.write_token_files(documents(spark, []), f"{scratch}/none", tokenizer_text(TOKENIZER))
    assert wavelet.read_token_files(spark, f"{scratch}/none").count() == 0
    assert wavelet.count_token(spark, f"{scratch}/none", 5) == 0
