import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm import personal_data
from tests.llm.samples import ODD_TEXTS, documents, prose

NONE = personal_data.Detector([], {})


def _plain(text):
    """The patterns as they are stated, tried at every place."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        doubled = [int(d) if at % 2 == 0 else sum(divmod(2 * int(d), 10)) for at, d in enumerate(digits[::-1])]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "_", "1", "255", "300", "007", " ", "-", "+1", "(", "é", "٣", "4539578763621486", "x@y.com"]), max_size=30).map("".join))
def test_strict_matches_equal_the_patterns(text):
    assert personal_data.strict_spans(text) == _plain(text)


def test_trees_add_likely_spans_and_keep_strict_ones(spark):
    # All personal data here is made up for the test.
    rows = []
    for n in range(400):
        phone, card, wrong = f"+1 (555) 555-{n:04}", "4539578763621486", f"45395787636214{(n % 80) + 10:02}"
        extra = [f"call {phone} now", f"mail me.{n}@example.com", f"card {card} ok", f"order {wrong} sent", f"host 10.0.{n % 250}.7 up"][n % 5]
        rows.append((n, prose("en", 20, n) + " " + extra))
    detector = personal_data.learn(documents(spark, rows))
    assert detector.trees and set(detector.thresholds) <= set(personal_data.KINDS)
    found = {row["doc_id"]: row["spans"] for row in personal_data.find_personal_data(documents(spark, rows), detector).collect()}
    for doc_id, text in rows:
        strict = [(s["kind"], s["start"], s["end"]) for s in found[doc_id] if s["score"] == 1]
        assert strict == _plain(text)
        assert sum(s["score"] < 1 for s in found[doc_id]) == 0 or doc_id % 5 == 3


def test_loose_forms_are_found_in_texts_not_learned_from(spark):
    # All personal data here is made up for the test.
    seen = []
    for n in range(400):
        extra = [f"+1 ({200 + n}) 555-{n * 7:04}", f"me.{n}@mail{n % 7}.example.com", "4539578763621486", f"10.{n % 250}.110.7"][n % 4]
        seen.append((n, f"{prose('en', 20, n)} {extra} {prose('en', 20, n + 1)}"))
        seen.append((1000 + n, f"{prose('en', 9, n)} (212) 555-{n:04} {prose('en', 9, n)} jo{n} (at) example (dot) org {prose('en', 9, n)}"))
    detector = personal_data.learn(documents(spark, seen))
    loose = {"(646) 555-0123": "phone", "646-555-0199": "phone", "jane.doe (at) example (dot) net": "email",
             "jane dot doe at example dot net": "email", "jane[at]example.net": "email",
             "2024-05-17": None, "order 12345678": None, "a90433955bf": None, "4539578763621487": None}
    texts = [f"{prose('de', 12, n)} so {text} und. Dann {prose('de', 12, n)}" for n, text in enumerate(loose)]
    got = {row["doc_id"]: row["text"] for row in personal_data.redact(documents(spark, list(enumerate(texts))), detector).collect()}
    assert got == {n: texts[n].replace(text, f"[{kind}]") if kind else texts[n] for n, (text, kind) in enumerate(loose.items())}


def test_redaction_and_odd_rows(spark):
    texts = [*ODD_TEXTS, "write a.b@example.com or +1 555 555 0100!", "9" * 50_000, "@" * 5000, "1." * 20_000]
    table = documents(spark, list(enumerate(texts)))
    got = {row["doc_id"]: row["text"] for row in personal_data.redact(table, NONE).collect()}
    assert got[len(ODD_TEXTS)] == "write [email] or [phone]!"
    assert [got[n] for n in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert personal_data.learn(documents(spark, [])) == NONE
    assert personal_data.find_personal_data(documents(spark, []), NONE).count() == 0


def test_a_number_beside_another_is_proposed_whole():
    text = "call +1 (826) 555-4081 190.12.3.4 now"  # made up
    found = {(kind, text[start:end]) for kind, start, end in personal_data.proposals(text)}
    assert {("phone", "+1 (826) 555-4081"), ("ip", "190.12.3.4")} <= found


def test_every_match_of_every_text_is_learned_from(spark, monkeypatch):
    # All personal data here is made up for the test.
    monkeypatch.setattr(personal_data, "COUNTED_EXAMPLES", 50)
    texts = ["  ".join(f"10.0.{n % 250}.{n // 250}" for n in range(1200)), *["mail me@example.com"] * 3, "nothing"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    counts = Counter()
    for found in personal_data._examples([batch]):
        assert found.num_rows <= 50
        for row in found.to_pylist():
            counts[personal_data.KINDS[int(row["values"][0])], tuple(row["values"]), row["label"]] += row["n"]
    expected = Counter((personal_data.KINDS[int(values[0])], tuple(values), label) for text in texts for values, label in personal_data._labelled(text))
    assert counts == expected
    strict = Counter(("ip", tuple(personal_data.features(texts[0], *span)), 1.0) for span in personal_data.strict_spans(texts[0]))
    assert strict.total() == 1200 and all(counts[key] >= n for key, n in strict.items())


def test_a_form_in_few_of_many_texts_is_learned(spark):
    # All personal data here is made up for the test.
    numbers = spark.range(60_000, numPartitions=8)
    mail = F.when(F.col("id") % 1500 == 7, F.format_string(" write to jo%s@mail.example.com today", "id")).otherwise(" nothing here")
    table = numbers.select(F.col("id").alias("doc_id"), F.concat(F.lit("some words"), mail).alias("text"))
    seen = table.where("text like '%@%'")
    assert personal_data.learn(table) == personal_data.learn(seen)
