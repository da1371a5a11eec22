from ledgerlens.llm import decontaminate
from tests.llm.samples import ODD_TEXTS, documents, prose

QUESTION = "In the morning Anna buys 5 apples and 7 pears, then Anna eats 5 apples on the way home to Paris."


def _items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_other_values_count_only_if_consistent(spark):
    # Made up for the test: the same question with other names and numbers.
    texts = ["Some words. " + QUESTION + " More words.",
             QUESTION.replace("Anna", "Peter").replace("5", "8").replace("Paris", "Rome"),
             QUESTION.replace("Anna buys 5", "Peter buys 8").replace("eats 5", "eats 3"),
             QUESTION.upper().replace("ANNA", "Anna").replace("PARIS", "Paris"), prose("en", 200, 1)]
    found = decontaminate.find_leaks(documents(spark, list(enumerate(texts))), _items(spark, [QUESTION, None, "too short"]))
    assert {(row["doc_id"], row["same_values"]) for row in found.collect()} == {(0, True), (1, False), (3, True)}


def test_case_does_not_hide_names(spark):
    # Made up for the test: the question in capitals, in lower case, and with another number.
    texts = [QUESTION.upper(), QUESTION.lower(), QUESTION.upper().replace("7", "9"), QUESTION.upper().replace("ANNA", "Anna")]
    found = decontaminate.find_leaks(documents(spark, list(enumerate(texts))), _items(spark, [QUESTION, QUESTION.lower()]))
    assert {(row["doc_id"], row["item_id"]): (row["share"], row["same_values"]) for row in found.collect()} == {
        (doc, item): (1.0, doc != 2) for doc in range(4) for item in range(2)}


def test_one_changed_value_discards_only_its_windows(spark):
    # Made up for the test: a long question with one of two equal numbers changed, and one with two equal new numbers.
    long = f"{prose('en', 30, 1)} has 5 apples {prose('en', 30, 2)} has 5 pears {prose('en', 30, 3)}"
    fruit = "The boy has 5 apples and the girl has 7 pears in the house by the river."
    texts = [long.replace("5 pears", "6 pears"), fruit.replace("5", "8").replace("7", "8"), long]
    found = decontaminate.find_leaks(documents(spark, list(enumerate(texts))), _items(spark, [long, fruit]))
    got = {(row["doc_id"], row["item_id"]): (row["share"], row["same_values"]) for row in found.collect()}
    assert got.keys() == {(0, 0), (1, 1), (2, 0)}
    assert 0.8 < got[0, 0][0] < 1 and not got[0, 0][1]
    assert got[1, 1] == (1, False) and got[2, 0] == (1, True)


def test_short_items_and_rows_of_names_or_numbers_are_found_word_for_word(spark):
    items = ["What is the capital of France?", "Which river runs through Vienna, Budapest, Belgrade, Bratislava and Novi Sad?",
             "Continue the row 1 1 2 3 5 8 13 21 34", "Days in a leap year and in others?"]
    around = prose("de", 20, 1)
    texts = [f"{around} 3 {item} {around} {item}" for item in items] + [items[0].replace("France", "Spain"), items[2].replace("5 8", "6 9"), around]
    found = decontaminate.find_leaks(documents(spark, list(enumerate(texts))), _items(spark, items))
    assert {(row["doc_id"], row["item_id"], row["share"], row["same_values"]) for row in found.collect()} == {(n, n, 1.0, True) for n in range(4)}


def test_long_quotes_count_whatever_the_length_of_the_item(spark):
    item = prose("en", 500, 1)
    quotes = [" ".join(item.split()[100:100 + words]) for words in (200, 32, 20)]
    texts = [f"{prose('de', 50, 1)} {quote.upper()} {prose('fr', 50, 1)}" for quote in quotes]
    found = decontaminate.find_leaks(documents(spark, list(enumerate(texts))), _items(spark, [item])).collect()
    assert {row["doc_id"] for row in found} == {0, 1} and all(row["share"] < 0.5 for row in found)


def test_whole_texts_are_searched_and_clean_ones_stay(spark):
    items = [prose("de", 40, n) for n in range(20)]
    dirty = [prose("fr", 30_000, 1) + " " + items[3], items[3] + " " + items[4], items[3].upper()]
    clean = [prose("fr", 300, n) for n in range(20)] + ODD_TEXTS
    rows = list(enumerate(dirty + clean)) + [(0, dirty[0])]
    found = {(row["doc_id"], row["item_id"]) for row in decontaminate.find_leaks(documents(spark, rows), _items(spark, items + items[3:4])).collect()}
    assert found == {(0, 3), (1, 3), (1, 4), (2, 3), (0, 20), (1, 20), (2, 20)}
    kept = decontaminate.without_leaks(documents(spark, rows), _items(spark, items))
    assert sorted(row["doc_id"] for row in kept.collect()) == list(range(3, len(dirty + clean)))
    assert kept.columns == documents(spark, []).columns


def test_empty_tables(spark):
    assert decontaminate.find_leaks(documents(spark, []), _items(spark, [QUESTION])).count() == 0
    assert decontaminate.find_leaks(documents(spark, [(1, QUESTION)]), _items(spark, [])).count() == 0
