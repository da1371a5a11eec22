"""Quality scores: the gradient, held-out accuracy and odd texts."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm import quality, queries
from tests.llm.samples import ODD_TEXTS, documents, prose


def test_gradient_is_the_slope_of_the_loss():
    draw = np.random.default_rng(3)
    rows, first, labels = draw.random((7, quality.FEATURES)), np.array([0, 1, 4]), np.array([1.0, 0, 1])
    model = quality.fit(rows, first, labels)
    weights = {name: value.astype("f8") + draw.normal(0, 0.1, value.shape) for name, value in model.weights.items()}

    def loss(changed):
        score = quality._forward(changed, rows, first)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, slope in quality._gradient(weights, rows, first, labels).items():
        step = np.zeros_like(weights[name])
        step.flat[1 % step.size] = 1e-5
        moved = (loss(weights | {name: weights[name] + step}) - loss(weights | {name: weights[name] - step})) / 2e-5
        assert abs(moved - slope.flat[1 % step.size]) < 1e-6, name


def test_a_text_has_the_same_features_in_any_company():
    texts = [text or "" for text in ODD_TEXTS] + ["the the the house", "house"]
    rows, first = quality.passages(pa.array(texts))
    for text, start, end in zip(texts, first, [*first[1:], len(rows)]):
        assert end - start <= quality.MOST_PASSAGES
        assert np.array_equal(quality.passages(pa.array([text]))[0], rows[start:end])


def test_bad_passages_are_found_in_odd_company(spark):
    # Made up: shouting and rows of marks stand for bad text.
    rows = [(at, prose("en", 150, at), 1) for at in range(60)]
    rows += [(100 + at, prose("en", 80, at) + " " + prose("en", 60, at).upper().replace(" ", "!! "), 0) for at in range(60)]
    docs = documents(spark, [(at, text) for at, text, _ in rows] + [(1000 + at, text) for at, text in enumerate(ODD_TEXTS)])
    labels = spark.createDataFrame([(at, label) for at, _, label in rows if at % 4] + [(1000, 1), (1001, None), (None, 0), (5555, 1)], "doc_id long, label int")
    found = quality.score(docs.withColumn("score", F.lit("own")), quality.learn(docs, labels))
    scores = {row.doc_id: row.score for row in found.collect()}
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores.values())
    assert all((scores[at] >= 0.5) == label for at, _, label in rows)
    assert {row.score for row in quality.score(docs, quality.learn(docs, labels.where("false"))).collect()} == {quality.UNKNOWN}
    assert quality.score(docs.where("false"), quality.learn(docs.where("false"), labels)).collect() == []


def test_held_out_quality(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    found = queries.document_quality(spark, folder).where("held_out").join(queries.table(spark, folder, "labels"), "doc_id")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    assert all(row.share >= 0.95 for row in found.groupBy("quality").agg(right.alias("share")).collect())
