"""The queries over whole tables and the pipeline of stages."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, queries


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_queries_answer_every_row(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    documents = queries.table(spark, folder, "documents").count()
    for query in (queries.document_languages, queries.document_tokens, queries.document_personal_data, queries.near_duplicate_documents, queries.document_shards):
        assert query(spark, folder).select("doc_id").distinct().count() == documents, query.__name__
    assert queries.page_verdicts(spark, folder).count() == queries.table(spark, folder, "pages").count()
    conversations = queries.table(spark, folder, "conversations")
    assert queries.formatted_conversations(conversations).agg(F.sum("n_turns")).first()[0] == conversations.count()


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = queries.document_languages(spark, folder).where("held_out").join(queries.table(spark, folder, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.98


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = queries.table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns and 0 < docs.count() <= before
    assert before * 0.8 < docs.count() < before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == docs.count()


def run_stages(spark, docs, folder, stages=corpus_pipeline.STAGES):
    for _, stage in stages:
        docs = stage(spark, docs, folder).cache()
    return docs


def test_stages_leave_own_columns_and_unlabelled_texts_alone(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = queries.table(spark, folder, "documents").withColumn("lang", F.lit(None).cast("string"))
    docs = docs.withColumns({name: F.col("doc_id") * 2 for name in ("score", "lang_pred", "_found", "spans", "component_id")})
    kept = run_stages(spark, docs, folder, corpus_pipeline.STAGES[:1])
    assert kept.columns == docs.columns and kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()
    kept = run_stages(spark, kept, folder, corpus_pipeline.STAGES[1:-1])
    assert kept.columns == docs.columns and kept.count() > 0
    assert kept.where("score != 2 * doc_id or lang_pred != 2 * doc_id or _found != 2 * doc_id or spans != 2 * doc_id or component_id != 2 * doc_id").count() == 0


def test_no_documents_pass_all_stages(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    assert run_stages(spark, queries.table(spark, folder, "documents").where("false"), folder).collect() == []


def test_items_of_a_word_remove_nothing(spark):
    docs = spark.createDataFrame([(1, "the house by the river"), (2, "so what is the capital of France?"), (None, "the")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the"), (2, "What is the capital of France?"), (3, None)], "item_id long, text string")
    assert {row.doc_id for row in decontaminate.without_leaks(docs, items).collect()} == {1, None}
    assert {tuple(row) for row in decontaminate.find_leaks(docs, items).where("doc_id is not null").select("doc_id", "item_id").collect()} == {(1, 1), (2, 1), (2, 2)}
