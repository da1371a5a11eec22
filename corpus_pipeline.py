"""From raw documents to packed training sequences, in five stages.

Documents whose language can't be told go, near-duplicates and benchmark leaks go,
personal data is masked, and what remains is packed. Each stage takes the session, the
documents that the stage before kept, and the folder of the other tables; all but the
last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontaminate, language, packing, personal_data, simhash
from ledgerlens.llm.queries import TOKENIZER, table
from ledgerlens.llm.storage import new_folder, small_batches
from ledgerlens.llm.tokens import tokenizer_text


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have a language; those without a letter go."""
    small_batches(spark)
    return language.in_some_language(docs, language.learn(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs, personal_data.learn(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their ids, sequence and offset."""
    return packing.pack_documents(docs, tokenizer_text(TOKENIZER))


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark leaks", without_benchmark),
    ("personal data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each one's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{new_folder(spark, name.replace(' ', '-'))}/documents"
        stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(path)
        docs = spark.read.parquet(path)
    return docs
