"""Each corpus operation applied to the tables of one folder.

Every function takes a session and the folder that holds ``<table>.parquet``, and returns
one row per input row or piece, with checksums in place of long texts and id lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    chat, decontaminate, language, manifest, neighbours, packing, personal_data, phrases, quality, sharding, simhash, url_rules, wavelet,
)
from ledgerlens.llm.storage import new_folder, small_batches
from ledgerlens.llm.tokens import tokenizer_text

TOKENIZER = "byte_bpe_50k.json"

#: Rules for pages: everything under .org and French pages under .com, with exceptions.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


#: Least score of a document that is kept.
ACCEPTED_QUALITY = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name``; its texts will reach Python workers in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.learn(documents.where(~held_out))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from token files."""
    path = f"{new_folder(spark, 'tokens')}/files"
    wavelet.write_token_files(table(spark, folder, "documents"), path, tokenizer_text(TOKENIZER))
    return wavelet.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: strict matches by kind, and all spans found."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.learn(documents))
    strict = F.filter("spans", lambda span: span["score"] == 1)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def counted(kind):
        return F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(counted, personal_data.KINDS),
        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also one with other names or numbers."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be used."""
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from the formatted text."""
    turns = chat.read_turns(F.col("formatted"))
    learned = F.array_join(chat.read_loss(F.col("formatted"), F.col("loss")), "")
    return (chat.format_conversations(conversations)
            .select("conv_id", turns.alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer_text(TOKENIZER))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight and its slot, in a reproducible shuffled order."""
    text = F.coalesce("text", F.lit(""))
    sizes = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffled_shards(sizes, ["doc_id", "text_crc32", "size"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def verified_documents(documents: DataFrame) -> DataFrame:
    """Every document's place in the manifest, and whether the copy that was received fits it.

    The copy differs at most in its number of characters, ``received_n_chars``.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    received = ["received_n_chars" if column == "n_chars" else column for column in columns]
    leaves = documents.select("doc_id", "lang", manifest.row_digest(*columns).alias("leaf"), manifest.row_digest(*received).alias("received"))
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return (manifest.with_proofs(leaves, "lang", ["doc_id"])
            .withColumn("folded_root", manifest.folded(F.col("received"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is a good one, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out)
    scored = quality.score(documents, quality.learn(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED_QUALITY).cast("int").alias("predicted"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most."""
    return phrases.collocations(table(spark, folder, "documents"))
