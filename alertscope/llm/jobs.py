"""Training-data jobs over a folder of tables, each a function of (spark, location)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm import contamination, embedding_groups, exact_dedup, language_model, near_duplicates, pieces, quality, secrets, warc

#: Least quality score of a document worth training on.
GOOD = 0.7

#: The model whose pieces the training data is encoded in, within the folder of tokenizers.
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model of a folder of tokenizers, by default that of the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Which documents repeat the text of another one."""
    return exact_dedup.find_copies(table(spark, location, "documents"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """How good each document is, as the labelled ones show it; a quarter of them is held out."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    voters = quality.fit(quality.training_rows(docs, table(spark, location, "labels")))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.quality_score("text", voters).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= GOOD, 1).otherwise(0))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets.

    n_assign, n_access and n_hex count the fixed kinds, whose spans
    base_sha256 digests; spans lists these and the lexer's further literals.
    """
    docs = table(spark, location, "documents")
    found = docs.select("doc_id", secrets.find_secrets("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "literal")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("found")).alias("spans"),
    )


def web_archives(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to web archives and list what the archives then hold."""
    records = warc.archived_pages(table(spark, location, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents in subword pieces and decode them again; both results as digests."""
    model = piece_model(tokenizers)
    codes = table(spark, location, "documents").select("doc_id", pieces.piece_codes("text", model).alias("code")).select("doc_id", "code.*")
    return codes.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document comes from the benchmark, and from which items."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    docs = contamination.examine_documents(docs, table(spark, location, "benchmark")).select("doc_id", F.col("benchmark_found").alias("found"))
    found = F.col("found")
    return docs.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(found["items"].cast("array<string>")), ","), 256).alias("items_sha256"),
        contamination.contaminated(found).alias("contaminated"),
    )


def near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return near_duplicates.find_near_copies(table(spark, location, "documents"), words=4, percent=85)


def language_model_scores(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """How probable each document is, given four fifths of all documents."""
    return language_model.score_documents(table(spark, location, "documents"), piece_model(tokenizers))


def near_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Groups of embeddings that point almost the same way, within each label."""
    return embedding_groups.group_embeddings(table(spark, location, "embeddings"))
