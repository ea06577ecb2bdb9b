"""From raw documents to encoded training data, in five stages.

Each stage is a function of (spark, docs, location) that works on all that the
one before it kept. `location` is the folder with the tables documents, labels
and benchmark. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm import contamination, exact_dedup, near_duplicates, pieces, quality
from alertscope.llm.jobs import GOOD, piece_model, table
from alertscope.sources.tables import new_run_dir


#: Documents sent to a Python worker at once. Spark's usual 10,000 would take hundreds of MB in each worker.
TOGETHER = 1000


def in_small_batches(spark: SparkSession) -> None:
    """Send fewer documents at once from now on, unless the session was started with a number of its own."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not spark.sparkContext.getConf().contains(setting):
        spark.conf.set(setting, str(TOGETHER))


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that resemble those labelled as good; empty texts are judged like any other."""
    in_small_batches(spark)
    voters = quality.fit(quality.training_rows(docs, table(spark, location, "labels")))
    return docs.where(quality.quality_score("text", voters) >= GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.remove_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of similar texts."""
    in_small_batches(spark)
    return near_duplicates.remove_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    in_small_batches(spark)
    columns = docs.columns
    # A column of the documents may be called like the one that is added.
    docs = docs.withColumnsRenamed({"benchmark_found": "__benchmark_found"})
    examined = contamination.examine_documents(docs, table(spark, location, "benchmark"))
    kept = examined.where(~contamination.contaminated(F.col("benchmark_found"))).drop("benchmark_found")
    return kept.withColumnsRenamed({"__benchmark_found": "benchmark_found"}).select(columns)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Each document's subword ids: doc_id, ids, n_tokens, and whether decoding them gives the text back."""
    in_small_batches(spark)
    codes = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), pieces.piece_codes("text", piece_model()).alias("code"))
    return codes.select("doc_id", "code.ids", F.size("code.ids").alias("n_tokens"), (F.col("code.text") == F.col("text")).alias("restorable"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to the shared work folder and read again."""
    root = new_run_dir(spark, "corpus-pipeline")
    docs = table(spark, location, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, location).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
