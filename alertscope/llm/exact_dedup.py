"""Exact deduplication of texts with streaming state on disk.

A text's digest, its row's id and the file that holds it go to a log, which a
Structured Streaming query folds into keyed state: per digest the smallest id,
the file it lies in and the number of rows. The state (RocksDB, checkpointed in
the shared folder) has no expiry and never holds a text. Where a digest occurs
more than once, the texts themselves are then fetched and compared in full, so
a digest that two texts share cannot merge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm import sifting
from alertscope.sources.tables import new_run_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One small store per partition: no space reserved ahead, and batches upload only their changes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOG = "text_sha256 string, doc_id bigint, file string"


def normalized(text: Column | str) -> Column:
    """`text` with each run of white space as one space; NULL as empty."""
    # A single space already is what it should be, so it is no match: most texts pass unchanged.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def fold_digests(spark: SparkSession, log: str, root: str, digest_chars: int) -> DataFrame:
    """Stream the digest log into keyed state; per digest: keep_id, keep_file, text_sha256 and group_size."""
    session = spark.newSession()  # the state store's settings stay out of the caller's session
    for key, value in {**STATE_SETTINGS, "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        session.conf.set(key, value)
    entries = session.readStream.schema(LOG).option("maxFileAge", "36500d").parquet(log)
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "file", "text_sha256")
    state = entries.groupBy(F.left("text_sha256", F.lit(digest_chars)).alias("digest")).agg(
        F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size")
    )

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/changes/batch={batch}")

    query = (
        state.writeStream.outputMode("update").option("checkpointLocation", f"{root}/state")
        .trigger(availableNow=True).foreachBatch(save).start()
    )
    query.awaitTermination()
    # A later batch repeats a digest with its newer totals: sizes only grow, first ids only fall.
    return (
        spark.read.parquet(f"{root}/changes").groupBy("digest")
        .agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))
        .select(
            "digest", F.col("first.doc_id").alias("keep_id"), F.col("first.file").alias("keep_file"),
            F.col("first.text_sha256").alias("text_sha256"), "group_size",
        )
    )


def find_copies(docs: DataFrame, digest_chars: int = 32) -> DataFrame:
    """Per row of `docs` (doc_id, text): which row of equal text stays.

    Texts are equal when they are identical after `normalized`. Columns:
    doc_id; keep_id, the smallest doc_id of equal text; group_size, the number
    of rows of equal text; kept; text_sha256 of the normalized text. A NULL text
    is an empty one. A row without an id never stays if one with an id has the
    same text. Rows that repeat both id and text are all marked kept if that id
    stays. The state is keyed by the first `digest_chars` hexadecimal digits of
    the SHA-256; equality never rests on them alone.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "exact-dedup")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    log = stored(docs.select(F.sha2(normalized("text"), 256).alias("text_sha256"), "doc_id", F.input_file_name().alias("file")), "log")
    groups = stored(fold_digests(spark, f"{root}/log", root, digest_chars), "groups")
    firsts = groups.where("group_size > 1").select("digest", F.col("keep_id").alias("first_id"))

    # Full comparison on hits: only rows whose digest occurs again are read and moved as texts.
    log = log.select("doc_id", F.left("text_sha256", F.lit(digest_chars)).alias("digest"))
    hits = stored(sifting.candidates(log, firsts, "digest").join(firsts, "digest", "left_semi").select("doc_id").distinct(), "hits")
    texts = sifting.candidates(docs, hits, "doc_id").select("doc_id", normalized("text").alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256)).withColumn("digest", F.left("text_sha256", F.lit(digest_chars)))
    first_texts = stored(
        texts.join(firsts, "digest").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("digest").agg(F.min("text").alias("first_text")), "first_texts",
    )
    compared = stored(
        texts.join(first_texts, "digest").select(
            "doc_id", "digest", F.when(F.col("text") != F.col("first_text"), F.col("text")).alias("other"), "text_sha256"
        ), "compared",
    )

    # One group per digest, and one more for each further text of that digest.
    sizes = compared.groupBy("digest", "other").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    sizes = sizes.select(F.col("digest").alias("d"), F.col("other").alias("o"), "keep_id", "group_size")
    copies = compared.join(sizes, (F.col("digest") == F.col("d")) & F.col("other").eqNullSafe(F.col("o")))
    single = groups.where("group_size = 1").withColumn("doc_id", F.col("keep_id"))
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    return single.select(columns).unionByName(copies.select(columns)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def remove_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group of equal texts, that of the smallest doc_id; columns as they are."""
    return sifting.first_of_groups(docs, lambda rows: find_copies(rows).where("group_size > 1").withColumnRenamed("keep_id", "group"))
