"""The sensors' free-text messages as a short list of templates.

Most of a message is fixed text; numbers, addresses and names vary. Words with
a digit are masked first, which leaves few different messages. Those of equal
length that agree on most words belong to one template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertscope.operators.graph import connected_components
from alertscope.sources.tables import new_run_dir

#: What stands for a word that varies.
ANY = "<*>"


def masked_words(message: Column | str) -> Column:
    """The words of a message, those with a digit replaced by `<*>`."""
    words = F.filter(F.split(message, "[ \t\r\n]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.when(word.rlike("[0-9]"), ANY).otherwise(word))


def _pairs_to_compare(messages: DataFrame, similarity: float) -> DataFrame:
    """Pairs of unlinked messages that may be alike.

    Messages that differ in at most k words agree on one of k + 1 sections. So
    only messages with a section in common meet. `messages` has id, group and words.
    """
    n = F.size("words")
    sections = n - F.ceil(n * similarity - 1e-9).cast("int") + 1
    cut = lambda i: F.floor(i * n / sections).cast("int")
    section = lambda i: F.struct(i.alias("number"), F.xxhash64(F.slice("words", cut(i) + 1, cut(i + 1) - cut(i))).alias("hash"))
    keyed = messages.select("id", "group", "words", n.alias("n"), F.explode(F.transform(F.sequence(F.lit(0), sections - 1), section)).alias("section"))
    other = keyed.select("n", "section", *(F.col(c).alias(f"other_{c}") for c in ("id", "group", "words")))
    return keyed.join(other, ["n", "section"]).where("id < other_id and group != other_group")


def message_groups(messages: DataFrame, similarity: float) -> DataFrame:
    """`messages` (id, words) with `group`: the smallest id that a chain of alike messages leads to.

    Messages that differ in one word are linked through the rest of their
    words, without being paired: names alone can make any number of them.
    Only what is still apart is then compared.
    """
    n = F.size("words")
    lone = messages.where(n - 1 >= n * similarity - 1e-9)
    places = F.explode(F.sequence(F.lit(1), n)).alias("place")
    rest = F.struct("place", n.alias("n"), *(F.xxhash64(F.lit(seed), F.slice("words", F.lit(1), F.col("place") - 1), F.slice("words", F.col("place") + 1, n)).alias(f"hash{seed}") for seed in (0, 1)))
    keyed = lone.select("id", "words", places).select("id", rest.alias("rest"))
    stars = keyed.join(keyed.groupBy("rest").agg(F.min("id").alias("first")), "rest").where("id != first").select("id", "first").distinct()

    def grouped(links: DataFrame) -> DataFrame:
        labels = connected_components(links, "id", "first").select(F.col("node").alias("id"), F.col("label").alias("group"))
        return messages.join(labels, "id", "left").withColumn("group", F.coalesce("group", "id"))

    same = F.aggregate(F.zip_with("words", "other_words", lambda a, b: (a == b).cast("int")), F.lit(0), lambda total, one: total + one)
    alike = _pairs_to_compare(grouped(stars), similarity).where(same >= F.col("n") * similarity - 1e-9)
    return grouped(stars.unionByName(alike.select("id", F.col("other_id").alias("first"))))


def alert_message_templates(raw: DataFrame, similarity: float = 0.7) -> DataFrame:
    """Templates of the messages in `detalle`: template, alerts (messages that it stands for), families (sorted).

    Two messages are alike if they have equally many words and at least
    `similarity` of the places hold the same one. Messages linked by a chain of
    alike ones form a group; its template keeps the words that all of them
    share and has `<*>` elsewhere. `raw` has familia and detalle; NULL is no message.
    """
    spark, folder = raw.sparkSession, new_run_dir(raw.sparkSession, "alert_message_templates")
    families = F.array_sort(F.array_distinct(F.flatten(F.collect_set("families")))).alias("families")
    counted = raw.where(F.col("detalle").isNotNull()).groupBy(masked_words("detalle").alias("words")).agg(
        F.count(F.lit(1)).alias("alerts"), F.array_sort(F.collect_set("familia")).alias("families")
    )
    counted.withColumn("id", F.monotonically_increasing_id()).write.parquet(folder)
    messages = spark.read.parquet(folder)
    groups = message_groups(messages.select("id", "words"), similarity)
    places = groups.select("group", F.posexplode("words").alias("place", "word")).groupBy("group", "place").agg(
        F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(ANY).alias("word")
    )
    texts = places.groupBy("group").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("template"))
    described = groups.select("id", "group").join(texts, "group", "left").join(messages.drop("words"), "id")
    return described.groupBy(F.coalesce("template", F.lit("")).alias("template")).agg(F.sum("alerts").alias("alerts"), families)
