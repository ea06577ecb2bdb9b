"""Joins of wide rows with a few keys, without shuffling the rows that cannot match.

The wanted keys are marked in a table of bits with at most `WORDS` rows of 64
slots, whatever their number, so it may always be broadcast. Rows whose slot is
free are told apart where they are read; only the rest meet the keys themselves.
With tens of millions of keys all slots fill up and the plan becomes an ordinary
shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertscope.sources.tables import new_run_dir

WORDS = 1 << 19


def _marked(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    # Never NULL, or Spark would test that for all rows first, and so compute a costly key twice.
    slot = F.coalesce(F.pmod(F.xxhash64(key), F.lit(64 * WORDS)), F.lit(0)).alias("__slot")
    word, bit = F.shiftright("__slot", 6), F.expr("int(__slot & 63)")
    taken = keys.select(slot).groupBy(word.alias("__word")).agg(F.bit_or(F.expr("shiftleft(1L, int(__slot & 63))")).alias("__bits"))
    there = (word == F.col("__word")) & (F.getbit("__bits", bit) == 1)
    return rows.select("*", slot).join(F.broadcast(taken), there, how).drop("__slot")


def candidates(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` may be among `keys`; all that are, and a few others."""
    return _marked(rows, keys, key, "left_semi")


def certainly_absent(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that `candidates` leaves out."""
    return _marked(rows, keys, key, "left_anti")


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is not in `keys`. A NULL key matches a NULL key."""
    named = keys.select(F.col(key).alias("__key"))
    rest = candidates(rows, keys, key).join(named, F.col(key).eqNullSafe(F.col("__key")), "left_anti")
    return certainly_absent(rows, keys, key).unionByName(rest)


def numbered(docs: DataFrame, root: str) -> DataFrame:
    """`docs` with a number for each row as __row, which is the same whenever they are read.

    Rows that come straight from Parquet files are known by their file and
    their place in it. Only others are copied, to a folder in `root`.
    """
    if docs._jdf.queryExecution().analyzed().children().isEmpty() and "_metadata" not in docs.columns:
        path, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
        file = F.crc32(path.cast("binary"))
        try:
            files = docs.select(path.alias("path"), file.alias("file"), place.alias("place")).groupBy("path", "file").agg(F.max("place").alias("last"), F.count("*").alias("rows"))
        except AnalysisException:  # these files don't number their rows
            files = None
        # No two files may have one number, nor any file be read twice or in part.
        once = F.count("*") == F.count_distinct("file"), F.bool_and((F.col("last") + 1 == F.col("rows")) & (F.col("rows") < 1 << 31))
        if files is not None and all(files.agg(*once).first()):
            return docs.select("*", (F.shiftleft(file, 31) + place).alias("__row"))
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{root}/rows")
    return docs.sparkSession.read.parquet(f"{root}/rows")


def first_of_groups(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`docs` with one row of each group, that of the smallest doc_id; columns as they are.

    `find` gets each row's text under a doc_id of its own and returns doc_id
    and group. So rows whose ids are NULL or repeated are told apart as well.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "first-of-groups")
    rows = numbered(docs, root)
    groups = find(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "group")
    groups.join(rows.select("__row", "doc_id"), "__row").write.parquet(f"{root}/groups")
    groups = spark.read.parquet(f"{root}/groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row"))
    firsts = groups.groupBy("group").agg(first.alias("first")).select("first.__row")
    groups.join(firsts, "__row", "left_anti").select("__row").write.parquet(f"{root}/dropped")
    return without(rows, spark.read.parquet(f"{root}/dropped"), "__row").select(docs.columns)
