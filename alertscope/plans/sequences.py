"""Which kinds of attack tend to follow one another on the same customer."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertscope.functions.instants import epoch_micros, interval_micros
from alertscope.plans.incidents import bucket_of, bursts
from alertscope.schema import FAMILIES

#: Longest pattern that is looked for.
LONGEST = 5

#: All patterns of 2 families and more, shorter ones first, in the order of FAMILIES.
PATTERNS = [" > ".join(p) for size in range(2, LONGEST + 1) for p in itertools.product(FAMILIES, repeat=size)]


def _extend(held: list[int], families: int) -> None:
    """Take one more instant, before all others so far, into the patterns that a sequence holds.

    `held[n]` has a bit for each pattern of n families. To put a family in
    front of all patterns of one size is a shift. `families` has a bit for each
    family of the instant.
    """
    for size in range(LONGEST, 0, -1):
        for number in range(len(FAMILIES)):
            if families >> number & 1:
                held[size] |= held[size - 1] << number * len(FAMILIES) ** (size - 1)


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sequences and customers hold each of PATTERNS; the row without a pattern counts all sequences.

    The rows of a customer and those of a sequence follow one another, the last instant first.
    """
    counts, total = np.zeros((2, len(PATTERNS)), np.int64), 0
    held, of_client, now = [1] + [0] * LONGEST, 0, None

    def count(kind: int, patterns: int) -> None:
        if patterns:
            bits = np.frombuffer(patterns.to_bytes(-(-len(PATTERNS) // 8), "little"), np.uint8)
            counts[kind] += np.unpackbits(bits, count=len(PATTERNS), bitorder="little")

    def close() -> int:
        patterns = place = 0
        for size in range(2, LONGEST + 1):
            patterns |= held[size] << place
            place += len(FAMILIES) ** size
        count(0, patterns)
        return patterns

    for batch in batches:
        for client, started, families in zip(*(batch.column(name).to_pylist() for name in ("id_cliente", "started", "families"))):
            if (client, started) != now:
                if now:
                    of_client |= close()
                    if client != now[0]:
                        count(1, of_client)
                        of_client = 0
                held, now, total = [1] + [0] * LONGEST, (client, started), total + 1
            _extend(held, families)
    if now:
        count(1, of_client | close())
        found = np.flatnonzero(counts[0])
        columns = [[None, *(PATTERNS[i] for i in found)], [total, *counts[0][found].tolist()], [0, *counts[1][found].tolist()]]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["pattern", "sequences", "customers"])


def attack_sequences(alerts: DataFrame, gap: dt.timedelta | str | int = "1 hour", support: float = 0.01) -> DataFrame:
    """Orders of 2 to 5 attack families that at least `support` of all sequences hold.

    A sequence is an unbroken burst of one customer's alerts. It holds a
    pattern if alerts of these families come in this order at increasing
    instants, others in between or not. Columns: pattern, sequences,
    customers, share. Alerts without a customer or an instant are left out.

    Each customer's instants are read once, from the last to the first. The
    patterns held so far are a few thousand bits, however long a sequence is,
    and each task returns only its counts per pattern.
    """
    known = alerts.where(F.col("id_cliente").isNotNull() & F.col("ts").isNotNull())
    family = F.coalesce(*(F.when(F.col("familia") == f, F.lit(1 << number)) for number, f in enumerate(FAMILIES)), F.lit(0))
    instants = known.groupBy("id_cliente", "ts").agg(F.bit_or(family).alias("families"))
    instants = instants.withColumn("bucket", bucket_of("ts", max(interval_micros(gap), 1)))
    buckets = instants.groupBy("id_cliente", "bucket").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    instants = instants.join(bursts(buckets, "id_cliente", gap), ["id_cliente", "bucket"])
    instants = instants.select("id_cliente", epoch_micros("started").alias("started"), "families", "ts")
    instants = instants.repartition("id_cliente").sortWithinPartitions("id_cliente", F.desc("ts")).drop("ts")
    found = instants.mapInArrow(_count_patterns, "pattern string, sequences bigint, customers bigint")
    counts = found.groupBy("pattern").agg(F.sum("sequences").alias("sequences"), F.sum("customers").alias("customers"))
    # There are only a few thousand patterns, so all of them fit one window.
    total = F.sum(F.when(F.col("pattern").isNull(), F.col("sequences"))).over(Window.partitionBy(F.lit(0)))
    counts = counts.withColumn("share", F.col("sequences") / total)
    return counts.where(F.col("pattern").isNotNull() & (F.col("share") >= support)).select("pattern", "sequences", "customers", "share")
