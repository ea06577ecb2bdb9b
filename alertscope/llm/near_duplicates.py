"""Texts whose sets of word shingles have a large Jaccard similarity, joined exactly in metric regions.

Most texts are at the greatest distance from each other, so only texts that
share shingles are brought together: two similar texts share several of the few
shingles that come first in each, in an order that puts frequent shingles last.
All texts that have such a shingle in front form a region. A text without
enough regions that hold another one of about its size is similar to none.

A region is then joined recursively. Its most central text, the one that meets
the most others, is the first pivot. Each text carries a sketch of its set, and
sketches are never further apart than the sets. By the triangle inequality, two
texts can be linked only if their distances to the first pivot differ by no
more than the limit; those left are held to the limit by their own sketches,
then by wider ones that grow with the sets, as a small sketch of a large set
tells little. Only the few that pass are compared in full. Texts that are linked belong
together and need no comparison with each other. What is still undecided forms
the next round's region, with more pivots, until each pair is linked or ruled out.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertscope.llm import sifting
from alertscope.llm.textbytes import blocks, mixed, shingle_hashes, word_hashes
from alertscope.operators.graph import connected_components
from alertscope.sources.tables import new_run_dir, remove_own_snapshot

#: How many frequent shingles go to the end of the order. They are broadcast; their choice affects only speed.
FREQUENT = 1 << 17

#: Shingles that two similar texts must share in front, if their sets have so many in common at all.
SHARED = 8

#: Bits of a set's sketch: each says whether an odd number of the set's shingles fall on it.
#: A wide sketch has this many or, of a larger set, doubles them to at least twice the set's size.
BITS = 1024

#: How many times more pivots each round has.
GROWTH = 32

_SETS = "struct<n: bigint, node: bigint, sketch: array<bigint>, shingles: array<bigint>>"


def _sets(texts: pa.Array, words: int, percent: int, frequent: np.ndarray) -> pa.Array:
    """Per text the size of its shingle set, a hash and a sketch of the set, and its first shingles; of `percent` 0, a wide sketch and all of them."""
    sizes, nodes, sketches, chosen = [], [], [], []
    for block in blocks(texts):
        hashes, text = shingle_hashes(*word_hashes(block), words)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[new], text[new]
        n = np.bincount(text, minlength=block.last - block.first)
        starts = np.cumsum(n) - n
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])
        nodes.append(mixed(sums[starts + n] - sums[starts] + n.astype(np.uint64)))
        bits = np.full(len(n), BITS) if percent else BITS << np.ceil(np.log2(np.maximum(1, 2 * n / BITS))).astype(np.int64)
        places = (np.cumsum(bits) - bits)[text] + (hashes & (bits - 1).astype(np.uint64)[text]).astype(np.int64)
        odd = np.bincount(places, minlength=bits.sum()).astype(np.uint8) & 1
        sketches.append((bits // 64, np.packbits(odd).view(np.int64)))
        if len(frequent) and len(hashes):
            late = frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes
            order = np.lexsort((hashes, late, text))
            hashes = hashes[order]
        # Similar sets share at least percent % of either, so the first SHARED of these lie within this many.
        common = (n * percent + 99) // 100
        front = n - common + np.minimum(SHARED, common) if percent else n
        keep = np.arange(len(hashes)) - starts[text] < front[text]
        sizes.append(n)
        chosen.append((front, hashes[keep]))
    together = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)]).astype(kind)

    def lists(parts: list[tuple[np.ndarray, np.ndarray]], kind: type) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(together([lengths for lengths, _ in parts], np.int64))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(together([values for _, values in parts], kind).view(np.int64)))

    return pa.StructArray.from_arrays(
        [pa.array(together(sizes, np.int64)), pa.array(together(nodes, np.uint64).view(np.int64)), lists(sketches, np.int64), lists(chosen, np.uint64)],
        ["n", "node", "sketch", "shingles"],
    )


def shingle_sets(text: Column | str, words: int, percent: int = 0, frequent: np.ndarray = np.zeros(0, np.uint64)) -> Column:
    """n, node, sketch and shingles of each whole text's set; with `percent`, only the shingles by which similar sets meet."""
    shared = SparkContext.getOrCreate().broadcast(frequent)

    def sets(texts: pa.Array) -> pa.Array:
        return _sets(texts, words, percent, shared.value)

    return F.arrow_udf(sets, _SETS)(text)


def _repeated(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Shingles in front of the texts of one column, with counts; each batch of texts counts those that it has more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            front = _sets(batch.column(0), words, percent, np.zeros(0, np.uint64)).field("shingles").flatten()
            shingles, counts = np.unique(front.to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles[counts > 1]), pa.array(counts[counts > 1])], ["shingle", "count"])

    return texts.mapInArrow(count, "shingle bigint, count bigint")


def _apart(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ: no more than the shingles that are in one set only."""
    return reduce(operator.add, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(BITS // 64)))


def _wide_apart(a: pa.Array, b: pa.Array) -> pa.Array:
    """The same for wide sketches; the longer of two is folded to the size of the other first."""

    def differing(x: np.ndarray, y: np.ndarray) -> int:
        size = min(len(x), len(y))
        folded = np.bitwise_xor.reduce(np.concatenate([x, y]).reshape(-1, size))
        return int(np.bitwise_count(folded.view(np.uint64)).sum())

    return pa.array([differing(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b)], pa.int64())


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_shingles, the size of its set, and component_id.

    A text's set holds its runs of `words` words, in lower case; a shorter text
    is one run. Two rows are linked when their sets have `percent` % of their
    union in common. component_id is the smallest doc_id that links lead to,
    the row's own included. NULL and texts without words are linked with
    nothing. Rows without an id have links but never name a component.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "near-copies")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    def done(*names: str) -> None:
        """Give back the room of tables that were stored above and aren't read any more."""
        for name in names:
            remove_own_snapshot(spark, f"{root}/{name}")

    counts = _repeated(docs.select("text"), words, percent).groupBy("shingle").agg(F.sum("count").alias("count"))
    counts = counts.where("count > 2").orderBy(F.desc("count"), "shingle").limit(FREQUENT)
    frequent = np.sort(np.array([row.shingle for row in counts.select("shingle").collect()], np.int64).view(np.uint64))
    rows = stored(docs.select("doc_id", shingle_sets("text", words, percent, frequent).alias("s")).select("doc_id", "s.*"), "rows")

    # Rows with the same set are one node from here on. Only those that have copies need to meet.
    copied = stored(rows.where("n > 0").groupBy("node").count().where("count > 1").select("node"), "copied")

    def nodes(*columns: str) -> DataFrame:
        filled = rows.where("n > 0").select("node", *columns)
        one_each = sifting.candidates(filled, copied, "node").groupBy("node").agg(*((F.min if c == "doc_id" else F.first)(c).alias(c) for c in columns))
        return sifting.certainly_absent(filled, copied, "node").unionByName(one_each)

    members = nodes("n", "shingles").select("node", "n", F.explode("shingles").alias("region"))
    by_size = Window.partitionBy("region").orderBy("n", "node")
    alike = lambda a, b: F.coalesce(100 * a >= percent * b, F.lit(False))
    met = alike(F.lag("n").over(by_size), F.col("n")) | alike(F.col("n"), F.lead("n").over(by_size))
    members = members.select("*", met.alias("met")).where("met").drop("met")
    enough = F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100 - 1e-9))
    members = members.withColumn("regions", F.count("*").over(Window.partitionBy("node"))).where(F.col("regions") >= enough)
    members = stored(members, "members")
    wanted = stored(members.select("node", "n").distinct().join(nodes("sketch", "doc_id"), "node"), "wanted")

    def sets(some: DataFrame, *columns: str) -> DataFrame:
        found = sifting.candidates(docs, some, "doc_id").select(shingle_sets("text", words).alias("s")).select("s.node", *(f"s.{c}" for c in columns))
        return sifting.candidates(found, some, "node")

    def joined(pairs: DataFrame, of: DataFrame) -> DataFrame:
        """The pairs with the columns of both nodes, those of the pivot as pivot_*."""
        of_node = sifting.candidates(of, pairs, "node").dropDuplicates(["node"])
        of_pivot = sifting.candidates(of, pairs.select(F.col("pivot_node").alias("node")), "node").dropDuplicates(["node"])
        return pairs.join(of_node, "node").join(of_pivot.select(*(F.col(c).alias(f"pivot_{c}") for c in of.columns)), "pivot_node")

    wide = stored(sets(wanted, "n", "sketch"), "wide")
    wide_apart = F.arrow_udf(_wide_apart, "bigint")

    central = Window.partitionBy("region").orderBy(F.desc("regions"), "node")
    active = members.select("region", "node", F.row_number().over(central).alias("place"), F.first("node").over(central).alias("first"))
    active = stored(active.withColumn("label", F.col("node")), "regions-0")
    done("members", "copied")

    # A text meets the same first pivot in most of its regions, so they are compared once, and only then do sketches enter the regions.
    sketched = wanted.select("node", "n", "sketch")
    firsts = sketched.select(F.col("node").alias("first"), F.col("n").alias("first_n"), F.col("sketch").alias("first_sketch"))
    met = active.where("place > 1").select("node", "first").repartition("node").distinct()
    met = met.join(sketched, "node").join(firsts, "first").withColumn("distance", _apart(F.col("sketch"), F.col("first_sketch")))
    met = stored(met.drop("first_sketch"), "distances")

    def within(distance: Column, other_n: str) -> Column:
        # Of two sets with so much in common, this many shingles at most are in one only.
        return (100 + percent) * distance <= (100 - percent) * (F.col("n") + F.col(other_n))

    # The distances to the first pivots are known already; later ones have to meet their region.
    pairs = met.where(within(F.col("distance"), "first_n")).select("node", F.col("first").alias("pivot_node"))

    links = labels = None
    step, pivots = 0, 1
    while not active.isEmpty():
        if step:
            named = active.where(F.col("place") <= pivots).select("region", *(F.col(c).alias(f"pivot_{c}") for c in active.columns if c != "region"))
            pairs = active.join(named, "region").where(
                (F.col("place") > F.col("pivot_place"))
                & (F.col("label") != F.col("pivot_label"))
                & within(F.abs(F.col("distance") - F.col("pivot_distance")), "pivot_n")
                & within(_apart(F.col("sketch"), F.col("pivot_sketch")), "pivot_n")
            )
        pairs = stored(pairs.select("node", "pivot_node").distinct(), f"pairs-{step}")
        close = joined(pairs, wide).where(within(wide_apart("sketch", "pivot_sketch"), "pivot_n"))
        close = stored(close.select("node", "pivot_node"), f"close-{step}")
        ends = close.select(F.explode(F.array("node", "pivot_node")).alias("node"))
        full = stored(sets(wanted.join(ends, "node", "left_semi").select("node", "doc_id"), "shingles"), f"sets-{step}")
        common = F.size(F.array_intersect("shingles", "pivot_shingles"))
        similar = 100 * common >= percent * (F.size("shingles") + F.size("pivot_shingles") - common)
        found = stored(joined(close, full).where(similar).select("node", "pivot_node"), f"links-{step}")
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links, "node", "pivot_node")

        # Pivots are done with their region. It goes on if it has texts that aren't known to belong together.
        left = active.where(F.col("place") > pivots).drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        undecided = left.groupBy("region").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
        left = left.join(undecided.select("region"), "region", "left_semi")
        if not step:
            left = left.join(met, ["node", "first"]).drop("first", "first_n")
        active = stored(left, f"regions-{step + 1}")
        done(*(f"{name}-{step}" for name in ("regions", "pairs", "close", "sets")), *(["distances"] if not step else []))
        step, pivots = step + 1, pivots * GROWTH

    if labels is None:
        labels = spark.createDataFrame([], "node bigint, label bigint")
    labelled = rows.select("doc_id", "n", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = labelled.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    joined = labelled.join(smallest, "label", "left")
    found = joined.select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
    found = stored(found, "found")
    done("rows", "wanted", "wide")
    return found


def remove_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with the row of the smallest doc_id of each group of similar texts; columns as they are."""
    return sifting.first_of_groups(docs, lambda rows: find_near_copies(rows, words, percent).withColumnRenamed("component_id", "group"))
