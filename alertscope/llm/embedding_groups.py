"""Vectors that point almost the same way, joined exactly in epsilon grid order.

Vectors are scaled to length 1, where a least cosine is a greatest distance.
Seen along their principal axes, they are sorted by the grid cells of the
leading ones, as wide as that distance, and cut into blocks. A block is known
by the box that holds it. Intervals of the sequence are joined recursively:
each pair of intervals is split into pairs of smaller ones, and those whose
boxes are too far apart are left out. What remains are pairs of blocks, which
are compared in full by one matrix product each.

Equal vectors are one node, however many there are. A pair of blocks reports
for each node how many vectors it is linked with and one that it belongs to,
so a crowd of near copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertscope.operators.graph import connected_components
from alertscope.sources.tables import new_run_dir

#: Principal axes that the grid and the boxes use.
AXES = 6

#: Vectors in a block, and, as a power of two, intervals in the next larger one.
BLOCK, FAN_OUT = 1024, 3

#: Added to the greatest distance, squared, so that rounding leaves no pair out before vectors are compared.
SLACK = 1e-9

#: Vectors are only compared within a label and with others of the same size.
SPACE = ["label", "size"]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size as the rows of a matrix, scaled to length 1."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _of_one_size(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix) of the vectors of each size."""
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, _matrix(vectors.take(pa.array(rows)))


def principal_axes(nodes: DataFrame, axes: int = AXES) -> np.ndarray:
    """Directions (as columns) along which the vectors vary most; shorter vectors count as padded with zeros.

    Each task sends the products of its vectors' components, and these are
    added up before they reach the Spark driver: one number per pair of components.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            for _, matrix in _of_one_size(batch.column(0)):
                size = max(len(total), matrix.shape[1])
                total = np.pad(total, (0, size - len(total)))
                total[: matrix.shape[1], : matrix.shape[1]] += matrix.T @ matrix
        row, column = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.ravel())], ["row", "column", "value"])

    summed = nodes.select("embedding").mapInArrow(products, "row bigint, column bigint, value double")
    values = summed.groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas()
    size = int(values["row"].max()) + 1 if len(values) else 1
    moments = np.zeros((size, size))
    moments[values["row"].to_numpy(int), values["column"].to_numpy(int)] = values["value"]
    return np.linalg.eigh(moments)[1][:, ::-1][:, :axes]  # ascending eigenvalues


def _places(nodes: DataFrame, farthest: float) -> DataFrame:
    """`nodes` with the places of the vectors along the principal axes, and the grid cells that these lie in."""
    axes = SparkContext.getOrCreate().broadcast(principal_axes(nodes))

    def place(vectors: pa.Array) -> pa.Array:
        places = np.zeros((len(vectors), axes.value.shape[1]))
        for rows, matrix in _of_one_size(vectors):
            places[rows] = matrix @ axes.value[: matrix.shape[1]]
        return pa.array(list(places), pa.list_(pa.float64()))

    placed = nodes.withColumn("place", F.arrow_udf(place, "array<double>")("embedding"))
    return placed.withColumn("cell", F.transform("place", lambda x: F.floor(x / farthest)))


def _boxes(boxes: DataFrame, level: int) -> DataFrame:
    """The intervals of one level, each with the box around its blocks and the next larger interval."""
    sides = [f(F.col(c)[i]).alias(f"{c}{i}") for c, f in (("low", F.min), ("high", F.max)) for i in range(AXES)]
    merged = boxes.groupBy(*SPACE, F.shiftright("number", FAN_OUT * level).alias("interval")).agg(*sides)
    side = lambda c: F.array(*(F.col(f"{c}{i}") for i in range(AXES))).alias(c)
    return merged.select(*SPACE, "interval", F.shiftright("interval", FAN_OUT).alias("larger"), side("low"), side("high"))


def _close_blocks(boxes: DataFrame, farthest: float) -> DataFrame:
    """Pairs a <= b of numbered blocks whose boxes come within `farthest` of each other along the principal axes."""
    last = boxes.agg(F.max("number")).first()[0] or 0
    pairs = boxes.select(*SPACE).distinct().withColumns({"a": F.lit(0).cast("bigint"), "b": F.lit(0).cast("bigint")})
    for level in range(-(-int(last).bit_length() // FAN_OUT), -1, -1):
        intervals = _boxes(boxes, level)
        one, other = (
            intervals.select(*SPACE, F.col("larger").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("interval", "low", "high"))) for side in "ab"
        )
        between = lambda i: F.greatest(F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i], F.lit(0.0))
        close = sum((between(i) * between(i) for i in range(AXES)), F.lit(0.0)) <= farthest**2 + SLACK
        met = pairs.join(one, [*SPACE, "a"]).join(other, [*SPACE, "b"]).where((F.col("interval_a") <= F.col("interval_b")) & close)
        pairs = met.select(*SPACE, F.col("interval_a").alias("a"), F.col("interval_b").alias("b"))
    return pairs


def linked(a: np.ndarray, b: np.ndarray, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of two matrices of unit vectors are linked, and for each row of a and then b the first one that links lead to.

    With `same`, both are one matrix, and no row is linked with itself.
    """
    links = a @ b.T >= cosine
    if same:
        np.fill_diagonal(links, False)
    first = np.arange(len(a) + (0 if same else len(b)))
    rows, columns = np.nonzero(links)
    ends = columns if same else columns + len(a)
    if len(rows):
        heads = np.flatnonzero(np.diff(rows, prepend=-1))
        by_end = np.argsort(ends, kind="stable")
        end_heads = np.flatnonzero(np.diff(ends[by_end], prepend=-1))
        while True:
            before = first.copy()
            first[rows[heads]] = np.minimum(first[rows[heads]], np.minimum.reduceat(first[ends], heads))
            first[ends[by_end][end_heads]] = np.minimum(first[ends[by_end][end_heads]], np.minimum.reduceat(first[rows[by_end]], end_heads))
            first = first[first]
            if (first == before).all():
                break
    return links, first


def _compare(pairs: DataFrame, cosine: float) -> DataFrame:
    """Per pair of blocks and node with links between them: how many vectors it is linked with, and one node that they lead to."""

    def members(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = block.values
        return rows.field("node").to_numpy(), rows.field("copies").to_numpy(), _matrix(rows.field("embedding"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *blocks in zip(batch["same"].to_pylist(), batch["members_a"], batch["members_b"]):
                (nodes, copies, a), (others, other_copies, b) = map(members, blocks)
                links, first = linked(a, b, cosine, same)
                counts = links @ other_copies
                if not same:
                    nodes, counts = np.concatenate([nodes, others]), np.concatenate([counts, copies @ links])
                found = counts > 0
                yield pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(counts[found]), pa.array(nodes[first[found]])], ["node", "links", "other"])

    return pairs.select("same", "members_a", "members_b").mapInArrow(compare, "node bigint, links bigint, other bigint")


def group_embeddings(rows: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Per row of `rows` (vec_id, embedding, label): its links and the group that they lead to.

    Two vectors are linked when their labels are equal and their cosine is at
    least `cosine`, between 0 and 1. Columns: vec_id; n_links, other vectors linked
    directly; component_id, the smallest vec_id that links lead to, its own
    included; kept, whether that is its own. Vectors of different sizes are
    linked with nothing of another size. Without a label, or with vectors that are NULL,
    empty, zero or hold a NULL or a number that isn't finite, rows are linked with nothing. Rows
    without a vec_id have links but never name a component.
    """
    spark = rows.sparkSession
    root = new_run_dir(spark, "embedding-groups")
    farthest = float(np.sqrt(2 - 2 * cosine))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}")

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Equal vectors are told by two hashes of 64 bits.
    key = F.when(usable, F.struct("label", F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit(1), "embedding").alias("check")))
    rows = rows.select("vec_id", "embedding", "label", key.alias("key"))
    nodes = rows.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = stored(nodes.withColumns({"size": F.size("embedding"), "node": F.monotonically_increasing_id()}), "nodes")

    order = [*SPACE, "cell", "node"]
    in_order = _places(nodes.select(*SPACE, "node", "copies", "embedding"), farthest).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = in_order.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK.bit_length() - 1)).groupBy(*SPACE, "block").agg(
        *(F.array(*(f(F.coalesce(F.try_element_at("place", F.lit(i + 1)), F.lit(0.0))) for i in range(AXES))).alias(c) for c, f in (("low", F.min), ("high", F.max))),
        F.collect_list(F.struct("node", "copies", "embedding")).alias("members"),
    )
    blocks = stored(blocks, "blocks")
    # One short row per block.
    numbered = blocks.select(*SPACE, "block", "low", "high", (F.row_number().over(Window.partitionBy(*SPACE).orderBy("block")) - 1).cast("bigint").alias("number"))
    boxes = stored(numbered, "boxes")
    pairs = _close_blocks(boxes.drop("block"), farthest)
    for side in "ab":
        named = boxes.select(*SPACE, F.col("number").alias(side), "block").join(blocks.select(*SPACE, "block", F.col("members").alias(f"members_{side}")), [*SPACE, "block"])
        pairs = pairs.join(named.drop("block"), [*SPACE, side])
    found = stored(_compare(pairs.withColumn("same", F.col("a") == F.col("b")), cosine), "found")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = connected_components(found, "node", "other").withColumnRenamed("label", "group")
    known = nodes.select("key", "node", "copies", "first_id").join(links, "node", "left").join(labels, "node", "left").withColumn("group", F.coalesce("group", "node"))
    groups = known.groupBy("group").agg(F.min("first_id").alias("component_id"))
    known = known.join(groups, "group").select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    result = rows.select("vec_id", "key").join(known, "key", "left")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
