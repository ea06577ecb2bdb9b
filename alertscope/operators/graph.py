"""Connected components of a graph, as iterated DataFrame joins.

Each round hooks every node to its smallest neighbour and follows these hooks
to their ends, which doubles the distance per step. The trees found this way
become the nodes of the next, smaller graph. Chains therefore take as many
steps as their length has binary digits. All tables lie in the shared work
folder; per step the Spark driver learns only whether anything changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.sources.tables import new_run_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, label) of every node that an edge joins to another; label is the smallest node of its component.

    `edges` holds pairs of nodes of one type in columns `a` and `b`. NULL ends,
    repeated edges and edges from a node to itself are ignored.
    """
    spark = edges.sparkSession
    root = new_run_dir(spark, "components")
    tables = 0

    def stored(rows: DataFrame) -> DataFrame:
        nonlocal tables
        tables += 1
        rows.write.parquet(f"{root}/{tables}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{tables}")

    def both_ways(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("x != y")
        return stored(pairs.unionByName(pairs.select(F.col("y").alias("x"), F.col("x").alias("y"))).distinct())

    links = both_ways(edges.select(F.col(a).alias("x"), F.col(b).alias("y")))
    labels = links.select(F.col("x").alias("node"), F.col("x").alias("label")).distinct()
    while not links.isEmpty():
        hooks = links.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("up"), F.lit(True).alias("moved"))
        hooks = stored(hooks)
        while not hooks.where("moved").isEmpty():
            above = hooks.select(F.col("x").alias("up"), F.col("up").alias("top"))
            hooks = stored(hooks.join(above, "up").select("x", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")))
        roots = hooks.select("x", F.col("up").alias("root"))
        # A label that no link joins to another one any more stays as it is.
        labels = stored(
            labels.join(roots, F.col("label") == F.col("x"), "left").select("node", F.coalesce("root", "label").alias("label"))
        )
        ends = links.join(roots, "x").select(F.col("root").alias("from"), F.col("y").alias("x"))
        links = both_ways(ends.join(roots, "x").select(F.col("from").alias("x"), F.col("root").alias("y")))
    return labels
