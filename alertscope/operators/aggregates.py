"""Grouped counts, ordered reports and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Row count per key combination; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(counts: DataFrame, key: str, k: int = 10, count_col: str = "count") -> DataFrame:
    """The k rows with the largest count, ties by key ascending, also at the cut.

    Planned as TakeOrderedAndProject: each task keeps only its k best rows, so
    no full sort and no single task ever holds the whole key space.
    """
    return counts.orderBy(F.desc(count_col), F.asc_nulls_last(key)).limit(k)


def top_k_per_group(
    counts: DataFrame,
    group: str | Sequence[str],
    key: str,
    k: int = 10,
    count_col: str = "count",
    rank_col: str = "rank",
) -> DataFrame:
    """The k largest counts within each group, ties by key ascending, numbered 1..k.

    The `row_number() <= k` filter is planned with a partial window-group limit
    before the shuffle, so each map task forwards at most k rows per group.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.desc(count_col), F.asc_nulls_last(key))
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def fill_labels(
    spark: SparkSession,
    counts: DataFrame,
    key: str,
    labels: Sequence[tuple[str, str | None]],
    count_col: str = "count",
    name_col: str = "name",
    value_col: str = "value",
) -> DataFrame:
    """Emit a fixed, ordered list of labels with 0 where a label has no count.

    `labels` pairs each display name with the key value it reports (None for a
    label that always shows 0). `counts` is already aggregated, so the list is
    a handful of rows joined to a handful of rows.
    """
    fixed = spark.createDataFrame(
        [(pos, name, value) for pos, (name, value) in enumerate(labels, start=1)],
        f"pos int, {name_col} string, {key} string",
    )
    return (
        fixed.join(F.broadcast(counts), key, "left")
        .select(
            F.col("pos"),
            F.col(name_col),
            F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(value_col),
        )
        .orderBy("pos")
        .drop("pos")
    )
