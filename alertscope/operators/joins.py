"""Joins with the attack-type dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast only when it is proven to hold at most `max_rows` rows.

    The check reads at most `max_rows + 1` rows. Beyond the bound the frame is
    returned unmarked and Spark plans a shuffle join, with adaptive execution
    splitting skewed partitions.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_attack_type(
    alerts: DataFrame, types: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Inner equi-join on `id_tipo`: NULL and unknown types drop out, a repeated
    dimension key matches an alert once per dimension row."""
    dim = types.select("id_tipo", "descripcion").where(F.col("id_tipo").isNotNull())
    return alerts.join(broadcast_if_small(dim, max_broadcast_rows), "id_tipo", "inner")
