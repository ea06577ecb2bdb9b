"""Proof that a load lost, doubled or changed nothing: the stored table against the feeds it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.schema import ALERT_COLUMNS
from alertscope.sources.feeds import ALERTS_CTE_SQL


def load_reconciliation(feeds: DataFrame, stored: DataFrame) -> DataFrame:
    """Per family and date (NULL its own row): rows of both sides, and those without a match.

    `feeds` and `stored` hold the canonical alert columns. Rows match when all
    columns are equal, NULLs included, one for one, so repeats must occur
    equally often. Columns: familia, fecha, feed_rows, table_rows, missing
    (feed rows without a match), surplus (table rows without one).

    Both sides are stacked and counted per distinct row in one aggregation;
    no join is needed, and repeats are merged before they are moved.
    """
    columns = list(ALERT_COLUMNS)
    both = feeds.select(*columns, F.lit(1).alias("fed"), F.lit(0).alias("kept")).unionByName(
        stored.select(*columns, F.lit(0).alias("fed"), F.lit(1).alias("kept"))
    )
    rows = both.groupBy(*columns).agg(F.sum("fed").alias("fed"), F.sum("kept").alias("kept"))
    return rows.groupBy("familia", "fecha").agg(
        F.sum("fed").alias("feed_rows"),
        F.sum("kept").alias("table_rows"),
        F.sum(F.greatest(F.col("fed") - F.col("kept"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("kept") - F.col("fed"), F.lit(0))).alias("surplus"),
    )


def corrections(feeds: DataFrame, stored: DataFrame) -> DataFrame:
    """What makes `stored` equal to `feeds`, per family and date where they differ.

    Columns: familia, fecha, added (rows that the table lacks), removed (rows
    that it holds beyond the feed's), table_rows (its rows afterwards).
    """
    differing = load_reconciliation(feeds, stored).where("missing > 0 or surplus > 0")
    return differing.select("familia", "fecha", F.col("missing").alias("added"), F.col("surplus").alias("removed"), F.col("feed_rows").alias("table_rows"))


# What it returns after a complete load.
COMPLETE_LOAD_SQL = ALERTS_CTE_SQL + """
SELECT familia, fecha, count(*) AS feed_rows, count(*) AS table_rows, 0 AS missing, 0 AS surplus
FROM alerts GROUP BY familia, fecha
"""
