"""Customers affected in any range of dates, from small stored summaries instead of the alerts.

A summary is a sketch of the customers of one date's alerts. Sketches of
several dates, or of several loads of one date, are merged when a period is
asked for, and a customer counts once however many of them hold it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of a sketch as a power of two, in bytes. The standard error is about 0.8 %.
SKETCH_SIZE = 14

SUMMARY_SCHEMA = "customers binary, fecha date"


def add_customer_summaries(alerts: DataFrame, table: str) -> None:
    """Store one summary for each date of `alerts`. Dates that have one already get a further one for the new alerts."""
    sketches = alerts.where(F.col("fecha").isNotNull()).groupBy("fecha").agg(F.hll_sketch_agg("id_cliente", F.lit(SKETCH_SIZE)).alias("customers"))
    sketches.write.mode("append").partitionBy("fecha").parquet(table)


def usual_periods(summaries: DataFrame, lengths: Iterable[int] = (1, 7, 30)) -> DataFrame:
    """first_day and last_day of the periods of these lengths that end on each date with alerts."""
    lengths = F.explode(F.array(*map(F.lit, lengths))).alias("days")
    return summaries.select("fecha").distinct().select("fecha", lengths).select(F.expr("date_sub(fecha, days - 1)").alias("first_day"), F.col("fecha").alias("last_day"))


def customers_in_any_period(spark: SparkSession, table: str, periods: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated number of distinct customers in each period: first_day, last_day (both included), customers_est.

    Only the summaries at `table` are read. By default, the periods are those
    of 1, 7 and 30 dates that end on each date with alerts.
    """
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(table)
    asked = usual_periods(summaries) if periods is None else spark.createDataFrame(list(periods), "first_day date, last_day date")
    asked = asked.distinct()
    # A period that ends before it begins holds no date.
    days = F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))
    held = asked.select("first_day", "last_day", F.explode_outer(days).alias("fecha")).join(summaries, "fecha", "left")
    merged = held.groupBy("first_day", "last_day").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("double").alias("customers_est"))
