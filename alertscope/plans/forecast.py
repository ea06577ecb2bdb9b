"""Expected alerts of the coming week, for planning shifts and capacity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.functions import hour_start
from alertscope.functions.instants import MICROS_PER_HOUR, as_of_literal, epoch_micros
from alertscope.schema import FAMILIES

DAY, WEEK = 24, 7 * 24  # hours

#: Whole weeks before the forecast that it learns from.
WEEKS = 4


def attack_forecast(alerts: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Expected alerts of each family in each of the 168 whole hours from `as_of` on.

    Columns: familia, window_start, expected. A day's level is the median of
    the same weekday's totals in the four weeks before, so that one flood
    doesn't return as a forecast. The family's own daily rhythm, its share of
    alerts per hour over these weeks, spreads it over the day. Weeks and hours
    without alerts count 0; alerts at or after `as_of` don't count at all.

    Alerts are counted per hour where they are read. What follows handles at
    most 672 counts a family.
    """
    now = as_of_literal(as_of)
    # Hours are numbered from the last whole hour before the forecast; those of the past are negative.
    known = hour_start(now)
    hour = F.floor((epoch_micros("ts") - epoch_micros(known)) / MICROS_PER_HOUR).cast("int")
    past = alerts.where((F.col("ts") < known) & (F.col("ts") >= F.timestamp_add("HOUR", F.lit(-WEEKS * WEEK), known)))
    counts = past.groupBy("familia", hour.alias("hour")).agg(F.count(F.lit(1)).alias("alerts")).withColumns({
        "week": F.floor(F.col("hour") / WEEK), "day": F.floor(F.pmod("hour", F.lit(WEEK)) / DAY), "hour": F.pmod("hour", F.lit(DAY)),
    })

    totals = [F.coalesce(F.sum(F.when(F.col("week") == -week, F.col("alerts"))), F.lit(0)) for week in range(1, WEEKS + 1)]
    levels = counts.groupBy("familia", "day").agg(F.array_sort(F.array(*totals)).alias("t"))
    levels = levels.select("familia", "day", ((F.col("t")[WEEKS // 2 - 1] + F.col("t")[WEEKS // 2]) / 2).alias("level"))
    rhythm = counts.groupBy("familia", "hour").agg(F.sum("alerts").alias("alerts"))
    all_hours = counts.groupBy("familia").agg(F.sum("alerts").alias("all_alerts"))
    rhythm = rhythm.join(all_hours, "familia").select("familia", "hour", (F.col("alerts") / F.col("all_alerts")).alias("share"))

    first = F.when(now > known, 1).otherwise(0)
    coming = alerts.sparkSession.range(len(FAMILIES) * WEEK, numPartitions=1).select(
        F.array(*map(F.lit, FAMILIES))[(F.col("id") / WEEK).cast("int")].alias("familia"), (F.col("id") % WEEK + first).cast("int").alias("ahead")
    )
    coming = coming.select(
        "familia", F.timestamp_add("HOUR", F.col("ahead"), known).alias("window_start"),
        F.floor(F.col("ahead") % WEEK / DAY).alias("day"), (F.col("ahead") % DAY).alias("hour"),
    )
    expected = F.coalesce(F.col("level") * F.col("share"), F.lit(0.0))
    return coming.join(levels, ["familia", "day"], "left").join(rhythm, ["familia", "hour"], "left").select("familia", "window_start", expected.alias("expected"))
