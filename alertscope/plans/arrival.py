"""How late alerts arrive, to size the delay that streaming and incremental loads must tolerate.

The collector logs each delivery of an alert with the time it was received.
An alert that was delivered several times has as many rows in its feed and,
usually, in the log: the n-th row was delivered with the n-th receipt. Its
lateness is that receipt's time minus the alert's own instant, so one alert
with a wrong date says nothing about the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertscope.functions import micros_between

HOUR_MICROS = 3_600_000_000.0


def delivered_alerts(alerts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Runs of equal deliveries: familia, fecha, ts, received_at (NULL when not logged) and their number `copies`.

    `receipts` has familia, id and received_at. Both sides are counted per
    distinct row first. The counts, laid end to end in order of time, cut the
    deliveries of an id into runs, so no delivery needs a row of its own.
    """
    key = ["familia", "id"]
    known = F.col("id").isNotNull()
    sent = alerts.where(known).groupBy(*key, "ts", "fecha").agg(F.count(F.lit(1)).alias("n"))
    logged = receipts.where(known).groupBy(*key, "received_at").agg(F.count(F.lit(1)).alias("n"))

    def laid_out(runs: DataFrame, name: str, *order: str) -> DataFrame:
        so_far = Window.partitionBy(*key).orderBy(*map(F.asc_nulls_last, order)).rowsBetween(Window.unboundedPreceding, 0)
        return runs.select(*key, F.sum("n").over(so_far).alias("upto"), F.struct(*order).alias(name))

    sides = laid_out(sent, "alert", "ts", "fecha").unionByName(laid_out(logged, "receipt", "received_at"), allowMissingColumns=True)
    ends = sides.groupBy(*key, "upto").agg(F.first("alert", True).alias("alert"), F.first("receipt", True).alias("receipt"))
    backwards = Window.partitionBy(*key).orderBy(F.desc("upto"))
    runs = ends.select(
        *(F.last(side, True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)).alias(side) for side in ("alert", "receipt")),
        "familia",
        (F.col("upto") - F.coalesce(F.lead("upto").over(backwards), F.lit(0))).alias("copies"),
    )
    # A receipt without an alert belongs to rows that lost their id, or to a load still to come.
    return runs.where("alert is not null").select("familia", "alert.fecha", "alert.ts", "receipt.received_at", "copies")


def late_arrival_monitor(alerts: DataFrame, receipts: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per family and date: alerts, how many arrived late, and lateness quantiles in hours.

    Columns: familia, fecha, alerts (all of that date), timed_alerts (with an
    instant and a logged receipt, so measurable), late_alerts (received more
    than `late_after_hours` after their instant), late_share (of the measurable
    ones), early_alerts (received before their own instant: the sensor's clock
    is ahead), and the p50/p95/p99 and maximum lateness of the late alerts. The
    p99 is a direct reading of the delay a stream needs to keep nearly every alert.
    """
    measured = delivered_alerts(alerts, receipts).withColumn("lateness_h", micros_between("ts", "received_at") / HOUR_MICROS)
    late = F.col("lateness_h") > late_after_hours
    # Lateness is rounded to the minute: at most one value per minute of delay per group, whatever the volume.
    minutes = F.when(late, F.round(F.col("lateness_h") * 60))
    number = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))
    per_day = measured.groupBy("familia", "fecha").agg(
        number(F.col("lateness_h").isNotNull()).alias("timed"),
        number(late).alias("late"),
        number(F.col("lateness_h") < 0).alias("early"),
        F.percentile(minutes, F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), F.col("copies")).alias("q"),
        F.max(F.when(late, F.col("lateness_h"))).alias("max_lateness_h"),
    ).select("familia", F.col("fecha").alias("day"), "timed", "late", "early", "q", "max_lateness_h")
    totals = alerts.groupBy("familia", "fecha").agg(F.count(F.lit(1)).alias("alerts"))
    counted = lambda name: F.coalesce(name, F.lit(0)).alias(f"{name}_alerts")
    same_day = (totals["familia"] == per_day["familia"]) & totals["fecha"].eqNullSafe(per_day["day"])
    return (
        totals.join(per_day, same_day, "left")
        .select(
            totals["familia"], "fecha", "alerts", counted("timed"), counted("late"), F.try_divide("late", "timed").alias("late_share"), counted("early"),
            (F.col("q")[0] / 60).alias("p50_lateness_h"), (F.col("q")[1] / 60).alias("p95_lateness_h"), (F.col("q")[2] / 60).alias("p99_lateness_h"),
            "max_lateness_h",
        )
        .orderBy("familia", F.asc_nulls_last("fecha"))
    )
