"""Where attacks come from, also for alerts that don't say."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertscope.functions import event_time, hora_to_micros
from alertscope.sources.feeds import ALERTS_CTE_SQL


def alerts_with_inferred_country(raw: DataFrame) -> DataFrame:
    """Every alert with its country or, if it has none, the one last reported for its address.

    `raw` holds the stacked feeds with each one's stored country. A country
    that is NULL, empty or only spaces is missing. It is taken from the latest
    alert of the same address, in any feed, that has one and isn't later; of
    several at that instant, the smallest text counts. Without such an alert,
    an address or an instant it becomes NULL. Columns: familia, id, ip, ts,
    country, inferred (whether it comes from another alert).

    Alerts are merged by address and instant first. Each day of an address is
    then put in order on its own and begins with the last country of the days
    before it, so an address with a third of all alerts is split by day.
    """
    stored = F.when(F.trim("country") != "", F.col("country"))
    alerts = raw.select("familia", "id", "ip", event_time(F.col("fecha"), hora_to_micros("hora")).alias("ts"), stored.alias("stored"))
    instants = (
        alerts.where((F.col("ip") != "") & F.col("ts").isNotNull())
        .groupBy("ip", "ts")
        .agg(F.min("stored").alias("reported"), F.max(F.col("stored").isNull()).alias("asked"))
        .withColumn("day", F.col("ts").cast("date"))
    )
    days = instants.groupBy("ip", "day").agg(F.max_by("reported", F.when(F.col("reported").isNotNull(), F.col("ts"))).alias("reported"))
    before = Window.partitionBy("ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("ip", "day", F.last("reported", ignorenulls=True).over(before).alias("earlier"))
    so_far = Window.partitionBy("ip", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    latest = instants.withColumn("latest", F.last("reported", ignorenulls=True).over(so_far)).where("asked")
    latest = latest.join(days, ["ip", "day"]).select("ip", "ts", F.coalesce("latest", "earlier").alias("latest")).where("latest is not null")
    # Only alerts without a country look for one.
    missing = alerts.where("stored is null").join(latest, ["ip", "ts"], "left")
    found = missing.select("familia", "id", "ip", "ts", F.col("latest").alias("country"), F.col("latest").isNotNull().alias("inferred"))
    return alerts.where("stored is not null").select("familia", "id", "ip", "ts", F.col("stored").alias("country"), F.lit(False).alias("inferred")).unionByName(found)


ALERTS_WITH_INFERRED_COUNTRY_SQL = ALERTS_CTE_SQL.replace(
    "CAST(NULL AS VARCHAR) AS country FROM alertas_phishing", "codigo_pais AS country FROM alertas_phishing"
) + """, reported AS (
    SELECT ip, ts, min(country) AS latest FROM alerts WHERE trim(country, ' ') <> '' AND ip <> '' AND ts IS NOT NULL GROUP BY ip, ts
)
SELECT familia, id, a.ip, a.ts,
       CASE WHEN trim(country, ' ') <> '' THEN country ELSE latest END AS country,
       coalesce(trim(country, ' '), '') = '' AND latest IS NOT NULL AS inferred
FROM alerts a ASOF LEFT JOIN reported r ON a.ip = r.ip AND a.ts >= r.ts
"""
