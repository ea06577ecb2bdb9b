"""Approximate figures: cheaper answers with a stated error bound.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), whose sketches
are merged map-side, so memory per task is fixed whatever the cardinality.
Heavy hitters use the frequent-items sketches of `approx_top_k`, quantiles the
Greenwald-Khanna summary of `percentile_approx`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.functions import hour_start, mean_or_zero, risk_label, risk_score
from alertscope.operators import with_known_ip

# Relative standard deviation of the distinct-count sketches: 1% (about 2**14
# registers per sketch) keeps a 5% error bound five standard deviations away.
DISTINCT_RSD = 0.01

# Items tracked by each frequent-items sketch; counts are exact for up to this
# many distinct addresses and otherwise off by at most ~3.5/items of the rows.
TOP_K_ITEMS = 100_000

# Rank accuracy of the quantile summaries (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_affected_clients(alerts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL customers over all feeds (0 on empty input)."""
    return alerts.agg(F.approx_count_distinct("id_cliente", rsd).cast("double").alias("clientes_afectados_est"))


def approx_affected_clients_by_family(alerts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per family: exact alerts and estimated distinct customers."""
    return (
        alerts.groupBy("familia")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.approx_count_distinct("id_cliente", rsd).cast("double").alias("clientes_est"),
        )
        .orderBy("familia")
    )


def approx_distinct_ips_by_day(alerts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per non-NULL date: exact alerts and estimated distinct source addresses."""
    return (
        alerts.where(F.col("fecha").isNotNull())
        .groupBy("fecha")
        .agg(F.count(F.lit(1)).alias("alerts"), F.approx_count_distinct("ip", rsd).cast("double").alias("ips_est"))
        .orderBy("fecha")
    )


def approx_top_ips(alerts: DataFrame, k: int = 10, max_items: int = TOP_K_ITEMS, buckets: int = 64) -> DataFrame:
    """The heaviest source addresses with estimated counts, from one pass of mergeable sketches.

    Each hash bucket of addresses has a sketch of its own, so an estimate's
    error depends on the alerts of its bucket, not on all of them.
    """
    sketches = with_known_ip(alerts).groupBy(F.pmod(F.hash("ip"), F.lit(buckets)).alias("bucket")).agg(
        F.expr(f"approx_top_k(ip, {int(k)}, {int(max_items)})").alias("top")
    )
    return (
        sketches.select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias("ip"), F.col("t.count").cast("double").alias("count_est"))
        .orderBy(F.desc("count_est"), "ip")
        .limit(k)
    )


def approx_hourly_volume_quantiles(alerts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per family: clock hours with alerts, and the median and 95th percentile of their counts."""
    hourly = (
        alerts.where(F.col("ts").isNotNull())
        .groupBy("familia", hour_start("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.95], accuracy)
    return (
        hourly.groupBy("familia")
        .agg(F.count(F.lit(1)).alias("hours"), q.alias("q"))
        .select(
            "familia",
            "hours",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p95"),
        )
        .orderBy("familia")
    )


def sampled_risk_level(alerts: DataFrame, fraction: float = 0.05, seed: int | None = None) -> DataFrame:
    """Overall risk level from a random sample: sampled (scored alerts in it), their mean_score_est and nivel_riesgo.

    Every alert is drawn with the same chance, whatever its values. Without a
    scored alert in the sample, the mean is 0 and the label the lowest.
    """
    sample = alerts.select(risk_score("riesgo").alias("score")).sample(fraction, seed=seed)
    means = sample.agg(F.count("score").alias("sampled"), mean_or_zero(F.avg("score")).alias("mean_score_est"))
    return means.select("sampled", "mean_score_est", risk_label("mean_score_est").alias("nivel_riesgo"))
