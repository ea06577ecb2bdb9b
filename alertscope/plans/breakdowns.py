"""Breakdowns of the alerts by family, type, day, hour and country, and the
daily and per-family risk and customer figures.

Every grouping is a single hash aggregation with a partial (map-side) step,
so hot keys such as a campaign day or a hot customer collapse before the
shuffle. Exact distinct counts are planned as a partial aggregation on the
(group, value) pair first, so a hot group never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.functions import hour_of_day, risk_label, risk_score
from alertscope.operators import count_by, select_families, top_k_per_group, with_known_country, with_known_ip
from alertscope.schema import GEO_FAMILIES
from alertscope.sources.feeds import ALERTS_CTE_SQL, RISK_SCORE_SQL, risk_label_sql


def attacks_by_type_and_day(alerts: DataFrame, types: DataFrame) -> DataFrame:
    """Matched alerts per type description and date (NULL date its own group).

    Counted per (`id_tipo`, `fecha`) before meeting the dimension, so only the
    aggregated counts take part in the join.
    """
    per_type_day = (
        alerts.where(F.col("id_tipo").isNotNull())
        .groupBy("id_tipo", "fecha")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dim = types.select("id_tipo", "descripcion").where(F.col("id_tipo").isNotNull())
    return (
        per_type_day.join(dim, "id_tipo", "inner")
        .groupBy(F.col("descripcion").alias("name"), "fecha")
        .agg(F.sum("n").cast("bigint").alias("value"))
        .orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("fecha"))
    )


def attacks_by_family_and_hour(alerts: DataFrame) -> DataFrame:
    """All-time alerts per family and hour of `hora` (0-24); NULL times drop out."""
    return (
        alerts.where(F.col("hora_us").isNotNull())
        .groupBy("familia", hour_of_day("hora_us").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("familia", "hour")
    )


def attacks_by_family_and_day(alerts: DataFrame) -> DataFrame:
    """All-time alerts per family and date; NULL date is its own row."""
    return count_by(alerts, "familia", "fecha").orderBy("familia", F.asc_nulls_last("fecha"))


def attacks_by_country_and_family(alerts: DataFrame) -> DataFrame:
    """Alerts per exact country text and family over the four country-bearing feeds."""
    geo = with_known_country(select_families(alerts, GEO_FAMILIES))
    return count_by(geo, "country", "familia").orderBy("country", "familia")


def _risk_aggs():
    score = risk_score("riesgo")
    return F.count(score).alias("scored"), F.avg(score).alias("mean_score")


def risk_level_by_family(alerts: DataFrame) -> DataFrame:
    """Per family: scored alerts, their mean score and its risk label."""
    return (
        alerts.groupBy("familia")
        .agg(*_risk_aggs())
        .select("familia", "scored", "mean_score", risk_label("mean_score").alias("nivel_riesgo"))
        .orderBy("familia")
    )


def risk_level_by_day(alerts: DataFrame) -> DataFrame:
    """Per date (NULL its own row): alerts, scored alerts, mean score and risk label."""
    return (
        alerts.groupBy("fecha")
        .agg(F.count(F.lit(1)).alias("alerts"), *_risk_aggs())
        .select("fecha", "alerts", "scored", "mean_score", risk_label("mean_score").alias("nivel_riesgo"))
        .orderBy(F.asc_nulls_last("fecha"))
    )


def mean_risk_score(alerts: DataFrame) -> DataFrame:
    """Alerts, scored alerts and mean score per family plus an `all` row, which is there without any alert too."""
    figures = (F.count(F.lit(1)).alias("alerts"), *_risk_aggs())
    total = alerts.agg(*figures).select(F.lit("all").alias("familia"), "alerts", "scored", "mean_score")
    return alerts.groupBy("familia").agg(*figures).unionByName(total).orderBy("familia")


def daily_kpis(alerts: DataFrame) -> DataFrame:
    """The headline figures per date: alerts, risk label and distinct customers."""
    return (
        alerts.groupBy("fecha")
        .agg(
            F.count(F.lit(1)).alias("total_alertas"),
            F.avg(risk_score("riesgo")).alias("mean_score"),
            F.count_distinct("id_cliente").alias("clientes_afectados"),
        )
        .select("fecha", "total_alertas", risk_label("mean_score").alias("nivel_riesgo"), "clientes_afectados")
        .orderBy(F.asc_nulls_last("fecha"))
    )


def affected_clients_by_family(alerts: DataFrame) -> DataFrame:
    """Per family: all alerts and the exact number of distinct customers."""
    return (
        alerts.groupBy("familia")
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("id_cliente").alias("clientes_afectados"))
        .orderBy("familia")
    )


def affected_clients_by_day(alerts: DataFrame) -> DataFrame:
    """Per date (NULL its own row): the exact number of distinct customers."""
    return (
        alerts.groupBy("fecha")
        .agg(F.count_distinct("id_cliente").alias("clientes_afectados"))
        .orderBy(F.asc_nulls_last("fecha"))
    )


def top_ips_by_family(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent addresses in each family, ranked 1..k, ties by address."""
    counts = count_by(with_known_ip(alerts), "familia", "ip")
    return (
        top_k_per_group(counts, "familia", "ip", k)
        .select("familia", "ip", "count", F.col("rank").cast("int").alias("rank"))
        .orderBy("familia", "rank")
    )


ATTACKS_BY_TYPE_AND_DAY_SQL = ALERTS_CTE_SQL + """
SELECT t.descripcion AS name, a.fecha, CAST(count(*) AS BIGINT) AS value
FROM alerts a JOIN tipos_ataques t ON a.id_tipo = t.id_tipo
GROUP BY t.descripcion, a.fecha ORDER BY name ASC NULLS LAST, fecha ASC NULLS LAST
"""

ATTACKS_BY_FAMILY_AND_HOUR_SQL = ALERTS_CTE_SQL + """
SELECT familia, CAST(hora_us // 3600000000 AS INTEGER) AS hour, count(*) AS count
FROM alerts WHERE hora_us IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

ATTACKS_BY_FAMILY_AND_DAY_SQL = ALERTS_CTE_SQL + """
SELECT familia, fecha, count(*) AS count FROM alerts GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""

ATTACKS_BY_COUNTRY_AND_FAMILY_SQL = ALERTS_CTE_SQL + """
SELECT country, familia, count(*) AS count FROM alerts
WHERE familia <> 'phishing' AND country IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

RISK_LEVEL_BY_FAMILY_SQL = ALERTS_CTE_SQL + """
SELECT familia, count(score) AS scored, avg(score) AS mean_score, """ + risk_label_sql("avg(score)") + """ AS nivel_riesgo
FROM (SELECT familia, """ + RISK_SCORE_SQL + """ AS score FROM alerts) GROUP BY familia ORDER BY familia
"""

RISK_LEVEL_BY_DAY_SQL = ALERTS_CTE_SQL + """
SELECT fecha, count(*) AS alerts, count(score) AS scored, avg(score) AS mean_score,
       """ + risk_label_sql("avg(score)") + """ AS nivel_riesgo
FROM (SELECT fecha, """ + RISK_SCORE_SQL + """ AS score FROM alerts) GROUP BY fecha ORDER BY fecha NULLS LAST
"""

MEAN_RISK_SCORE_SQL = ALERTS_CTE_SQL + """
SELECT familia, alerts, scored, mean_score FROM (
    SELECT familia, count(*) AS alerts, count(score) AS scored, avg(score) AS mean_score
    FROM (SELECT familia, """ + RISK_SCORE_SQL + """ AS score FROM alerts) GROUP BY familia
    UNION ALL
    SELECT 'all', count(*), count(score), avg(score)
    FROM (SELECT """ + RISK_SCORE_SQL + """ AS score FROM alerts)
) ORDER BY familia
"""

DAILY_KPIS_SQL = ALERTS_CTE_SQL + """
SELECT fecha, count(*) AS total_alertas, """ + risk_label_sql("avg(score)") + """ AS nivel_riesgo,
       count(DISTINCT id_cliente) AS clientes_afectados
FROM (SELECT fecha, id_cliente, """ + RISK_SCORE_SQL + """ AS score FROM alerts)
GROUP BY fecha ORDER BY fecha NULLS LAST
"""

AFFECTED_CLIENTS_BY_FAMILY_SQL = ALERTS_CTE_SQL + """
SELECT familia, count(*) AS alerts, count(DISTINCT id_cliente) AS clientes_afectados
FROM alerts GROUP BY familia ORDER BY familia
"""

AFFECTED_CLIENTS_BY_DAY_SQL = ALERTS_CTE_SQL + """
SELECT fecha, count(DISTINCT id_cliente) AS clientes_afectados FROM alerts GROUP BY fecha ORDER BY fecha NULLS LAST
"""

TOP_IPS_BY_FAMILY_SQL = ALERTS_CTE_SQL + """
SELECT familia, ip, count, CAST(rank AS INTEGER) AS rank FROM (
    SELECT familia, ip, count, row_number() OVER (PARTITION BY familia ORDER BY count DESC, ip ASC) AS rank
    FROM (SELECT familia, ip, count(*) AS count FROM alerts WHERE ip IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10 ORDER BY familia, rank
"""


def risk_level_by_family_and_day(alerts: DataFrame) -> DataFrame:
    """Per family and date (NULL date its own row): alerts, scored alerts, mean score and risk label."""
    return (
        alerts.groupBy("familia", "fecha")
        .agg(F.count(F.lit(1)).alias("alerts"), *_risk_aggs())
        .select(
            "familia", "fecha", "alerts", "scored", "mean_score", risk_label("mean_score").alias("nivel_riesgo")
        )
        .orderBy("familia", F.asc_nulls_last("fecha"))
    )


RISK_LEVEL_BY_FAMILY_AND_DAY_SQL = ALERTS_CTE_SQL + """
SELECT familia, fecha, count(*) AS alerts, count(score) AS scored, avg(score) AS mean_score,
       """ + risk_label_sql("avg(score)") + """ AS nivel_riesgo
FROM (SELECT familia, fecha, """ + RISK_SCORE_SQL + """ AS score FROM alerts)
GROUP BY familia, fecha ORDER BY familia, fecha NULLS LAST
"""
