"""The live dashboard: eight reports and the four headline figures (KPIs).

Every function takes the unified alert DataFrame (see
`alertscope.sources.read_alerts`) and returns a lazily planned, ordered
DataFrame; nothing is collected to the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.functions import (
    date_label,
    hour_label,
    hour_of_day,
    risk_label,
    risk_score,
    rolling_cutoff,
)
from alertscope.operators import count_by, top_k, with_known_country, with_known_ip, within_last
from alertscope.schema import GEO_FAMILIES
from alertscope.sources.feeds import ALERTS_CTE_SQL, RISK_SCORE_SQL, risk_label_sql

DAY = dt.timedelta(days=1)
WEEK = dt.timedelta(days=7)


def attacks_by_type(alerts: DataFrame, types: DataFrame) -> DataFrame:
    """Alerts per type description, largest first (`name`, `value`).

    Alerts are first counted per `id_tipo` (partial aggregation absorbs any
    hot type before the shuffle); only those few counts meet the dimension.
    Each dimension row with the alert's `id_tipo` contributes the alert once,
    types sharing a description merge, and NULL or unknown types drop out.
    """
    per_type = alerts.where(F.col("id_tipo").isNotNull()).groupBy("id_tipo").agg(F.count(F.lit(1)).alias("n"))
    dim = types.select("id_tipo", "descripcion").where(F.col("id_tipo").isNotNull())
    return (
        per_type.join(dim, "id_tipo", "inner")
        .groupBy(F.col("descripcion").alias("name"))
        .agg(F.sum("n").cast("bigint").alias("value"))
        .orderBy(F.desc("value"), F.asc_nulls_last("name"))
    )


def attacks_by_hour(alerts: DataFrame) -> DataFrame:
    """All-time alerts per hour of day (0-24) of `hora`; NULL times drop out, NULL dates count."""
    return (
        alerts.where(F.col("hora_us").isNotNull())
        .groupBy(hour_of_day("hora_us").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("hour")
    )


def attacks_by_day(alerts: DataFrame) -> DataFrame:
    """All-time alerts per date as ISO text; undated alerts form a last row labelled `None`."""
    return (
        count_by(alerts, "fecha")
        .orderBy(F.asc_nulls_last("fecha"))
        .select(date_label("fecha").alias("date"), "count")
    )


def attacks_by_country(alerts: DataFrame) -> DataFrame:
    """Alerts per reported country (exact text) over the four country-bearing feeds."""
    geo = with_known_country(alerts.where(F.col("familia").isin(*GEO_FAMILIES)))
    return count_by(geo, "country").orderBy(F.desc("count"), F.asc_nulls_last("country"))


def attacks_last_7_days(alerts: DataFrame, as_of=None) -> DataFrame:
    """Alerts per date since the instant seven days before `as_of`, future dates included."""
    recent = within_last(alerts, as_of, WEEK)
    return (
        count_by(recent, "fecha", name="total")
        .orderBy("fecha")
        .select(F.col("fecha").cast("string").alias("fecha"), "total")
    )


def attacks_last_24h(alerts: DataFrame, as_of=None) -> DataFrame:
    """Alerts of the last 24 hours per clock hour of `hora` (`00:00` to `24:00`)."""
    recent = within_last(alerts, as_of, DAY)
    return (
        recent.groupBy(hour_of_day("hora_us").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy("hour")
        .select(hour_label("hour").alias("hora"), "total")
    )


def top_ips(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-NULL source addresses (exact text), ties by address."""
    return top_k(count_by(with_known_ip(alerts), "ip"), "ip", k)


def kpi_total_alerts(alerts: DataFrame) -> DataFrame:
    """Every alert row, repeats and NULL ids included; 0 on empty input."""
    return alerts.agg(F.count(F.lit(1)).alias("total_alertas"))


def kpi_last_24h(alerts: DataFrame, as_of=None) -> DataFrame:
    """Alerts whose instant is at or after `as_of - 24h` (no upper bound); 0, never NULL."""
    return within_last(alerts, as_of, DAY).agg(F.count(F.lit(1)).alias("ultimas_24h"))


def kpi_risk_level(alerts: DataFrame) -> DataFrame:
    """Label of the mean score of the scored alerts (`BAJO` when none is scored)."""
    return alerts.agg(F.avg(risk_score("riesgo")).alias("m")).select(risk_label("m").alias("nivel_riesgo"))


def kpi_affected_clients(alerts: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL customers over all feeds."""
    return alerts.agg(F.count_distinct("id_cliente").alias("clientes_afectados"))


def kpis(alerts: DataFrame, as_of=None) -> DataFrame:
    """The four headline figures in one record, from a single aggregation.

    One pass over the alerts computes all four figures (instead of four
    statements with one scan each); the exact distinct count is planned as a
    partial aggregation keyed by customer, so hot customers collapse map-side.
    """
    return alerts.agg(
        F.count(F.lit(1)).alias("total_alertas"),
        F.count_if(F.col("ts") >= rolling_cutoff(as_of, DAY)).alias("ultimas_24h"),
        F.avg(risk_score("riesgo")).alias("mean_score"),
        F.count_distinct("id_cliente").alias("clientes_afectados"),
    ).select(
        "total_alertas",
        "ultimas_24h",
        risk_label("mean_score").alias("nivel_riesgo"),
        "clientes_afectados",
    )


# DuckDB statements of the reports above (views named after the raw tables;
# `{as_of}` stands for the report instant as 'YYYY-MM-DD HH:MM:SS').
ATTACKS_BY_TYPE_SQL = ALERTS_CTE_SQL + """
SELECT t.descripcion AS name, CAST(count(*) AS BIGINT) AS value
FROM alerts a JOIN tipos_ataques t ON a.id_tipo = t.id_tipo
GROUP BY t.descripcion ORDER BY value DESC, name ASC NULLS LAST
"""

ATTACKS_BY_HOUR_SQL = ALERTS_CTE_SQL + """
SELECT CAST(hora_us // 3600000000 AS INTEGER) AS hour, count(*) AS count
FROM alerts WHERE hora_us IS NOT NULL GROUP BY 1 ORDER BY 1
"""

ATTACKS_BY_DAY_SQL = ALERTS_CTE_SQL + """
SELECT coalesce(CAST(fecha AS VARCHAR), 'None') AS date, count(*) AS count
FROM alerts GROUP BY fecha ORDER BY fecha ASC NULLS LAST
"""

ATTACKS_BY_COUNTRY_SQL = ALERTS_CTE_SQL + """
SELECT country, count(*) AS count FROM alerts
WHERE familia <> 'phishing' AND country IS NOT NULL
GROUP BY country ORDER BY count DESC, country ASC
"""

KPIS_SQL = ALERTS_CTE_SQL + """
SELECT count(*) AS total_alertas,
       count(*) FILTER (WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR) AS ultimas_24h,
       """ + risk_label_sql("avg(" + RISK_SCORE_SQL + ")") + """ AS nivel_riesgo,
       count(DISTINCT id_cliente) AS clientes_afectados
FROM alerts
"""

ATTACKS_LAST_7_DAYS_SQL = ALERTS_CTE_SQL + """
SELECT CAST(fecha AS VARCHAR) AS fecha, count(*) AS total FROM alerts
WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY
GROUP BY alerts.fecha ORDER BY alerts.fecha
"""

ATTACKS_LAST_24H_SQL = ALERTS_CTE_SQL + """
SELECT lpad(CAST(hora_us // 3600000000 AS VARCHAR), 2, '0') || ':00' AS hora, count(*) AS total
FROM alerts WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1
"""

TOP_IPS_SQL = ALERTS_CTE_SQL + """
SELECT ip, count(*) AS count FROM alerts WHERE ip IS NOT NULL
GROUP BY ip ORDER BY count DESC, ip ASC LIMIT 10
"""

KPI_TOTAL_ALERTS_SQL = ALERTS_CTE_SQL + "SELECT count(*) AS total_alertas FROM alerts"

KPI_LAST_24H_SQL = ALERTS_CTE_SQL + """
SELECT count(*) FILTER (WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR) AS ultimas_24h FROM alerts
"""

KPI_RISK_LEVEL_SQL = ALERTS_CTE_SQL + (
    "SELECT " + risk_label_sql("avg(" + RISK_SCORE_SQL + ")") + " AS nivel_riesgo FROM alerts"
)

KPI_AFFECTED_CLIENTS_SQL = ALERTS_CTE_SQL + (
    "SELECT count(DISTINCT id_cliente) AS clientes_afectados FROM alerts"
)
