"""Row-level views of the alerts that the reports are built from.

These are the intermediate relations of the dashboard exposed on their own:
one conformed feed, the stacked feeds of the geographic and two-feed
reports, alerts with their type description, per-alert derived fields and
the time-filtered alert sets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from alertscope.functions import date_label, hour_label, hour_of_day, risk_score, risk_upper
from alertscope.operators import (
    join_attack_type,
    select_families,
    since_calendar_days,
    with_known_country,
    within_last,
)
from alertscope.schema import GEO_FAMILIES, TWO_FEED_FAMILIES
from alertscope.sources.feeds import ALERTS_CTE_SQL, RISK_SCORE_SQL


def geo_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts of the four country-bearing feeds whose country is present (empty text kept)."""
    return with_known_country(select_families(alerts, GEO_FAMILIES)).select("familia", "id", "fecha", "country")


def two_feed_alerts(alerts: DataFrame, families: Iterable[str] = TWO_FEED_FAMILIES) -> DataFrame:
    """Alerts of the two-feed reports' families (phishing and suspicious login by default)."""
    return select_families(alerts, families).select("familia", "id", "fecha", "ts", "id_cliente")


def alerts_with_type(alerts: DataFrame, types: DataFrame) -> DataFrame:
    """Every alert once per dimension row of its type; NULL or unknown types drop out."""
    return join_attack_type(alerts, types).select(
        "familia", "id", "id_tipo", "descripcion", "fecha", "id_cliente"
    )


def scored_alerts(alerts: DataFrame) -> DataFrame:
    """Per-alert derived fields: upper-cased label, score, instant, hour and display labels."""
    hour = hour_of_day("hora_us")
    return alerts.select(
        "familia",
        "id",
        "riesgo",
        risk_upper("riesgo").alias("risk_upper"),
        risk_score("riesgo").alias("score"),
        "ts",
        hour.alias("hour"),
        hour_label(hour).alias("hour_label"),
        date_label("fecha").alias("date_label"),
    )


def recent_alerts(alerts: DataFrame, as_of=None, window: dt.timedelta | str | int = dt.timedelta(hours=24)) -> DataFrame:
    """Alerts at or after `as_of - window` (future alerts kept, NULL instants dropped)."""
    return within_last(alerts, as_of, window).select("familia", "id", "fecha", "ts")


def calendar_week_alerts(alerts: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Alerts dated on or after the calendar day `days` days before `as_of`."""
    return since_calendar_days(alerts, as_of, days).select("familia", "id", "fecha")


CONFORMED_PHISHING_SQL = ALERTS_CTE_SQL + "SELECT * FROM alerts WHERE familia = 'phishing'"

GEO_ALERTS_SQL = ALERTS_CTE_SQL + """
SELECT familia, id, fecha, country FROM alerts
WHERE familia <> 'phishing' AND country IS NOT NULL
"""

TWO_FEED_ALERTS_SQL = ALERTS_CTE_SQL + """
SELECT familia, id, fecha, ts, id_cliente FROM alerts WHERE familia IN ('phishing', 'login_sospechoso')
"""

ALERTS_WITH_TYPE_SQL = ALERTS_CTE_SQL + """
SELECT a.familia, a.id, a.id_tipo, t.descripcion, a.fecha, a.id_cliente
FROM alerts a JOIN tipos_ataques t ON a.id_tipo = t.id_tipo
"""

SCORED_ALERTS_SQL = ALERTS_CTE_SQL + """
SELECT familia, id, riesgo, upper(riesgo) AS risk_upper, """ + RISK_SCORE_SQL + """ AS score, ts,
       CAST(hora_us // 3600000000 AS INTEGER) AS hour,
       lpad(CAST(hora_us // 3600000000 AS VARCHAR), 2, '0') || ':00' AS hour_label,
       coalesce(CAST(fecha AS VARCHAR), 'None') AS date_label
FROM alerts
"""

RECENT_ALERTS_SQL = ALERTS_CTE_SQL + """
SELECT familia, id, fecha, ts FROM alerts WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR
"""

CALENDAR_WEEK_ALERTS_SQL = ALERTS_CTE_SQL + """
SELECT familia, id, fecha FROM alerts WHERE fecha >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 7 DAY
"""

ATTACK_TYPES_SQL = "SELECT id_tipo, descripcion FROM tipos_ataques"
