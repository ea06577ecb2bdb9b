"""Two-feed reports: phishing and suspicious logins only.

A second, smaller dashboard reads just these two feeds: a four-slice pie of
family totals, a calendar-week line chart, an hour-of-instant heatmap and a
two-figure headline record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.functions import hour_of_timestamp, rolling_cutoff
from alertscope.operators import count_by, fill_labels, select_families, since_calendar_days
from alertscope.schema import TWO_FEED_FAMILIES
from alertscope.sources.feeds import ALERTS_CTE_SQL

# Pie-chart slices in display order, with the family each one counts; DDoS and
# brute force are shown but never counted by this dashboard.
FAMILY_SLICES = (
    ("Phishing", "phishing"),
    ("DDoS", None),
    ("Fuerza Bruta", None),
    ("Login Sospechoso", "login_sospechoso"),
)

DAY = dt.timedelta(days=1)


def attacks_by_family(alerts: DataFrame, families: Iterable[str] = TWO_FEED_FAMILIES) -> DataFrame:
    """Exactly four (`name`, `value`) rows in slice order; uncounted slices show 0."""
    chosen = select_families(alerts, families)
    counts = count_by(chosen, "familia")
    return fill_labels(alerts.sparkSession, counts, "familia", FAMILY_SLICES)


def attacks_calendar_week(alerts: DataFrame, as_of=None, families: Iterable[str] = TWO_FEED_FAMILIES) -> DataFrame:
    """Alerts per date since midnight seven days before `as_of` (a whole first day)."""
    recent = since_calendar_days(select_families(alerts, families), as_of, 7)
    return (
        count_by(recent, "fecha", name="total")
        .orderBy("fecha")
        .select(F.col("fecha").cast("string").alias("fecha"), "total")
    )


def attacks_by_timestamp_hour(alerts: DataFrame, families: Iterable[str] = TWO_FEED_FAMILIES) -> DataFrame:
    """Alerts per hour (0-23) of their instant; `24:00:00` falls in hour 0 of the next day."""
    chosen = select_families(alerts, families).where(F.col("ts").isNotNull())
    return (
        chosen.groupBy(hour_of_timestamp("ts").alias("hora"))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy("hora")
    )


def kpis_basic(
    alerts: DataFrame, as_of=None, families: Iterable[str] = TWO_FEED_FAMILIES, time_col: str = "ts"
) -> DataFrame:
    """Total alerts and those at or after `as_of - 24h`; `time_col="fecha"` compares the date's midnight."""
    when = F.col(time_col).cast("timestamp_ntz")
    return select_families(alerts, families).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(when >= rolling_cutoff(as_of, DAY)).alias("ultimas_24h"),
    )


_TWO = "familia IN ('phishing', 'login_sospechoso')"

ATTACKS_BY_FAMILY_SQL = ALERTS_CTE_SQL + """
SELECT name, CAST(coalesce(n, 0) AS BIGINT) AS value FROM (
    VALUES (1, 'Phishing', 'phishing'), (2, 'DDoS', NULL), (3, 'Fuerza Bruta', NULL),
           (4, 'Login Sospechoso', 'login_sospechoso')
) s(pos, name, fam)
LEFT JOIN (SELECT familia, count(*) AS n FROM alerts WHERE """ + _TWO + """ GROUP BY familia) c
ON c.familia = s.fam ORDER BY pos
"""

ATTACKS_CALENDAR_WEEK_SQL = ALERTS_CTE_SQL + """
SELECT CAST(fecha AS VARCHAR) AS fecha, count(*) AS total FROM alerts
WHERE """ + _TWO + """ AND fecha >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 7 DAY
GROUP BY alerts.fecha ORDER BY alerts.fecha
"""

ATTACKS_BY_TIMESTAMP_HOUR_SQL = ALERTS_CTE_SQL + """
SELECT CAST(hour(ts) AS INTEGER) AS hora, count(*) AS total FROM alerts
WHERE """ + _TWO + """ AND ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

KPIS_BASIC_SQL = ALERTS_CTE_SQL + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR) AS ultimas_24h
FROM alerts WHERE """ + _TWO

KPIS_BASIC_BY_DATE_SQL = ALERTS_CTE_SQL + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE CAST(fecha AS TIMESTAMP) >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR) AS ultimas_24h
FROM alerts WHERE """ + _TWO
