"""Time-window activity reports and per-address and per-customer profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertscope.functions import as_of_literal, hour_of_day, hour_start, risk_score, rolling_cutoff
from alertscope.operators import count_by, select_families, top_k, with_known_country, with_known_ip, within_last
from alertscope.plans.dashboard import attacks_by_type
from alertscope.schema import FAMILIES, GEO_FAMILIES
from alertscope.sources.feeds import ALERTS_CTE_SQL, RISK_SCORE_SQL

DAY = dt.timedelta(days=1)
WEEK = dt.timedelta(days=7)


def top_ips_last_24h(alerts: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    """The k most frequent addresses among alerts at or after `as_of - 24h`."""
    recent = with_known_ip(within_last(alerts, as_of, DAY))
    return top_k(count_by(recent, "ip"), "ip", k)


def top_countries_last_7_days(alerts: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    """The k most frequent countries over the rolling seven days, country-bearing feeds only."""
    geo = with_known_country(select_families(alerts, GEO_FAMILIES))
    return top_k(count_by(within_last(geo, as_of, WEEK), "country"), "country", k)


def hourly_counts_last_7_days(alerts: DataFrame, as_of=None) -> DataFrame:
    """Alerts per date and hour of `hora` over the rolling seven days."""
    recent = within_last(alerts, as_of, WEEK)
    return (
        recent.groupBy("fecha", hour_of_day("hora_us").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy("fecha", "hour")
    )


def attacks_by_type_last_7_days(alerts: DataFrame, types: DataFrame, as_of=None) -> DataFrame:
    """Alerts per type description over the rolling seven days, largest first."""
    return attacks_by_type(within_last(alerts, as_of, WEEK), types)


def _shift_hours(key: F.Column, k: F.Column) -> F.Column:
    return F.timestamp_add("HOUR", k, key)


def _shift_days(key: F.Column, k: F.Column) -> F.Column:
    return F.date_add(key, k)


def _trailing_sum(counts: DataFrame, key: str, value: str, steps: int, shift, out: str) -> DataFrame:
    """For each key present in `counts`, the sum of `value` over that key and the
    `steps - 1` slots before it.

    The series is already aggregated (one row per hour or day with alerts), so
    each count is spread onto the `steps` slots it contributes to and summed
    per slot: a small, fully partitioned aggregation instead of a window over
    a single partition.
    """
    spread = counts.select(
        F.col(key), F.col(value), F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("k")
    ).select(shift(F.col(key), F.col("k")).alias(key), F.col(value))
    trailing = spread.groupBy(key).agg(F.sum(value).cast("bigint").alias(out))
    return counts.join(trailing, key, "inner")


def trailing_24h_by_hour(alerts: DataFrame) -> DataFrame:
    """For each clock hour with alerts, its alerts and those of the 24 hours ending with it."""
    hourly = (
        alerts.where(F.col("ts").isNotNull())
        .groupBy(hour_start("ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("alerts_in_hour"))
    )
    return (
        _trailing_sum(hourly, "hour_start", "alerts_in_hour", 24, _shift_hours, "alerts_24h")
        .select("hour_start", "alerts_in_hour", "alerts_24h")
        .orderBy("hour_start")
    )


def trailing_7_days_by_day(alerts: DataFrame) -> DataFrame:
    """For each date with alerts, its alerts and those dated in the seven days ending on it."""
    daily = alerts.where(F.col("fecha").isNotNull()).groupBy("fecha").agg(F.count(F.lit(1)).alias("alerts_day"))
    return (
        _trailing_sum(daily, "fecha", "alerts_day", 7, _shift_days, "alerts_7d")
        .select("fecha", "alerts_day", "alerts_7d")
        .orderBy("fecha")
    )


def weekday_hour_heatmap(alerts: DataFrame) -> DataFrame:
    """All-time alerts per family, ISO weekday (1 Monday - 7 Sunday) and hour of `hora`."""
    dated = alerts.where(F.col("fecha").isNotNull() & F.col("hora_us").isNotNull())
    return (
        dated.groupBy(
            "familia",
            (F.weekday("fecha") + 1).cast("int").alias("weekday"),
            hour_of_day("hora_us").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("familia", "weekday", "hour")
    )


def peak_hour_by_day(alerts: DataFrame) -> DataFrame:
    """For each date, the busiest hour of `hora` (ties to the earliest), its count and the day's alerts."""
    per_hour = (
        alerts.where(F.col("fecha").isNotNull() & F.col("hora_us").isNotNull())
        .groupBy("fecha", hour_of_day("hora_us").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The largest (count, -hour) pair is the peak: most alerts, then earliest hour.
    peak = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return (
        per_hour.groupBy("fecha")
        .agg(peak.alias("peak"), F.sum("n").cast("bigint").alias("alerts"))
        .select(
            "fecha",
            (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
            F.col("peak.n").alias("peak_count"),
            "alerts",
        )
        .orderBy("fecha")
    )


def client_attack_summary(alerts: DataFrame) -> DataFrame:
    """One profile per customer: alerts, families, first and last instant, worst score, distinct addresses.

    One row per customer, unordered: the output grows with the data, so no
    global sort is spent on it.
    """
    return (
        alerts.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.array_sort(F.collect_set("familia")).alias("families"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.max(risk_score("riesgo")).alias("max_score"),
            F.count_distinct("ip").alias("distinct_ips"),
        )
    )


def ip_profile(alerts: DataFrame) -> DataFrame:
    """One profile per source address: alerts, families, distinct customers and active period (unordered)."""
    return (
        with_known_ip(alerts)
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.array_sort(F.collect_set("familia")).alias("families"),
            F.count_distinct("id_cliente").alias("clients"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def new_ips_by_day(alerts: DataFrame) -> DataFrame:
    """Per date that is some address's first date: addresses first seen then, and addresses active then.

    One scan: the distinct (address, date) pairs are formed with map-side
    de-duplication (a hot address collapses to one row per day), each pair is
    marked when its date is the address's earliest, and the marks are counted
    per date. The per-address window holds at most one row per day.
    """
    pairs = with_known_ip(alerts).where(F.col("fecha").isNotNull()).select("ip", "fecha").distinct()
    first = F.min("fecha").over(Window.partitionBy("ip"))
    return (
        pairs.select("fecha", (F.col("fecha") == first).alias("is_first"))
        .groupBy("fecha")
        .agg(F.count_if("is_first").alias("new_ips"), F.count(F.lit(1)).alias("active_ips"))
        .where(F.col("new_ips") > 0)
        .orderBy("fecha")
    )


def week_over_week_by_family(alerts: DataFrame, as_of=None) -> DataFrame:
    """Per family (all five): alerts in [as_of-7d, as_of) against [as_of-14d, as_of-7d)."""
    now = as_of_literal(as_of)
    week_ago = rolling_cutoff(as_of, WEEK)
    two_weeks_ago = rolling_cutoff(as_of, 2 * WEEK)
    ts = F.col("ts")
    recent = alerts.where(
        (ts >= two_weeks_ago) & (ts < now) & (F.col("fecha") >= F.date_sub(two_weeks_ago.cast("date"), 1))
    )
    counts = recent.groupBy("familia").agg(
        F.count_if(ts >= week_ago).alias("this_week"),
        F.count_if(ts < week_ago).alias("previous_week"),
    )
    families = alerts.sparkSession.createDataFrame([(f,) for f in FAMILIES], "familia string")
    this_week = F.coalesce(F.col("this_week"), F.lit(0)).cast("bigint")
    previous = F.coalesce(F.col("previous_week"), F.lit(0)).cast("bigint")
    return (
        families.join(F.broadcast(counts), "familia", "left")
        .select(
            "familia",
            this_week.alias("this_week"),
            previous.alias("previous_week"),
            (this_week - previous).alias("change"),
            F.when(previous > 0, this_week / previous).alias("ratio"),
        )
        .orderBy("familia")
    )


def top_clients(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the most alerts (ties by id), with their families and rank."""
    per_client = (
        alerts.where(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(F.count(F.lit(1)).alias("alerts"), F.array_sort(F.collect_set("familia")).alias("families"))
    )
    best = top_k(per_client, "id_cliente", k, count_col="alerts")
    # `best` holds at most k rows, so numbering them in one partition is free.
    rank = F.row_number().over(Window.orderBy(F.desc("alerts"), F.asc("id_cliente")))
    return best.select("id_cliente", "alerts", "families", rank.cast("int").alias("rank")).orderBy("rank")


def future_dated_alerts(alerts: DataFrame, as_of=None) -> DataFrame:
    """Alerts whose instant is strictly after `as_of`, per family and date."""
    now = as_of_literal(as_of)
    future = alerts.where((F.col("ts") > now) & (F.col("fecha") >= F.date_sub(now.cast("date"), 1)))
    return count_by(future, "familia", "fecha", name="alerts").orderBy("familia", "fecha")


_24H = "ts >= TIMESTAMP '{as_of}' - INTERVAL 24 HOUR"
_7D = "ts >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY"

TOP_IPS_LAST_24H_SQL = ALERTS_CTE_SQL + """
SELECT ip, count(*) AS count FROM alerts WHERE ip IS NOT NULL AND """ + _24H + """
GROUP BY ip ORDER BY count DESC, ip LIMIT 10
"""

TOP_COUNTRIES_LAST_7_DAYS_SQL = ALERTS_CTE_SQL + """
SELECT country, count(*) AS count FROM alerts
WHERE familia <> 'phishing' AND country IS NOT NULL AND """ + _7D + """
GROUP BY country ORDER BY count DESC, country LIMIT 10
"""

HOURLY_COUNTS_LAST_7_DAYS_SQL = ALERTS_CTE_SQL + """
SELECT fecha, CAST(hora_us // 3600000000 AS INTEGER) AS hour, count(*) AS total
FROM alerts WHERE """ + _7D + """ GROUP BY 1, 2 ORDER BY 1, 2
"""

ATTACKS_BY_TYPE_LAST_7_DAYS_SQL = ALERTS_CTE_SQL + """
SELECT t.descripcion AS name, CAST(count(*) AS BIGINT) AS value
FROM alerts a JOIN tipos_ataques t ON a.id_tipo = t.id_tipo
WHERE a.""" + _7D + """
GROUP BY t.descripcion ORDER BY value DESC, name ASC NULLS LAST
"""

TRAILING_24H_BY_HOUR_SQL = ALERTS_CTE_SQL + """
, hourly AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS alerts_in_hour
    FROM alerts WHERE ts IS NOT NULL GROUP BY 1
)
SELECT h.hour_start, h.alerts_in_hour, CAST(sum(p.alerts_in_hour) AS BIGINT) AS alerts_24h
FROM hourly h JOIN hourly p
  ON p.hour_start >= h.hour_start - INTERVAL 23 HOUR AND p.hour_start <= h.hour_start
GROUP BY 1, 2 ORDER BY 1
"""

TRAILING_7_DAYS_BY_DAY_SQL = ALERTS_CTE_SQL + """
, daily AS (SELECT fecha, count(*) AS alerts_day FROM alerts WHERE fecha IS NOT NULL GROUP BY 1)
SELECT d.fecha, d.alerts_day, CAST(sum(p.alerts_day) AS BIGINT) AS alerts_7d
FROM daily d JOIN daily p ON p.fecha >= d.fecha - INTERVAL 6 DAY AND p.fecha <= d.fecha
GROUP BY 1, 2 ORDER BY 1
"""

WEEKDAY_HOUR_HEATMAP_SQL = ALERTS_CTE_SQL + """
SELECT familia, CAST(isodow(fecha) AS INTEGER) AS weekday, CAST(hora_us // 3600000000 AS INTEGER) AS hour,
       count(*) AS count
FROM alerts WHERE fecha IS NOT NULL AND hora_us IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

PEAK_HOUR_BY_DAY_SQL = ALERTS_CTE_SQL + """
, per_hour AS (
    SELECT fecha, CAST(hora_us // 3600000000 AS INTEGER) AS hour, count(*) AS n
    FROM alerts WHERE fecha IS NOT NULL AND hora_us IS NOT NULL GROUP BY 1, 2
)
SELECT fecha, CAST(arg_min(hour, (-n, hour)) AS INTEGER) AS peak_hour, max(n) AS peak_count,
       CAST(sum(n) AS BIGINT) AS alerts
FROM per_hour GROUP BY fecha ORDER BY fecha
"""

CLIENT_ATTACK_SUMMARY_SQL = ALERTS_CTE_SQL + """
SELECT id_cliente, count(*) AS alerts, list_sort(list_distinct(list(familia))) AS families,
       min(ts) AS first_seen, max(ts) AS last_seen, max(""" + RISK_SCORE_SQL + """) AS max_score,
       count(DISTINCT ip) AS distinct_ips
FROM alerts WHERE id_cliente IS NOT NULL GROUP BY id_cliente ORDER BY id_cliente
"""

IP_PROFILE_SQL = ALERTS_CTE_SQL + """
SELECT ip, count(*) AS alerts, list_sort(list_distinct(list(familia))) AS families,
       count(DISTINCT id_cliente) AS clients, min(ts) AS first_seen, max(ts) AS last_seen
FROM alerts WHERE ip IS NOT NULL GROUP BY ip ORDER BY ip
"""

NEW_IPS_BY_DAY_SQL = ALERTS_CTE_SQL + """
, pairs AS (SELECT DISTINCT ip, fecha FROM alerts WHERE ip IS NOT NULL AND fecha IS NOT NULL),
firsts AS (SELECT fecha, count(*) AS new_ips FROM (SELECT ip, min(fecha) AS fecha FROM pairs GROUP BY ip) GROUP BY fecha),
active AS (SELECT fecha, count(*) AS active_ips FROM pairs GROUP BY fecha)
SELECT f.fecha, f.new_ips, a.active_ips FROM firsts f JOIN active a USING (fecha) ORDER BY fecha
"""

WEEK_OVER_WEEK_BY_FAMILY_SQL = ALERTS_CTE_SQL + """
, c AS (
    SELECT familia,
           count(*) FILTER (WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY AND ts < TIMESTAMP '{as_of}') AS tw,
           count(*) FILTER (WHERE ts >= TIMESTAMP '{as_of}' - INTERVAL 14 DAY
                            AND ts < TIMESTAMP '{as_of}' - INTERVAL 7 DAY) AS pw
    FROM alerts GROUP BY familia
)
SELECT f.familia, coalesce(tw, 0) AS this_week, coalesce(pw, 0) AS previous_week,
       coalesce(tw, 0) - coalesce(pw, 0) AS change,
       CASE WHEN coalesce(pw, 0) > 0 THEN coalesce(tw, 0) / pw END AS ratio
FROM (VALUES ('phishing'), ('fuerza_bruta'), ('dos'), ('ddos'), ('login_sospechoso')) f(familia)
LEFT JOIN c USING (familia) ORDER BY familia
"""

TOP_CLIENTS_SQL = ALERTS_CTE_SQL + """
SELECT id_cliente, alerts, families, CAST(row_number() OVER (ORDER BY alerts DESC, id_cliente) AS INTEGER) AS rank
FROM (
    SELECT id_cliente, count(*) AS alerts, list_sort(list_distinct(list(familia))) AS families
    FROM alerts WHERE id_cliente IS NOT NULL GROUP BY id_cliente
) ORDER BY alerts DESC, id_cliente LIMIT 10
"""

FUTURE_DATED_ALERTS_SQL = ALERTS_CTE_SQL + """
SELECT familia, fecha, count(*) AS alerts FROM alerts WHERE ts > TIMESTAMP '{as_of}' GROUP BY 1, 2 ORDER BY 1, 2
"""



def hot_source_share(alerts: DataFrame) -> DataFrame:
    """Per family and date: alerts, the busiest source address and its share of them.

    Floods from a single source show up as a share near 1. Ties go to the
    smallest address; alerts without an address count in `alerts` only, and a
    date whose alerts all lack an address has NULL `top_ip`. Counts per
    (family, date, address) are aggregated partially (a hot address collapses
    map-side) and the busiest address is picked with `min_by`, an aggregate,
    so no task ever holds all of one day's addresses.
    """
    per_ip = count_by(with_known_ip(alerts), "familia", "fecha", "ip", name="n")
    busiest = per_ip.groupBy("familia", "fecha").agg(
        F.min_by("ip", F.struct((-F.col("n")).alias("neg_n"), F.col("ip"))).alias("top_ip"),
        F.max("n").alias("top_ip_alerts"),
    )
    totals = count_by(alerts, "familia", "fecha", name="alerts").alias("t")
    busiest = busiest.alias("b")
    # Undated alerts form their own group, so the dates are matched NULL-safely.
    same_group = (F.col("t.familia") == F.col("b.familia")) & F.col("t.fecha").eqNullSafe(F.col("b.fecha"))
    return (
        totals.join(busiest, same_group, "left")
        .select(
            F.col("t.familia").alias("familia"),
            F.col("t.fecha").alias("fecha"),
            "alerts",
            "top_ip",
            F.coalesce("top_ip_alerts", F.lit(0)).cast("bigint").alias("top_ip_alerts"),
            (F.coalesce("top_ip_alerts", F.lit(0)) / F.col("alerts")).alias("top_share"),
        )
        .orderBy("familia", F.asc_nulls_last("fecha"))
    )


HOT_SOURCE_SHARE_SQL = ALERTS_CTE_SQL + """
, per_ip AS (
    SELECT familia, fecha, ip, count(*) AS n FROM alerts WHERE ip IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY familia, fecha ORDER BY n DESC, ip) AS r FROM per_ip
), totals AS (
    SELECT familia, fecha, count(*) AS alerts FROM alerts GROUP BY ALL
)
SELECT t.familia, t.fecha, t.alerts, r.ip AS top_ip, coalesce(r.n, 0) AS top_ip_alerts,
       coalesce(r.n, 0) / t.alerts AS top_share
FROM totals t LEFT JOIN ranked r
  ON r.familia = t.familia AND r.fecha IS NOT DISTINCT FROM t.fecha AND r.r = 1
ORDER BY 1, 2 NULLS LAST
"""
