"""Dashboard refresh: all eight live reports from one pass over the alerts.

The eight reports group the same alerts by type, hour, date, country, address
and customer, plus a grand total. Instead of eight jobs (and the four KPI
statements) each scanning every feed, one aggregation computes every grouping
in a single scan, with the rolling-window counts as conditional aggregates.
That summary is a few rows per type, hour, date, country, address and
customer; it is kept for the eight small report derivations and each report is
written as JSON records for the front end.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.functions import date_label, hour_label, hour_of_day, risk_label, risk_score, rolling_cutoff
from alertscope.operators import top_k
from alertscope.sources.sinks import report_records, write_json_records

# Report names in the order the dashboard shows them.
LIVE_REPORTS = (
    "attacks_by_type",
    "attacks_by_hour",
    "attacks_by_day",
    "attacks_by_country",
    "kpis",
    "attacks_last_7_days",
    "attacks_last_24h",
    "top_ips",
)

_KEYS = ("id_tipo", "hour", "fecha", "country", "ip", "id_cliente")


def dashboard_summary(alerts: DataFrame, as_of=None) -> DataFrame:
    """One row per type, hour, date, country, address, customer and one total row.

    Columns: `grp` (which grouping the row belongs to), the six keys, `n` (all
    alerts), `n_24h` and `n_7d` (alerts at or after the rolling cutoffs),
    `score_sum` and `scored`.
    """
    base = alerts.select(
        "id_tipo",
        hour_of_day("hora_us").alias("hour"),
        "fecha",
        "country",
        "ip",
        "id_cliente",
        (F.col("ts") >= rolling_cutoff(as_of, dt.timedelta(days=1))).alias("in_24h"),
        (F.col("ts") >= rolling_cutoff(as_of, dt.timedelta(days=7))).alias("in_7d"),
        risk_score("riesgo").alias("score"),
    )
    # Spark doesn't recognise kept grouping sets when they are used a second time, and would count again for each report.
    each = base.withColumn("grp", F.explode(F.array(*map(F.lit, (*_KEYS, "total")))))
    return each.groupBy("grp", *[F.when(F.col("grp") == k, F.col(k)).alias(k) for k in _KEYS]).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("in_24h")).alias("n_24h"),
        F.count_if(F.col("in_7d")).alias("n_7d"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored"),
    )


def _part(summary: DataFrame, grp: str) -> DataFrame:
    return summary.where(F.col("grp") == grp)


def reports_from_summary(summary: DataFrame, types: DataFrame) -> dict[str, tuple[DataFrame, list]]:
    """Each live report, with its display order, derived from the summary."""
    dim = types.select("id_tipo", "descripcion").where(F.col("id_tipo").isNotNull())
    by_type = (
        _part(summary, "id_tipo").where(F.col("id_tipo").isNotNull()).join(dim, "id_tipo")
        .groupBy(F.col("descripcion").alias("name")).agg(F.sum("n").cast("bigint").alias("value"))
    )
    hours = _part(summary, "hour").where(F.col("hour").isNotNull())
    days = _part(summary, "fecha")
    total = _part(summary, "total")
    clients = _part(summary, "id_cliente").where(F.col("id_cliente").isNotNull()).agg(
        F.count(F.lit(1)).alias("clientes_afectados")
    )
    # Without any alert there is no total in the summary; the aggregate still gives one row.
    totals = total.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "n_24h", "score_sum", "scored")))
    kpis = totals.crossJoin(clients).select(
        F.col("n").alias("total_alertas"),
        F.col("n_24h").alias("ultimas_24h"),
        risk_label(F.try_divide("score_sum", "scored")).alias("nivel_riesgo"),
        "clientes_afectados",
    )
    ips = _part(summary, "ip").where(F.col("ip").isNotNull()).select("ip", F.col("n").alias("count"))
    return {
        "attacks_by_type": (by_type, [F.desc("value"), F.asc_nulls_last("name")]),
        "attacks_by_hour": (hours.select("hour", F.col("n").alias("count")), [F.asc("hour")]),
        "attacks_by_day": (
            days.select(date_label("fecha").alias("date"), F.col("n").alias("count"), "fecha"),
            [F.asc_nulls_last("fecha")],
        ),
        "attacks_by_country": (
            _part(summary, "country").where(F.col("country").isNotNull()).select("country", F.col("n").alias("count")),
            [F.desc("count"), F.asc("country")],
        ),
        "kpis": (kpis, [F.lit(1)]),
        "attacks_last_7_days": (
            days.where(F.col("n_7d") > 0).select(
                F.col("fecha").cast("string").alias("fecha"), F.col("n_7d").alias("total")
            ),
            [F.asc("fecha")],
        ),
        "attacks_last_24h": (
            hours.where(F.col("n_24h") > 0).select(hour_label("hour").alias("hora"), F.col("n_24h").alias("total")),
            [F.asc("hora")],
        ),
        "top_ips": (top_k(ips, "ip", 10), [F.desc("count"), F.asc("ip")]),
    }


def dashboard_records(alerts: DataFrame, types: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """(records, summary): the (`report`, `pos`, `record`) rows of all eight reports.

    The caller owns the returned persisted summary and unpersists it when done.
    """
    summary = dashboard_summary(alerts, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    records = None
    for name, (report, order) in reports_from_summary(summary, types).items():
        columns = [c for c in report.columns if c != "fecha"] if name == "attacks_by_day" else None
        part = report_records(name, report, order, columns)
        records = part if records is None else records.unionByName(part)
    return records, summary


def refresh_dashboard(alerts: DataFrame, types: DataFrame, output: str, as_of=None) -> DataFrame:
    """Write each live report as JSON records under `<output>/<report>/`; return all records.

    All reports share one `as_of` and one scan of the feeds.
    """
    records, summary = dashboard_records(alerts, types, as_of)
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    for name in LIVE_REPORTS:
        write_json_records(records.where(F.col("report") == name), f"{output.rstrip('/')}/{name}")
    summary.unpersist()
    return records
