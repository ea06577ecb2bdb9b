"""Data-quality checks over the raw feeds and the type dimension.

The feeds arrive uncleaned: NULLs in every column, re-delivered exact
repeats, orphan type ids, risk labels outside the scale. These checks count
and list what changes how the dashboard counts alerts; none of them drops
or alters an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.functions import risk_score, risk_upper
from alertscope.operators import broadcast_if_small, count_by, with_known_ip
from alertscope.schema import FAMILIES, RAW_ALERT_COLUMNS
from alertscope.sources.feeds import ALERTS_CTE_SQL, RISK_SCORE_SQL

RAW_ROW = list(RAW_ALERT_COLUMNS)


def row_groups(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (NULLs equal to NULLs) with their number of copies.

    `raw` carries every stored column of the feeds (read with
    `stored_country=True`, so phishing's own country column takes part).

    This is the one shuffle of whole rows the checks need; partial
    aggregation merges repeats inside each task before it.
    """
    return raw.groupBy(*RAW_ROW).agg(F.count(F.lit(1)).alias("copies"))


def _type_ids(types: DataFrame) -> DataFrame:
    return broadcast_if_small(types.where(F.col("id_tipo").isNotNull()).select("id_tipo").distinct())


def feed_quality_report(raw: DataFrame, types: DataFrame) -> DataFrame:
    """Per family (all five): rows and the count of each defect kind.

    `raw` holds the stored feed columns (`read_raw_feeds(..., stored_country=True)`);
    phishing reports no country to the dashboard, so all its rows count as
    NULL country. Every figure is a copy-weighted sum over the distinct raw rows, so one
    pass yields both the defect counts and the repeated-row count.
    """
    groups = row_groups(raw)
    known = _type_ids(types).select("id_tipo", F.lit(True).alias("known_type"))
    flagged = groups.join(known, "id_tipo", "left")
    c = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("bigint")

    per_family = flagged.groupBy("familia").agg(
        F.sum(c).cast("bigint").alias("rows"),
        weighted(F.col("id").isNull()).alias("null_id"),
        weighted(F.col("id_tipo").isNull()).alias("null_type"),
        weighted(F.col("fecha").isNull()).alias("null_fecha"),
        weighted(F.col("hora").isNull()).alias("null_hora"),
        weighted(F.col("id_tipo").isNotNull() & F.col("known_type").isNull()).alias("orphan_type"),
        weighted(F.col("fecha").isNull() | F.col("hora").isNull()).alias("null_instant"),
        weighted(risk_score("riesgo").isNull()).alias("unscored"),
        weighted(F.col("ip").isNull()).alias("null_ip"),
        weighted(F.col("ip") == "").alias("empty_ip"),
        weighted(F.col("country").isNull() | (F.col("familia") == "phishing")).alias("null_country"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )
    families = raw.sparkSession.createDataFrame([(f,) for f in FAMILIES], "familia string")
    metrics = [f for f in per_family.columns if f != "familia"]
    return (
        families.join(F.broadcast(per_family), "familia", "left")
        .select("familia", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])
        .orderBy("familia")
    )


def repeated_alert_rows(raw: DataFrame) -> DataFrame:
    """Groups of two or more identical rows within a feed, with their number of copies (unordered)."""
    return row_groups(raw).where(F.col("copies") >= 2)


def conflicting_alert_ids(raw: DataFrame) -> DataFrame:
    """Non-NULL ids used by differing rows within one feed: rows and distinct versions (unordered)."""
    versions = row_groups(raw.where(F.col("id").isNotNull()))
    return (
        versions.groupBy("familia", "id")
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def orphan_type_alerts(alerts: DataFrame, types: DataFrame) -> DataFrame:
    """Alerts whose type is NULL or missing from the dimension, per family and type id."""
    per_type = count_by(alerts, "familia", "id_tipo", name="alerts")
    return (
        per_type.join(_type_ids(types), "id_tipo", "left_anti")
        .select("familia", "id_tipo", "alerts")
        .orderBy("familia", F.asc_nulls_first("id_tipo"))
    )


def unused_attack_types(alerts: DataFrame, types: DataFrame) -> DataFrame:
    """Dimension rows whose type id no alert uses."""
    used = alerts.where(F.col("id_tipo").isNotNull()).select("id_tipo").distinct()
    return types.join(used, "id_tipo", "left_anti").select("id_tipo", "descripcion").orderBy("id_tipo")


def type_description_collisions(types: DataFrame) -> DataFrame:
    """Descriptions (NULL one group) held by two or more type ids, with those ids sorted."""
    return (
        types.groupBy("descripcion")
        .agg(F.array_sort(F.collect_list("id_tipo")).alias("id_tipos"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("descripcion", "id_tipos")
        .orderBy(F.asc_nulls_last("descripcion"))
    )


def risk_label_distribution(alerts: DataFrame) -> DataFrame:
    """Alerts per upper-cased risk label (NULL one row) with the score it earns."""
    return (
        alerts.groupBy(risk_upper("riesgo").alias("risk_upper"))
        .agg(F.count(F.lit(1)).alias("alerts"))
        .select("risk_upper", risk_score("risk_upper").alias("score"), "alerts")
        .orderBy(F.desc("alerts"), F.asc_nulls_last("risk_upper"))
    )


def unscored_risk_labels(alerts: DataFrame) -> DataFrame:
    """Raw label spellings the score ignores (NULL included), per family."""
    return (
        count_by(alerts.where(risk_score("riesgo").isNull()), "familia", "riesgo", name="alerts")
        .orderBy("familia", F.desc("alerts"), F.asc_nulls_first("riesgo"))
    )


def multi_family_ips(alerts: DataFrame) -> DataFrame:
    """Addresses seen in two or more families, with those families and their total alerts (unordered)."""
    return (
        with_known_ip(alerts)
        .groupBy("ip")
        .agg(F.array_sort(F.collect_set("familia")).alias("families"), F.count(F.lit(1)).alias("alerts"))
        .where(F.size("families") >= 2)
    )


# DuckDB statement of the raw feeds stacked with one merged country column
# (the dashboard's country: NULL for phishing).
RAW_FEEDS_CTE_SQL = """
WITH raw AS (
    SELECT 'phishing' AS familia, id, id_tipo, fecha, hora, riesgo, id_cliente, ip,
           CAST(NULL AS VARCHAR) AS country, detalle FROM alertas_phishing
    UNION ALL SELECT 'fuerza_bruta', id, id_tipo, fecha, hora, riesgo, id_cliente, ip, codigo_pais, detalle
    FROM alertas_fuerza_bruta
    UNION ALL SELECT 'dos', id, id_tipo, fecha, hora, riesgo, id_cliente, ip, codigo_pais, detalle FROM alertas_dos
    UNION ALL SELECT 'ddos', id, id_tipo, fecha, hora, riesgo, id_cliente, ip, codigo_pais, detalle FROM alertas_ddos
    UNION ALL SELECT 'login_sospechoso', id, id_tipo, fecha, hora, riesgo, id_cliente, ip, pais, detalle
    FROM alertas_login_sospechoso
)
"""

# The same with every feed's stored country column (phishing's codigo_pais too).
STORED_FEEDS_CTE_SQL = RAW_FEEDS_CTE_SQL.replace(
    "CAST(NULL AS VARCHAR) AS country, detalle FROM alertas_phishing",
    "codigo_pais AS country, detalle FROM alertas_phishing",
)

_ALL_RAW = "familia, id, id_tipo, fecha, hora, riesgo, id_cliente, ip, country, detalle"

FEED_QUALITY_REPORT_SQL = STORED_FEEDS_CTE_SQL + """
, stats AS (
    SELECT familia, count(*) AS rows,
        count(*) FILTER (WHERE id IS NULL) AS null_id,
        count(*) FILTER (WHERE id_tipo IS NULL) AS null_type,
        count(*) FILTER (WHERE fecha IS NULL) AS null_fecha,
        count(*) FILTER (WHERE hora IS NULL) AS null_hora,
        count(*) FILTER (WHERE id_tipo IS NOT NULL AND id_tipo NOT IN (SELECT id_tipo FROM tipos_ataques)) AS orphan_type,
        count(*) FILTER (WHERE fecha IS NULL OR hora IS NULL) AS null_instant,
        count(*) FILTER (WHERE (""" + RISK_SCORE_SQL + """) IS NULL) AS unscored,
        count(*) FILTER (WHERE ip IS NULL) AS null_ip,
        count(*) FILTER (WHERE ip = '') AS empty_ip,
        count(*) FILTER (WHERE country IS NULL OR familia = 'phishing') AS null_country
    FROM raw GROUP BY familia
), distinct_rows AS (
    SELECT familia, count(*) AS n FROM (SELECT DISTINCT """ + _ALL_RAW + """ FROM raw) GROUP BY familia
)
SELECT s.*, s.rows - d.n AS repeated_rows FROM stats s JOIN distinct_rows d USING (familia) ORDER BY familia
"""

REPEATED_ALERT_ROWS_SQL = STORED_FEEDS_CTE_SQL + """
SELECT """ + _ALL_RAW + """, count(*) AS copies FROM raw
GROUP BY ALL HAVING count(*) >= 2 ORDER BY familia, id
"""

CONFLICTING_ALERT_IDS_SQL = STORED_FEEDS_CTE_SQL + """
SELECT familia, id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions FROM (
    SELECT """ + _ALL_RAW + """, count(*) AS copies FROM raw WHERE id IS NOT NULL GROUP BY ALL
) GROUP BY familia, id HAVING count(*) > 1 ORDER BY familia, id
"""

ORPHAN_TYPE_ALERTS_SQL = ALERTS_CTE_SQL + """
SELECT familia, id_tipo, count(*) AS alerts FROM alerts
WHERE id_tipo IS NULL OR id_tipo NOT IN (SELECT id_tipo FROM tipos_ataques)
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

UNUSED_ATTACK_TYPES_SQL = ALERTS_CTE_SQL + """
SELECT id_tipo, descripcion FROM tipos_ataques
WHERE id_tipo NOT IN (SELECT id_tipo FROM alerts WHERE id_tipo IS NOT NULL) ORDER BY id_tipo
"""

TYPE_DESCRIPTION_COLLISIONS_SQL = """
SELECT descripcion, list_sort(list(id_tipo)) AS id_tipos FROM tipos_ataques
GROUP BY descripcion HAVING count(*) >= 2 ORDER BY descripcion NULLS LAST
"""

RISK_LABEL_DISTRIBUTION_SQL = ALERTS_CTE_SQL + """
SELECT upper(riesgo) AS risk_upper, min(""" + RISK_SCORE_SQL + """) AS score, count(*) AS alerts
FROM alerts GROUP BY upper(riesgo) ORDER BY alerts DESC, risk_upper NULLS LAST
"""

UNSCORED_RISK_LABELS_SQL = ALERTS_CTE_SQL + """
SELECT familia, riesgo, count(*) AS alerts FROM alerts WHERE (""" + RISK_SCORE_SQL + """) IS NULL
GROUP BY 1, 2 ORDER BY familia, alerts DESC, riesgo NULLS FIRST
"""

MULTI_FAMILY_IPS_SQL = ALERTS_CTE_SQL + """
SELECT ip, list_sort(list_distinct(list(familia))) AS families, count(*) AS alerts FROM alerts
WHERE ip IS NOT NULL GROUP BY ip HAVING count(DISTINCT familia) >= 2 ORDER BY alerts DESC, ip
"""
