"""An analysis-ready alert table: repeats removed, labels tidied, unusable rows set aside with the reason.

Clean and quarantined rows come from one pass over the feeds and one write,
as two partitions of one table, so readers of one never touch the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.functions.instants import HORA_PATTERN, event_time, hora_to_micros
from alertscope.functions.text import trimmed, without_accents
from alertscope.schema import COUNTRY_COLUMN, RAW_ALERT_COLUMNS
from alertscope.sources.tables import read_snapshot, write_snapshot

#: The columns of both kinds of row; ts and reason are filled for one kind each.
TABLE_SCHEMA = (
    "familia string, id bigint, id_tipo int, fecha date, hora string, ts timestamp_ntz, riesgo string, "
    "id_cliente bigint, ip string, country string, detalle string, reason string, state string"
)

#: Risk labels in the feminine, as "prioridad alta", and the labels that they stand for.
LABEL_OF = {
    "BAJO": "BAJO", "BAJA": "BAJO", "MEDIO": "MEDIO", "MEDIA": "MEDIO",
    "ALTO": "ALTO", "ALTA": "ALTO", "CRITICO": "CRÍTICO", "CRITICA": "CRÍTICO",
}


def tidy_risk(riesgo: Column | str) -> Column:
    """BAJO, MEDIO, ALTO or CRÍTICO, whatever the case, accents, gender and blanks around; NULL for other text."""
    plain = F.upper(without_accents(trimmed(riesgo)))
    return reduce(lambda found, label: found.when(plain == label, LABEL_OF[label]), LABEL_OF, F)


def sort_out(raw: DataFrame, types: DataFrame) -> DataFrame:
    """Each distinct row of the feeds, `clean` or `quarantined` by `state`.

    `raw` holds the feeds' stored columns (phishing's own country too).
    Clean rows have an id, a date, a time of day and a known type. Their
    labels, addresses and countries are tidied, and `ts` stands for date and
    time. Other rows stay as stored; `reason` lists what they lack.
    """
    known = types.where(F.col("id_tipo").isNotNull()).select("id_tipo").distinct().withColumn("known", F.lit(True))
    timed = F.coalesce(F.col("hora").rlike(HORA_PATTERN), F.lit(False))
    faults = {
        "no id": F.col("id").isNull(),
        "no date": F.col("fecha").isNull(),
        "no time": F.col("hora").isNull(),
        "malformed time": F.col("hora").isNotNull() & ~timed,
        "no type": F.col("id_tipo").isNull(),
        "unknown type": F.col("id_tipo").isNotNull() & F.col("known").isNull(),
    }
    reason = F.concat_ws(", ", *(F.when(fault, name) for name, fault in faults.items()))
    # Faulty times are left out before they are parsed, since parsing stops at them.
    ts = event_time("fecha", hora_to_micros(F.when(timed, F.col("hora"))))
    located = F.col("familia").isin([f for f, column in COUNTRY_COLUMN.items() if column])
    tidied = {
        "fecha": F.lit(None), "hora": F.lit(None), "ts": ts, "riesgo": tidy_risk("riesgo"), "ip": F.lower(trimmed("ip")),
        "country": F.when(located, F.upper(trimmed("country"))),
    }
    rows = raw.select(*RAW_ALERT_COLUMNS).distinct().join(known, "id_tipo", "left").withColumn("reason", F.nullif(reason, F.lit("")))
    usable = F.col("reason").isNull()
    stored = rows.withColumn("ts", F.lit(None).cast("timestamp_ntz"))
    sorted_out = stored.withColumns({name: F.when(usable, tidy).otherwise(F.col(name)) for name, tidy in tidied.items()})
    state = F.when(usable, "clean").otherwise("quarantined").alias("state")
    return sorted_out.select("familia", "id", "id_tipo", "fecha", "hora", "ts", "riesgo", "id_cliente", "ip", "country", "detalle", "reason", state)


def write_clean_alerts(raw: DataFrame, types: DataFrame, table: str) -> str:
    """Write both kinds of row as a new snapshot of `table`; returns the snapshot's folder."""
    return write_snapshot(sort_out(raw, types), table, partition_by=("state",))


def read_clean_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The newest clean alerts: familia, id, id_tipo, ts, riesgo, id_cliente, ip, country, detalle."""
    rows = read_snapshot(spark, table, TABLE_SCHEMA).where("state = 'clean'")
    return rows.select("familia", "id", "id_tipo", "ts", "riesgo", "id_cliente", "ip", "country", "detalle")


def read_quarantined_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The rows set aside from the newest clean alerts, as stored, and the reason."""
    return read_snapshot(spark, table, TABLE_SCHEMA).where("state = 'quarantined'").select(*RAW_ALERT_COLUMNS, "reason")


# The clean alerts.
CLEAN_ALERTS_SQL = """
WITH raw AS (
    SELECT DISTINCT 'phishing' AS familia, *, NULL AS place FROM alertas_phishing
    UNION ALL SELECT DISTINCT 'fuerza_bruta', *, codigo_pais FROM alertas_fuerza_bruta
    UNION ALL SELECT DISTINCT 'dos', *, codigo_pais FROM alertas_dos
    UNION ALL SELECT DISTINCT 'ddos', *, codigo_pais FROM alertas_ddos
    UNION ALL SELECT DISTINCT 'login_sospechoso', *, pais FROM alertas_login_sospechoso
), labelled AS (
    SELECT *, upper(strip_accents(trim(riesgo, E' \\t\\n\\r'))) AS label FROM raw
)
SELECT familia, id, id_tipo,
       CAST(fecha AS TIMESTAMP) + to_microseconds(CAST(substr(hora, 1, 2) AS BIGINT) * 3600000000
         + CAST(substr(hora, 4, 2) AS BIGINT) * 60000000 + CAST(CAST(substr(hora, 7) AS DOUBLE) * 1000000 AS BIGINT)) AS ts,
       CASE WHEN label IN ('BAJO', 'BAJA') THEN 'BAJO' WHEN label IN ('MEDIO', 'MEDIA') THEN 'MEDIO'
            WHEN label IN ('ALTO', 'ALTA') THEN 'ALTO' WHEN label IN ('CRITICO', 'CRITICA') THEN 'CRÍTICO' END AS riesgo,
       id_cliente, nullif(lower(trim(ip, E' \\t\\n\\r')), '') AS ip, nullif(upper(trim(place, E' \\t\\n\\r')), '') AS country, detalle
FROM labelled
WHERE id IS NOT NULL AND fecha IS NOT NULL AND hora IS NOT NULL AND id_tipo IN (SELECT id_tipo FROM tipos_ataques)
"""
