"""Scanning the five raw feeds and conforming them into one alert DataFrame.

Each feed is read with its declared schema (no inference pass over file
footers). Conforming keeps `familia` a literal per branch, so a filter on the
family removes whole branches of the union, and column pruning reaches every
Parquet scan through the union.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.functions.instants import event_time, hora_to_micros
from alertscope.schema import (
    ALERT_COLUMNS,
    COUNTRY_COLUMN,
    FAMILIES,
    FEED_TABLES,
    RAW_ALERT_COLUMNS,
    RECEIPT_SCHEMA,
    RECEIPT_TABLES,
    TYPES_SCHEMA,
    TYPES_TABLE,
    raw_feed_schema,
)


def feed_path(location: str, table: str) -> str:
    """Path of one table under a data folder: `<location>/<table>.parquet` (file or folder)."""
    return f"{location.rstrip('/')}/{table}.parquet"


def read_raw_feed(spark: SparkSession, location: str, family: str) -> DataFrame:
    """Scan one feed as stored, with its declared schema."""
    if family not in FEED_TABLES:
        raise ValueError(f"unknown alert family {family!r}; expected one of {FAMILIES}")
    return spark.read.schema(raw_feed_schema(family)).parquet(feed_path(location, FEED_TABLES[family]))


def read_attack_types(spark: SparkSession, location: str) -> DataFrame:
    """Scan the attack-type dimension as stored."""
    return spark.read.schema(TYPES_SCHEMA).parquet(feed_path(location, TYPES_TABLE))


def read_receipts(spark: SparkSession, location: str, families: Iterable[str] = FAMILIES) -> DataFrame:
    """The collector's logs stacked: familia, id and received_at, one row per delivery of an alert."""
    logs = (spark.read.schema(RECEIPT_SCHEMA).parquet(feed_path(location, RECEIPT_TABLES[f])).withColumn("familia", F.lit(f)) for f in families)
    return reduce(DataFrame.unionByName, logs).select("familia", "id", F.col("recibido").alias("received_at"))


def _country(raw: DataFrame, family: str):
    column = COUNTRY_COLUMN[family]
    return F.lit(None).cast("string") if column is None else F.col(column)


def conform_feed(raw: DataFrame, family: str) -> DataFrame:
    """Project one raw feed onto the canonical alert columns.

    Values are copied unchanged (no trimming or re-casing); `hora` becomes
    `hora_us`, the instant `ts` is derived, and the country comes from
    `codigo_pais` or `pais` (phishing has none).
    """
    hora_us = hora_to_micros("hora")
    return raw.select(
        F.lit(family).alias("familia"),
        F.col("id"),
        F.col("id_tipo"),
        F.col("fecha"),
        hora_us.alias("hora_us"),
        event_time(F.col("fecha"), hora_us).alias("ts"),
        F.col("riesgo"),
        F.col("id_cliente"),
        F.col("ip"),
        _country(raw, family).alias("country"),
    )


def _stored_country(family: str):
    return F.col("pais" if family == "login_sospechoso" else "codigo_pais")


def conform_raw_feed(raw: DataFrame, family: str, stored_country: bool = False) -> DataFrame:
    """Project one raw feed onto the raw landing layout (hora kept as text).

    `country` is the dashboard's country (NULL for phishing) unless
    `stored_country` asks for the feed's own country column as stored, which
    phishing also has; row-equality checks need the latter.
    """
    country = _stored_country(family) if stored_country else _country(raw, family)
    return raw.select(
        F.lit(family).alias("familia"),
        "id", "id_tipo", "fecha", "hora", "riesgo", "id_cliente", "ip",
        country.alias("country"),
        "detalle",
    ).select(*RAW_ALERT_COLUMNS)


def union_alerts(feeds: Iterable[DataFrame]) -> DataFrame:
    """Stack conformed feeds; repeats stay (UNION ALL)."""
    return reduce(DataFrame.unionByName, list(feeds))


def read_alerts(
    spark: SparkSession, location: str, families: Iterable[str] = FAMILIES
) -> DataFrame:
    """The unified alert DataFrame over the chosen feeds (all five by default)."""
    conformed = [conform_feed(read_raw_feed(spark, location, f), f) for f in families]
    return union_alerts(conformed).select(*ALERT_COLUMNS)


def read_raw_feeds(
    spark: SparkSession, location: str, families: Iterable[str] = FAMILIES, stored_country: bool = False
) -> DataFrame:
    """All raw feed columns stacked, with `familia` and one merged `country` column.

    With `stored_country`, phishing rows keep their stored `codigo_pais`
    instead of the dashboard's NULL country.
    """
    return union_alerts(conform_raw_feed(read_raw_feed(spark, location, f), f, stored_country) for f in families)


# DuckDB statement of the unified alerts over the raw feed tables (registered
# as views under their table names); it is the independent statement of the
# conforming rules above that the tests compare the Spark plans against.
UNIFIED_ALERTS_SQL = """
WITH raw AS (
    SELECT 'phishing' AS familia, id, id_tipo, fecha, hora, riesgo, id_cliente, ip,
           CAST(NULL AS VARCHAR) AS country FROM alertas_phishing
    UNION ALL
    SELECT 'fuerza_bruta', id, id_tipo, fecha, hora, riesgo, id_cliente, ip, codigo_pais
    FROM alertas_fuerza_bruta
    UNION ALL
    SELECT 'dos', id, id_tipo, fecha, hora, riesgo, id_cliente, ip, codigo_pais FROM alertas_dos
    UNION ALL
    SELECT 'ddos', id, id_tipo, fecha, hora, riesgo, id_cliente, ip, codigo_pais FROM alertas_ddos
    UNION ALL
    SELECT 'login_sospechoso', id, id_tipo, fecha, hora, riesgo, id_cliente, ip, pais
    FROM alertas_login_sospechoso
), parsed AS (
    SELECT *,
           CAST(substr(hora, 1, 2) AS BIGINT) * 3600000000
         + CAST(substr(hora, 4, 2) AS BIGINT) * 60000000
         + CAST(substr(hora, 7, 2) AS BIGINT) * 1000000
         + CASE WHEN length(hora) > 8 THEN CAST(substr(hora, 10, 6) AS BIGINT) ELSE 0 END AS hora_us
    FROM raw
)
SELECT familia, id, id_tipo, fecha, hora_us,
       CAST(fecha AS TIMESTAMP) + to_microseconds(hora_us) AS ts,
       riesgo, id_cliente, ip, country
FROM parsed
"""

# Prefix that makes the unified alerts available as `alerts` to a DuckDB query.
ALERTS_CTE_SQL = "WITH alerts AS (" + UNIFIED_ALERTS_SQL + ")\n"

# DuckDB score of a raw label and label of a mean, as used by the report SQL.
RISK_SCORE_SQL = (
    "CASE WHEN upper(riesgo) = 'BAJO' THEN 1 WHEN upper(riesgo) = 'MEDIO' THEN 2 "
    "WHEN upper(riesgo) = 'ALTO' THEN 3 "
    "WHEN upper(riesgo) IN ('CRÍTICO', 'CRITICO', 'CRÍTICA', 'CRITICA') THEN 4 END"
)


def risk_label_sql(mean_sql: str) -> str:
    """DuckDB text of the risk label of a mean expression."""
    m = f"coalesce({mean_sql}, 0)"
    return (
        f"CASE WHEN {m} < 1.5 THEN 'BAJO' WHEN {m} < 2.5 THEN 'MEDIO' "
        f"WHEN {m} < 3.5 THEN 'ALTO' ELSE 'CRÍTICO' END"
    )
