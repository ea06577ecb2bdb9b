"""Table names, raw feed schemas and the canonical alert schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Family tag of each feed, in the order the dashboard stacks them.
FAMILIES = ("phishing", "fuerza_bruta", "dos", "ddos", "login_sospechoso")

# Table that holds each family's raw alerts.
FEED_TABLES = {
    "phishing": "alertas_phishing",
    "fuerza_bruta": "alertas_fuerza_bruta",
    "dos": "alertas_dos",
    "ddos": "alertas_ddos",
    "login_sospechoso": "alertas_login_sospechoso",
}

TYPES_TABLE = "tipos_ataques"

# Collector's log of each family's deliveries.
RECEIPT_TABLES = {family: f"recepcion_{family}" for family in FAMILIES}

# Raw column that carries the source country in each feed; phishing reports none
# (its codigo_pais column exists but the dashboard never reads it).
COUNTRY_COLUMN = {
    "phishing": None,
    "fuerza_bruta": "codigo_pais",
    "dos": "codigo_pais",
    "ddos": "codigo_pais",
    "login_sospechoso": "pais",
}

# Feeds that carry a source country, used by the geographic reports.
GEO_FAMILIES = ("fuerza_bruta", "dos", "ddos", "login_sospechoso")

# Default families of the two-feed reports.
TWO_FEED_FAMILIES = ("phishing", "login_sospechoso")


def raw_feed_schema(family: str) -> T.StructType:
    """Declared schema of one raw feed, as exported from the operational database."""
    country = "pais" if family == "login_sospechoso" else "codigo_pais"
    return T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("id_tipo", T.IntegerType()),
            T.StructField("fecha", T.DateType()),
            T.StructField("hora", T.StringType()),
            T.StructField("riesgo", T.StringType()),
            T.StructField("id_cliente", T.LongType()),
            T.StructField("ip", T.StringType()),
            T.StructField(country, T.StringType()),
            T.StructField("detalle", T.StringType()),
        ]
    )


TYPES_SCHEMA = T.StructType(
    [
        T.StructField("id_tipo", T.IntegerType()),
        T.StructField("descripcion", T.StringType()),
    ]
)

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("recibido", T.TimestampNTZType()),
    ]
)

# Canonical unified alert schema that every report reads.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("familia", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("id_tipo", T.IntegerType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("hora_us", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("riesgo", T.StringType()),
        T.StructField("id_cliente", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

ALERT_COLUMNS = tuple(f.name for f in ALERT_SCHEMA.fields)

# Raw landing layout shared by the database ingest and the repeated-row check:
# the feed columns with the country merged into one column and hora kept as text.
RAW_ALERT_COLUMNS = (
    "familia", "id", "id_tipo", "fecha", "hora", "riesgo",
    "id_cliente", "ip", "country", "detalle",
)
