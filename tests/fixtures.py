"""Small hand-made feeds with hand-worked expected reports.

All rows are made up for the tests. Each row is (familia, id, id_tipo, fecha,
hora, riesgo, id_cliente, ip, country); the country goes to `pais` for
suspicious logins and to `codigo_pais` elsewhere.
"""

from __future__ import annotations

import datetime as dt
import os

from alertscope.schema import FEED_TABLES, TYPES_SCHEMA, TYPES_TABLE, raw_feed_schema

D = dt.date

TYPES = [
    (1, "Phishing"),
    (2, "Fuerza Bruta"),
    (3, "DoS"),
    (4, "DDoS"),
    (5, "Login Sospechoso"),
    (6, "Phishing"),
    (7, "Malware"),
]

GOLDEN_AS_OF = "2024-03-10 12:30:00"

GOLDEN_ROWS = [
    ("phishing", 1, 1, D(2024, 3, 10), "12:10:00", "bajo", 1, "192.0.2.1", "ES"),
    ("phishing", 2, 1, D(2024, 3, 9), "12:30:00", "MEDIO", 1, "192.0.2.1", None),
    ("phishing", 3, 6, D(2024, 3, 3), "00:00:00", "Alto", 2, None, None),
    ("fuerza_bruta", 1, 2, D(2024, 3, 9), "12:29:59.999999", "crítico", 2, "192.0.2.2", "ES"),
    ("fuerza_bruta", 2, 2, D(2024, 3, 3), "12:30:00", "CRITICO", 3, "192.0.2.2", "ES"),
    ("dos", 1, 3, D(2024, 3, 3), "12:29:59", "Crítica", None, "192.0.2.3", "es"),
    ("dos", 2, 99, D(2024, 3, 11), "05:00:00", "critica", 4, "192.0.2.1", "FR"),
    ("ddos", 1, 4, None, "23:59:59", " ALTO", 4, "", ""),
    ("ddos", 2, None, D(2024, 3, 10), None, "ALTA", 5, "192.0.2.3", None),
    ("login_sospechoso", 1, 5, D(2024, 3, 10), "00:00:00", None, 1, "192.0.2.1", "España"),
    ("login_sospechoso", 2, 5, D(2024, 2, 29), "09:15:00", "bajo", 6, "2001:db8::1", "ES"),
    ("login_sospechoso", 2, 5, D(2024, 2, 29), "09:15:00", "bajo", 6, "2001:db8::1", "ES"),
]

# Expected reports at GOLDEN_AS_OF, in report order (ties by key ascending).
GOLDEN_EXPECTED = {
    "attacks_by_type": [("Login Sospechoso", 3), ("Phishing", 3), ("Fuerza Bruta", 2), ("DDoS", 1), ("DoS", 1)],
    "attacks_by_hour": [(0, 2), (5, 1), (9, 2), (12, 5), (23, 1)],
    "attacks_by_day": [
        ("2024-02-29", 2), ("2024-03-03", 3), ("2024-03-09", 2), ("2024-03-10", 3), ("2024-03-11", 1), ("None", 1),
    ],
    "attacks_by_country": [("ES", 4), ("", 1), ("España", 1), ("FR", 1), ("es", 1)],
    "kpis": [(12, 4, "ALTO", 6)],
    "attacks_last_7_days": [("2024-03-03", 1), ("2024-03-09", 2), ("2024-03-10", 2), ("2024-03-11", 1)],
    "attacks_last_24h": [("00:00", 1), ("05:00", 1), ("12:00", 2)],
    "top_ips": [("192.0.2.1", 4), ("192.0.2.2", 2), ("192.0.2.3", 2), ("2001:db8::1", 2), ("", 1)],
    "attacks_by_family": [("Phishing", 3), ("DDoS", 0), ("Fuerza Bruta", 0), ("Login Sospechoso", 3)],
    "attacks_calendar_week": [("2024-03-03", 1), ("2024-03-09", 1), ("2024-03-10", 2)],
    "attacks_by_timestamp_hour": [(0, 2), (9, 2), (12, 2)],
    "kpis_basic": [(6, 3)],
    "kpis_basic_by_date": [(6, 2)],
}


def write_feeds(spark, folder: str, rows, types=TYPES) -> str:
    """Write rows as the five raw feed tables plus the type table under `folder`."""
    os.makedirs(folder, exist_ok=True)
    for family, table in FEED_TABLES.items():
        feed = [r[1:] + (None,) for r in rows if r[0] == family]
        spark.createDataFrame(feed, raw_feed_schema(family)).coalesce(1).write.parquet(
            os.path.join(folder, f"{table}.parquet")
        )
    spark.createDataFrame(types, TYPES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"{TYPES_TABLE}.parquet"))
    return folder
