"""Boundary behaviour: empty feeds, score thresholds, odd spellings and times."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from alertscope.functions import hora_to_micros, risk_label, risk_score
from alertscope.plans import jobs
from tests.conftest import rows_of
from tests.fixtures import TYPES, write_feeds

D = dt.date(2024, 3, 10)
AS_OF = "2024-03-10 12:30:00"


def _row(family, i, riesgo="bajo", hora="10:00:00", ip=None, id_tipo=1, fecha=D, client=1, country=None):
    return (family, i, id_tipo, fecha, hora, riesgo, client, ip, country)


def test_empty_feeds(spark, tmp_path):
    loc = write_feeds(spark, str(tmp_path / "empty"), [])
    for name in ("attacks_by_type", "attacks_by_hour", "attacks_by_day", "attacks_by_country", "top_ips"):
        assert rows_of(getattr(jobs, name)(spark, loc)) == []
    assert rows_of(jobs.kpis(spark, loc, AS_OF)) == [(0, 0, "BAJO", 0)]
    assert rows_of(jobs.attacks_by_family(spark, loc)) == [
        ("Phishing", 0), ("DDoS", 0), ("Fuerza Bruta", 0), ("Login Sospechoso", 0)
    ]
    assert rows_of(jobs.kpis_basic(spark, loc, AS_OF)) == [(0, 0)]
    assert rows_of(jobs.kpi_last_24h(spark, loc, AS_OF)) == [(0,)]
    assert rows_of(jobs.approx_affected_clients(spark, loc)) == [(0.0,)]
    assert rows_of(jobs.mean_risk_score(spark, loc)) == [("all", 0, 0, None)]
    refreshed = rows_of(jobs.dashboard_refresh(spark, loc, AS_OF))
    assert [(r[0], r[1], json.loads(r[2])) for r in refreshed] == [
        ("kpis", 1, {"total_alertas": 0, "ultimas_24h": 0, "nivel_riesgo": "BAJO", "clientes_afectados": 0})
    ]
    wow = rows_of(jobs.week_over_week_by_family(spark, loc, AS_OF))
    assert len(wow) == 5 and all(r[1:] == (0, 0, 0, None) for r in wow)


@pytest.mark.parametrize(
    "labels,expected",
    [
        (["bajo", "medio"], "MEDIO"),
        (["medio", "alto"], "ALTO"),
        (["alto", "crítico"], "CRÍTICO"),
        ([None, "desconocido", "ALTA", " ALTO"], "BAJO"),
        (["bajo", "bajo", "bajo", "ALTO"], "MEDIO"),
    ],
)
def test_risk_level_thresholds(spark, labels, expected):
    df = spark.createDataFrame([(x,) for x in labels], "riesgo string")
    got = df.agg(F.avg(risk_score("riesgo")).alias("m")).select(risk_label("m")).first()[0]
    assert got == expected


def test_score_spellings(spark):
    # "crítico" written with a plain i followed by a combining acute accent (U+0301).
    decomposed = "crítico"
    labels = ["CRÍTICO", "crítico", "Crítica", "critica", "CRITICO", "Medio", "BAJO", "alto", decomposed, "ALTA",
              "Media", "baja", "", " ALTO", "bajo\t", None]
    df = spark.createDataFrame([(x,) for x in labels], "riesgo string")
    got = [r[0] for r in df.select(risk_score("riesgo")).collect()]
    assert got == [4, 4, 4, 4, 4, 2, 1, 3, None, None, None, None, None, None, None, None]


def test_hora_parsing(spark):
    df = spark.createDataFrame([("00:00:00",), ("23:59:59.999999",), ("24:00:00",), ("12:30:05",), (None,)], "hora string")
    got = [r[0] for r in df.select(hora_to_micros("hora")).collect()]
    assert got == [0, 86_399_999_999, 86_400_000_000, 45_005_000_000, None]


@pytest.mark.parametrize("bad", ["25:00:00", "12:60:00", "1:00:00", "12:00", "12:00:00.5", "24:00:01", "ab:cd:ef", " 12:00:00"])
def test_malformed_hora_fails_the_job(spark, bad):
    df = spark.createDataFrame([("10:00:00",), (bad,)], "hora string")
    with pytest.raises(Exception, match="malformed hora"):
        df.select(hora_to_micros("hora").alias("h")).collect()


def test_end_of_day_time(spark, tmp_path):
    rows = [_row("ddos", 1, hora="24:00:00", fecha=dt.date(2024, 3, 9))]
    loc = write_feeds(spark, str(tmp_path / "midnight"), rows)
    assert rows_of(jobs.attacks_by_hour(spark, loc)) == [(24, 1)]
    assert rows_of(jobs.attacks_by_timestamp_hour(spark, loc, families=("ddos",))) == [(0, 1)]
    assert rows_of(jobs.attacks_last_24h(spark, loc, AS_OF)) == [("24:00", 1)]
    assert rows_of(jobs.attacks_last_7_days(spark, loc, AS_OF)) == [("2024-03-09", 1)]
    scored = rows_of(jobs.scored_alerts(spark, loc))
    assert scored[0][5] == dt.datetime(2024, 3, 10, 0, 0)


def test_repeated_dimension_key_and_null_description(spark, tmp_path):
    types = TYPES + [(2, "Fuerza Bruta"), (8, None)]
    rows = [_row("fuerza_bruta", 1, id_tipo=2), _row("ddos", 1, id_tipo=8), _row("ddos", 2, id_tipo=8)]
    loc = write_feeds(spark, str(tmp_path / "dims"), rows, types)
    assert rows_of(jobs.attacks_by_type(spark, loc)) == [("Fuerza Bruta", 2), (None, 2)]
    assert len(rows_of(jobs.alerts_with_type(spark, loc))) == 4


def test_top_ips_cut_ties_by_address(spark, tmp_path):
    rows = [_row("ddos", i, ip=f"10.0.0.{i:02d}") for i in range(12)]
    loc = write_feeds(spark, str(tmp_path / "ties"), rows)
    got = rows_of(jobs.top_ips(spark, loc))
    assert got == [(f"10.0.0.{i:02d}", 1) for i in range(10)]


def test_multi_family_and_collisions(spark, tmp_path):
    rows = [_row("ddos", 1, ip="a"), _row("dos", 1, ip="a"), _row("dos", 2, ip="b"), _row("ddos", 2, ip="")]
    loc = write_feeds(spark, str(tmp_path / "multi"), rows)
    assert rows_of(jobs.multi_family_ips(spark, loc)) == [("a", ("ddos", "dos"), 2)]
    assert rows_of(jobs.type_description_collisions(spark, loc)) == [("Phishing", (1, 6))]
    unused = [r[0] for r in rows_of(jobs.unused_attack_types(spark, loc))]
    assert unused == [2, 3, 4, 5, 6, 7]
