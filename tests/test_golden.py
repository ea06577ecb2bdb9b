"""Hand-worked results on a twelve-row fixture, compared in report order."""

from __future__ import annotations

import os

import pytest

from alertscope.plans import jobs
from tests.conftest import rows_of
from tests.fixtures import GOLDEN_AS_OF, GOLDEN_EXPECTED, GOLDEN_ROWS, write_feeds

TIMED = {"kpis", "attacks_last_7_days", "attacks_last_24h", "attacks_calendar_week", "kpis_basic", "kpis_basic_by_date"}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN_ROWS)


@pytest.mark.parametrize("name", sorted(GOLDEN_EXPECTED))
def test_golden_report(spark, golden, name):
    kwargs = {"as_of": GOLDEN_AS_OF} if name in TIMED else {}
    assert rows_of(getattr(jobs, name)(spark, golden, **kwargs)) == GOLDEN_EXPECTED[name]


def test_kpi_components_match_the_record(spark, golden):
    total = rows_of(jobs.kpi_total_alerts(spark, golden))
    last = rows_of(jobs.kpi_last_24h(spark, golden, as_of=GOLDEN_AS_OF))
    level = rows_of(jobs.kpi_risk_level(spark, golden))
    clients = rows_of(jobs.kpi_affected_clients(spark, golden))
    assert [(total[0][0], last[0][0], level[0][0], clients[0][0])] == GOLDEN_EXPECTED["kpis"]


def test_conformed_feed_keeps_rows_and_derives_time(spark, golden):
    rows = rows_of(jobs.conformed_feed(spark, golden, "fuerza_bruta").orderBy("id"))
    assert [r[4] for r in rows] == [12 * 3_600_000_000 + 29 * 60_000_000 + 59_999_999, 12 * 3_600_000_000 + 30 * 60_000_000]
    assert [r[-1] for r in rows] == ["ES", "ES"]
    phishing = rows_of(jobs.conformed_feed(spark, golden, "phishing"))
    assert all(r[-1] is None for r in phishing)


def test_feed_quality_report_on_fixture(spark, golden):
    report = {r[0]: r[1:] for r in rows_of(jobs.feed_quality_report(spark, golden))}
    # rows, null_id, null_type, null_fecha, null_hora, orphan, null_instant, unscored, null_ip, empty_ip,
    # null_country, repeated_rows
    assert report["login_sospechoso"] == (3, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 1)
    assert report["ddos"] == (2, 0, 1, 1, 1, 0, 2, 2, 0, 1, 1, 0)
    assert report["dos"][5] == 1
    assert report["phishing"][10] == 3
    assert os.path.basename(golden).startswith("golden")
