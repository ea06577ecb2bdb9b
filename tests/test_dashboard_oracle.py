"""The live dashboard reports against their DuckDB statements, in order."""

from __future__ import annotations

import pytest

from alertscope.plans import dashboard, jobs
from tests.conftest import AS_OF, assert_same_rows, data_dir, rows_of, run_duckdb

CASES = [
    ("attacks_by_type", lambda s, loc: jobs.attacks_by_type(s, loc), dashboard.ATTACKS_BY_TYPE_SQL),
    ("attacks_by_hour", lambda s, loc: jobs.attacks_by_hour(s, loc), dashboard.ATTACKS_BY_HOUR_SQL),
    ("attacks_by_day", lambda s, loc: jobs.attacks_by_day(s, loc), dashboard.ATTACKS_BY_DAY_SQL),
    ("attacks_by_country", lambda s, loc: jobs.attacks_by_country(s, loc), dashboard.ATTACKS_BY_COUNTRY_SQL),
    ("kpis", lambda s, loc: jobs.kpis(s, loc, AS_OF), dashboard.KPIS_SQL),
    ("attacks_last_7_days", lambda s, loc: jobs.attacks_last_7_days(s, loc, AS_OF), dashboard.ATTACKS_LAST_7_DAYS_SQL),
    ("attacks_last_24h", lambda s, loc: jobs.attacks_last_24h(s, loc, AS_OF), dashboard.ATTACKS_LAST_24H_SQL),
    ("top_ips", lambda s, loc: jobs.top_ips(s, loc), dashboard.TOP_IPS_SQL),
    ("kpi_total_alerts", lambda s, loc: jobs.kpi_total_alerts(s, loc), dashboard.KPI_TOTAL_ALERTS_SQL),
    ("kpi_last_24h", lambda s, loc: jobs.kpi_last_24h(s, loc, AS_OF), dashboard.KPI_LAST_24H_SQL),
    ("kpi_risk_level", lambda s, loc: jobs.kpi_risk_level(s, loc), dashboard.KPI_RISK_LEVEL_SQL),
    ("kpi_affected_clients", lambda s, loc: jobs.kpi_affected_clients(s, loc), dashboard.KPI_AFFECTED_CLIENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_duckdb(spark, folder, name, build, sql):
    loc = data_dir(folder)
    assert_same_rows(rows_of(build(spark, loc)), run_duckdb(sql, loc), ordered=True)
