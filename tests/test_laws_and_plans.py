"""Laws between reports, invariance to partitioning, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertscope.plans import dashboard, jobs
from alertscope.sources import read_alerts, read_raw_feed
from alertscope.sources.unified import read_unified_alerts, unify_alert_feeds
from tests.conftest import AS_OF, assert_same_rows, data_dir, rows_of
from tests.fixtures import write_feeds


@pytest.fixture(scope="module")
def loc():
    return data_dir("odd")


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_count_laws(spark, loc):
    total = jobs.kpi_total_alerts(spark, loc).first()[0]
    assert _sum(jobs.attacks_by_day(spark, loc), "count") == total
    assert _sum(jobs.daily_kpis(spark, loc), "total_alertas") == total
    assert _sum(jobs.attacks_by_family_and_day(spark, loc), "count") == total
    last = jobs.kpi_last_24h(spark, loc, AS_OF).first()[0]
    assert _sum(jobs.attacks_last_24h(spark, loc, AS_OF), "total") == last
    timed = read_alerts(spark, loc).where(F.col("hora_us").isNotNull()).count()
    assert _sum(jobs.attacks_by_hour(spark, loc), "count") == timed
    assert _sum(jobs.attacks_by_family_and_hour(spark, loc), "count") == timed
    assert _sum(jobs.attacks_by_type(spark, loc), "value") <= total
    by_type = {r[0]: r[1] for r in rows_of(jobs.attacks_by_type(spark, loc))}
    per_day = jobs.attacks_by_type_and_day(spark, loc).groupBy("name").agg(F.sum("value")).collect()
    assert {r[0]: r[1] for r in per_day} == by_type
    countries = {r[0]: r[1] for r in rows_of(jobs.attacks_by_country(spark, loc))}
    per_family = jobs.attacks_by_country_and_family(spark, loc).groupBy("country").agg(F.sum("count")).collect()
    assert {r[0]: r[1] for r in per_family} == countries


def test_duplicating_input_doubles_counts_only(spark, loc):
    alerts = read_alerts(spark, loc)
    doubled = alerts.unionByName(alerts)
    once = rows_of(dashboard.kpis(alerts, AS_OF))[0]
    twice = rows_of(dashboard.kpis(doubled, AS_OF))[0]
    assert twice == (2 * once[0], 2 * once[1], once[2], once[3])


def test_results_do_not_depend_on_partitioning(spark, loc):
    alerts = read_alerts(spark, loc)
    for build in (lambda a: dashboard.kpis(a, AS_OF), dashboard.attacks_by_day, dashboard.top_ips):
        assert_same_rows(rows_of(build(alerts)), rows_of(build(alerts.repartition(13, "ip"))), ordered=True)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata", "Europe/Madrid"])
def test_results_do_not_depend_on_session_time_zone(spark, loc, zone):
    def run():
        return (
            rows_of(jobs.kpis(spark, loc, AS_OF))
            + rows_of(jobs.attacks_last_24h(spark, loc, AS_OF))
            + rows_of(jobs.trailing_24h_by_hour(spark, loc))
            + rows_of(jobs.approx_hourly_volume_quantiles(spark, loc))
            + rows_of(jobs.late_arrival_monitor(spark, loc))
        )

    before = run()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpis_read_each_feed_once_without_python(spark, loc):
    plan = _plan(jobs.kpis(spark, loc, AS_OF))
    assert plan.count("FileScan parquet") == 5
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_top_ips_is_a_bounded_top_k(spark, loc):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in _plan(jobs.top_ips(spark, loc))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_top_k_per_family_limits_before_the_shuffle(spark, loc):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.top_ips_by_family(spark, loc))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_row_level_type_join_is_broadcast(spark, loc):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in _plan(jobs.alerts_with_type(spark, loc))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_type_counts_meet_the_dimension_in_a_broadcast_join(spark, loc):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.attacks_by_type(spark, loc))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_unused_feeds_are_not_scanned(spark, loc):
    plan = _plan(jobs.kpis_basic(spark, loc, AS_OF))
    assert plan.count("FileScan parquet") == 2
    assert plan.count("FileScan parquet") == _plan(jobs.attacks_by_family(spark, loc)).count("FileScan parquet")


def test_rolling_reports_prune_date_partitions(spark, loc, scratch_dir):
    table = f"{scratch_dir}/unified"
    unify_alert_feeds(spark, loc, table)
    recent = dashboard.attacks_last_24h(read_unified_alerts(spark, table), AS_OF)
    plan = _plan(recent)
    assert "PartitionFilters: [isnotnull(fecha" in plan
    week = dashboard.attacks_last_7_days(read_unified_alerts(spark, table), AS_OF)
    assert "PartitionFilters: [isnotnull(fecha" in _plan(week)
    assert_same_rows(rows_of(week), rows_of(jobs.attacks_last_7_days(spark, loc, AS_OF)), ordered=True)
    assert_same_rows(rows_of(recent), rows_of(jobs.attacks_last_24h(spark, loc, AS_OF)), ordered=True)


def test_unified_table_round_trip(spark, loc, scratch_dir):
    table = f"{scratch_dir}/unified"
    written = unify_alert_feeds(spark, loc, table)
    assert_same_rows(rows_of(written), rows_of(read_alerts(spark, loc)))
    # A second run commits a new snapshot; readers switch to it whole.
    again = unify_alert_feeds(spark, loc, table)
    assert again.count() == written.count()


def test_jobs_count_feed_rows_that_the_unified_table_lacks(spark, scratch_dir):
    folder = f"{scratch_dir}/grown"
    write_feeds(spark, folder, [("ddos", 1, 4, dt.date(2024, 3, 1), "01:00:00", "bajo", 1, "a", "ES")])
    unify_alert_feeds(spark, folder, f"{folder}/unified_alerts")
    read_raw_feed(spark, folder, "ddos").write.mode("append").parquet(f"{folder}/alertas_ddos.parquet")
    assert rows_of(jobs.kpi_total_alerts(spark, folder)) == [(2,)]
