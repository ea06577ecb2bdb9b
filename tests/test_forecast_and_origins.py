"""Forecasts, similar sources, inferred countries, samples and table repairs on made-up alerts."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
import re
import statistics

import pytest

from alertscope.plans import approximate, campaigns, forecast, jobs, origins
from alertscope.schema import ALERT_SCHEMA, FAMILIES, RAW_ALERT_COLUMNS
from alertscope.sources import read_alerts, unified
from tests.conftest import assert_same_rows, data_dir, rows_of
from tests.test_incidents import HOUR, START, alert

WEEK = 168 * HOUR


@pytest.mark.parametrize("past_the_hour", [0, 20])
def test_forecast_repeats_the_usual_week_and_forgets_a_flood(spark, past_the_hour):
    now = START + past_the_hour * HOUR / 60
    usual = lambda ts: ts.hour % 3 * (2 if ts.weekday() < 5 else 1)
    times = [START - i * HOUR for i in range(1, 4 * 168 + 1)]
    rows = [alert("dos", ts + HOUR / 2) for ts in times for _ in range(usual(ts))]
    flood = [alert("dos", START - 30 * HOUR)] * 500 if not past_the_hour else []
    later = [alert("dos", now)] * 99
    alerts = spark.createDataFrame(rows + later + [alert("dos", None)], ALERT_SCHEMA)
    found = {(r.familia, r.window_start): r.expected for r in forecast.attack_forecast(alerts, now).collect()}
    first = START + HOUR * bool(past_the_hour)
    assert set(found) == {(f, first + i * HOUR) for f in FAMILIES for i in range(168)}
    assert all(n == pytest.approx(usual(ts) if f == "dos" else 0) for (f, ts), n in found.items())
    if flood:
        flooded = forecast.attack_forecast(spark.createDataFrame(rows + flood, ALERT_SCHEMA), now).collect()
        assert sum(r.expected for r in flooded) == pytest.approx(sum(found.values()))


def test_forecast_beats_last_week(spark):
    start = dt.datetime(2024, 3, 24)
    alerts = read_alerts(spark, data_dir("sf0.01"))
    counts = collections.Counter((r.familia, r.ts.replace(minute=0, second=0, microsecond=0)) for r in alerts.where("ts >= '2024-03-17' and ts < '2024-03-31'").select("familia", "ts").collect())
    found = forecast.attack_forecast(alerts, start).collect()
    error = sum(abs(r.expected - counts[r.familia, r.window_start]) for r in found)
    assert error < sum(abs(counts[r.familia, r.window_start - WEEK] - counts[r.familia, r.window_start]) for r in found)


@pytest.mark.parametrize("similarity,least", [(0.8, 3), (0.6, 1), (1.0, 2)])
def test_similar_sources_match_all_pairs(spark, similarity, least):
    rng = random.Random(8)
    customers = {"": {1, 2, 3}}
    for group in range(12):
        base = rng.sample(range(60), rng.randrange(1, 16))
        for member in range(6):
            customers[f"10.0.{group}.{member}"] = set(rng.sample(base, max(1, len(base) - rng.randrange(3)))) | set(rng.sample(range(60), rng.randrange(2)))
    rows = [alert("dos", START, ip, c) for ip, own in customers.items() for c in own] + [alert("dos", START, "10.0.0.1", None), alert("dos", START, None, 1)]
    expected = []
    for a, b in itertools.combinations(sorted(ip for ip, own in customers.items() if ip and len(own) >= least), 2):
        shared, combined = len(customers[a] & customers[b]), len(customers[a] | customers[b])
        if shared >= round(similarity * 10) * combined / 10:
            expected.append((a, b, shared, combined, shared / combined))
    assert len(expected) > 5
    found = campaigns.coordinated_sources(spark.createDataFrame(rows + rows[:50], ALERT_SCHEMA), similarity, least)
    assert_same_rows(rows_of(found), expected)


def test_only_one_side_moves_when_customers_are_compared(spark):
    rows = [alert("dos", START, ip, c) for ip in ("192.0.2.1", "192.0.2.2") for c in range(5)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = campaigns.coordinated_sources(spark.createDataFrame(rows, ALERT_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"Exchange hashpartitioning\(ip_b#\d+, id_cliente#", plan)) == 1


def test_sources_of_common_customers_hardly_meet(spark):
    """Most addresses attack some of the same 60 customers, a few attack many more; only similar ones may be compared in full."""
    rng = random.Random(5)
    own = {f"10.1.{i // 250}.{i % 250}": set(rng.sample(range(60), 7)) for i in range(1500)}
    own |= {f"10.9.{i}.{j}": set(range(i + j, i + 30 * (i + 1))) for i in range(9) for j in range(2)}
    own |= {f"10.10.0.{i}": set(rng.sample(range(900), 300)) for i in range(20)}
    links = spark.createDataFrame([(ip, c, len(customers)) for ip, customers in own.items() for c in customers], "ip string, id_cliente bigint, size bigint")
    shared = {(a, b): len(own[a] & own[b]) for a, b in itertools.combinations(sorted(own), 2)}
    similar = {pair for pair, n in shared.items() if 10 * n >= 8 * len(own[pair[0]] | own[pair[1]])}
    found = {(r.ip_a, r.ip_b) for r in campaigns.similar_candidates(links, 0.8, 3).collect()}
    assert similar <= found and len(similar) >= 9
    assert len(found) < 0.01 * sum(n > 0 for n in shared.values())


def test_countries_come_from_the_last_report(spark):
    days = [("2024-03-01", "10:00:00", "ES"), ("2024-03-01", "10:00:00", "AR"), ("2024-03-01", "10:00:00", None), ("2024-03-01", "09:59:59", ""), ("2024-03-04", "24:00:00", "  "), ("2024-03-05", "00:00:00", " FR"), ("2024-03-09", None, None), (None, "10:00:00", None)]
    rows = [("dos", i, 1, fecha and dt.date.fromisoformat(fecha), hora, "alto", 1, "192.0.2.1", country, None) for i, (fecha, hora, country) in enumerate(days)]
    rows += [("phishing", 20, 1, dt.date(2024, 3, 3), "00:00:00", None, 1, ip, None, None) for ip in ("192.0.2.1", "192.0.2.1 ", "", None)]
    schema = "familia string, id bigint, id_tipo int, fecha date, hora string, riesgo string, id_cliente bigint, ip string, country string, detalle string"
    found = origins.alerts_with_inferred_country(spark.createDataFrame(rows, schema).select(*RAW_ALERT_COLUMNS)).collect()
    assert sorted(((r.id, r.country, r.inferred) for r in found if r.id < 20)) == [
        (0, "ES", False), (1, "AR", False), (2, "AR", True), (3, None, False), (4, " FR", True), (5, " FR", False), (6, None, False), (7, None, False),
    ]
    assert {r.ip: r.country for r in found if r.id == 20} == {"192.0.2.1": "AR", "192.0.2.1 ": None, "": None, None: None}


def test_samples_estimate_the_mean_risk(spark):
    alerts = read_alerts(spark, data_dir("sf0.01"))
    scores = [r[0] for r in alerts.select(approximate.risk_score("riesgo")).collect() if r[0]]
    sampled, mean, label = approximate.sampled_risk_level(alerts, 0.05, seed=3).first()
    assert abs(sampled - 0.05 * len(scores)) <= 5 * (0.05 * len(scores)) ** 0.5 + 5
    assert abs(mean - statistics.fmean(scores)) <= 5 * statistics.pstdev(scores) / sampled**0.5
    assert rows_of(approximate.sampled_risk_level(alerts.limit(0))) == [(0, 0.0, "BAJO")]


def test_repairs_touch_only_dates_that_differ(spark, tmp_path):
    """A row is lost, one is doubled and one is changed; a date without any alert gets one."""
    table = str(tmp_path / "table")
    feeds = read_alerts(spark, data_dir("odd"))
    first, *_ = dates = [r.fecha for r in feeds.where("fecha is not null").select("fecha").distinct().orderBy("fecha").limit(3).collect()]
    lost = feeds.where(feeds.fecha == first).limit(1).collect()[0]
    own = [tuple(r) for r in feeds.where(feeds.fecha == first).collect()]
    own.remove(tuple(lost))
    nowhere = alert("dos", dt.datetime(1999, 1, 1))
    undated = feeds.where("fecha is null").limit(1)
    assert undated.count() == 1
    damaged = feeds.where((feeds.fecha != first) | feeds.fecha.isNull()).unionByName(spark.createDataFrame([*own, nowhere], ALERT_SCHEMA)).unionByName(undated)
    unified.write_unified_alerts(damaged, table)
    # A run that stopped before its last step left this behind.
    spark.createDataFrame([(dates[1],)], "fecha date").write.parquet(f"{unified._corrections(spark, table)}/0/changes")

    repaired = rows_of(jobs.repair_unified_table(spark, data_dir("odd"), table))
    assert sorted((str(r[1]), r[2], r[3]) for r in repaired) == sorted([(str(first), 1, 0), ("1999-01-01", 0, 1), ("None", 0, 1)])
    assert_same_rows(rows_of(unified.read_unified_alerts(spark, table)), rows_of(feeds))
    assert jobs.repair_unified_table(spark, data_dir("odd"), table).count() == 0
