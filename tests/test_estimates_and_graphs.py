"""Approximate figures against exact values, and graph results against brute force."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from alertscope.operators.graph import connected_components
from alertscope.plans import campaigns, jobs
from alertscope.sources import read_alerts
from tests.conftest import data_dir, rows_of
from tests.fixtures import write_feeds


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def loc(request):
    return data_dir(request.param)


def _close(est, exact, tol):
    return abs(est - exact) <= tol * exact if exact else est == 0


def test_distinct_estimates_within_five_percent(spark, loc):
    alerts = read_alerts(spark, loc)
    exact = alerts.agg(F.count_distinct("id_cliente")).first()[0]
    assert _close(rows_of(jobs.approx_affected_clients(spark, loc))[0][0], exact, 0.05)
    per_family = {r[0]: r[1] for r in alerts.groupBy("familia").agg(F.count_distinct("id_cliente")).collect()}
    for fam, n, est in rows_of(jobs.approx_affected_clients_by_family(spark, loc)):
        assert _close(est, per_family[fam], 0.05)
    per_day = {
        r[0]: r[1]
        for r in alerts.where("fecha IS NOT NULL").groupBy("fecha").agg(F.count_distinct("ip")).collect()
    }
    for fecha, n, est in rows_of(jobs.approx_distinct_ips_by_day(spark, loc)):
        assert _close(est, per_day[fecha], 0.05)


def test_heavy_hitters_meet_their_bounds(spark, loc):
    counts = read_alerts(spark, loc).where("ip IS NOT NULL").groupBy("ip").count().toPandas()
    c = dict(zip(counts["ip"], counts["count"]))
    ranked = sorted(c.values(), reverse=True)
    t = ranked[9] if len(ranked) >= 10 else ranked[-1]
    got = rows_of(jobs.approx_top_ips(spark, loc))
    listed = {ip for ip, _ in got}
    assert len(got) <= 10
    assert {ip for ip, n in c.items() if n > 1.01 * t} <= listed
    for ip, est in got:
        assert c[ip] >= 0.99 * t and abs(est - c[ip]) <= 0.01 * c[ip]


def test_hourly_quantiles_within_five_percent(spark, loc):
    hourly = (
        read_alerts(spark, loc).where("ts IS NOT NULL")
        .groupBy("familia", F.date_trunc("hour", "ts").alias("h")).count().toPandas()
    )
    for fam, hours, p50, p95 in rows_of(jobs.approx_hourly_volume_quantiles(spark, loc)):
        values = sorted(hourly[hourly.familia == fam]["count"])
        assert hours == len(values)
        for q, est in ((0.5, p50), (0.95, p95)):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert _close(est, exact, 0.05)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ip, client in edges:
        a, b = find(("ip", ip)), find(("c", client))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        clients = [m[1] for m in members if m[0] == "c"]
        ips = [m[1] for m in members if m[0] == "ip"]
        for ip in ips:
            out[ip] = (min(clients), len(ips), len(clients))
    return out


def test_campaigns_match_union_find(spark, tmp_path):
    d = dt.date(2024, 3, 1)
    # A chain a-1-b-2-c-3 and a separate pair d-9; empty and NULL addresses and NULL customers add nothing.
    pairs = [("a", 3), ("b", 3), ("b", 2), ("c", 2), ("c", 1), ("d", 9), ("d", 9), ("", 9), (None, 5), ("e", None)]
    rows = [("ddos", i, 4, d, "01:00:00", "bajo", c, ip, "ES") for i, (ip, c) in enumerate(pairs)]
    loc = write_feeds(spark, str(tmp_path / "graph"), rows)
    got = {r[0]: r[1:] for r in rows_of(jobs.attacker_client_campaigns(spark, loc))}
    assert got == {"a": (1, 3, 3), "b": (1, 3, 3), "c": (1, 3, 3), "d": (9, 1, 1)}


def test_long_chain_is_one_component(spark):
    n = 500
    edges = spark.createDataFrame([(n - i, n - i - 1) for i in range(n)] + [(900, 901), (None, 3), (7, 7)], "a bigint, b bigint")
    labels = dict(rows_of(connected_components(edges, "a", "b")))
    assert labels == {**{i: 0 for i in range(n + 1)}, 900: 900, 901: 900}


def test_campaigns_on_real_feeds_match_union_find(spark):
    loc = data_dir("odd")
    alerts = read_alerts(spark, loc)
    edges = alerts.where("ip IS NOT NULL AND ip <> '' AND id_cliente IS NOT NULL").select("ip", "id_cliente").distinct()
    expected = _components([(r[0], r[1]) for r in edges.collect()])
    got = {r[0]: tuple(r[1:]) for r in rows_of(campaigns.attacker_client_campaigns(alerts))}
    assert got == expected


def test_campaign_summary_matches_brute_force(spark):
    alerts = read_alerts(spark, data_dir("odd"))
    edges = alerts.where("ip IS NOT NULL AND ip <> '' AND id_cliente IS NOT NULL").select("ip", "id_cliente").distinct()
    members = _components([(r[0], r[1]) for r in edges.collect()])
    per_ip = {
        r[0]: (r[1], set(r[2]))
        for r in alerts.where("ip IS NOT NULL AND ip <> ''").groupBy("ip")
        .agg(F.count("*"), F.collect_set("familia")).collect()
    }
    expected = {}
    for ip, (campaign, n_ips, n_clients) in members.items():
        alerts_n, fams = per_ip[ip]
        entry = expected.setdefault(campaign, [n_ips, n_clients, 0, set()])
        entry[2] += alerts_n
        entry[3] |= fams
    got = {r[0]: [r[1], r[2], r[3], set(r[4])] for r in rows_of(campaigns.campaign_summary(alerts))}
    assert got == expected
