"""Random small feeds: reports equal a plain-Python computation of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from alertscope.plans import dashboard, refresh, two_feed
from alertscope.schema import FAMILIES, raw_feed_schema
from alertscope.sources import read_alerts, read_attack_types
from alertscope.sources.feeds import conform_feed, union_alerts
from tests.conftest import AS_OF, data_dir, rows_of

AS_OF_DT = dt.datetime(2024, 3, 31, 12, 30)
SCORES = {"BAJO": 1, "MEDIO": 2, "ALTO": 3, "CRÍTICO": 4, "CRITICO": 4, "CRÍTICA": 4, "CRITICA": 4}

dates = st.one_of(st.none(), st.dates(dt.date(2024, 3, 28), dt.date(2024, 4, 1)))
times = st.one_of(
    st.none(),
    st.just("24:00:00"),
    st.builds(lambda h, m, s, us: f"{h:02d}:{m:02d}:{s:02d}" + (f".{us:06d}" if us is not None else ""),
              st.integers(0, 23), st.sampled_from([0, 29, 30, 59]), st.sampled_from([0, 59]),
              st.one_of(st.none(), st.integers(0, 999_999))),
)
labels = st.sampled_from([None, "bajo", "Medio", "ALTO", "crítico", "CRITICA", " ALTO", "ALTA", ""])
ips = st.sampled_from([None, "", "10.0.0.1", "10.0.0.2", " 10.0.0.1", "2001:DB8::1"])
countries = st.sampled_from([None, "", "ES", "es", "España"])
rows = st.lists(
    st.tuples(st.sampled_from(FAMILIES), st.integers(1, 5), dates, times, labels,
              st.one_of(st.none(), st.integers(1, 4)), ips, countries),
    max_size=25,
)


def _alerts(spark, data):
    feeds = []
    for fam in FAMILIES:
        raw = [(1, t, d, h, r, c, ip, cc, None) for f, t, d, h, r, c, ip, cc in data if f == fam]
        feeds.append(conform_feed(spark.createDataFrame(raw, raw_feed_schema(fam)), fam))
    return union_alerts(feeds)


def _instant(d, h):
    if d is None or h is None:
        return None
    hh, mm, ss = int(h[:2]), int(h[3:5]), int(h[6:8])
    us = int(h[9:]) if len(h) > 8 else 0
    return dt.datetime.combine(d, dt.time()) + dt.timedelta(hours=hh, minutes=mm, seconds=ss, microseconds=us)


def _expected(data):
    cutoff = AS_OF_DT - dt.timedelta(days=1)
    hours = collections.Counter(int(h[:2]) for _, _, _, h, *_ in data if h is not None)
    recent = [r for r in data if (t := _instant(r[2], r[3])) is not None and t >= cutoff]
    last24 = collections.Counter(f"{int(r[3][:2]):02d}:00" for r in recent)
    scores = [SCORES[r[4].upper()] for r in data if r[4] is not None and r[4].upper() in SCORES]
    m = sum(scores) / len(scores) if scores else 0.0
    level = "BAJO" if m < 1.5 else "MEDIO" if m < 2.5 else "ALTO" if m < 3.5 else "CRÍTICO"
    clients = {r[5] for r in data if r[5] is not None}
    ip_counts = collections.Counter(r[6] for r in data if r[6] is not None)
    top = sorted(ip_counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    geo = collections.Counter(r[7] for r in data if r[0] != "phishing" and r[7] is not None)
    week_cut = AS_OF_DT - dt.timedelta(days=7)
    week = collections.Counter(
        r[2].isoformat() for r in data if (t := _instant(r[2], r[3])) is not None and t >= week_cut
    )
    two = [r for r in data if r[0] in ("phishing", "login_sospechoso")]
    cal_cut = AS_OF_DT.date() - dt.timedelta(days=7)
    calendar = collections.Counter(r[2].isoformat() for r in two if r[2] is not None and r[2] >= cal_cut)
    ts_hours = collections.Counter(t.hour for r in two if (t := _instant(r[2], r[3])) is not None)
    two_recent = sum(1 for r in two if (t := _instant(r[2], r[3])) is not None and t >= cutoff)
    return {
        "week": sorted(week.items()),
        "calendar": sorted(calendar.items()),
        "ts_hours": sorted(ts_hours.items()),
        "kpis_basic": [(len(two), two_recent)],
        "hours": sorted(hours.items()),
        "last24": sorted(last24.items()),
        "kpis": [(len(data), len(recent), level, len(clients))],
        "top": top,
        "geo": sorted(geo.items(), key=lambda kv: (-kv[1], kv[0].encode())),
    }


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_reports_match_plain_python(spark, data):
    alerts = _alerts(spark, data)
    want = _expected(data)
    assert rows_of(dashboard.attacks_by_hour(alerts)) == want["hours"]
    assert rows_of(dashboard.attacks_last_24h(alerts, AS_OF)) == want["last24"]
    assert rows_of(dashboard.kpis(alerts, AS_OF)) == want["kpis"]
    assert rows_of(dashboard.top_ips(alerts)) == want["top"]
    assert rows_of(dashboard.attacks_by_country(alerts)) == want["geo"]
    assert rows_of(dashboard.attacks_last_7_days(alerts, AS_OF)) == want["week"]
    assert rows_of(two_feed.attacks_calendar_week(alerts, AS_OF)) == want["calendar"]
    assert rows_of(two_feed.attacks_by_timestamp_hour(alerts)) == want["ts_hours"]
    assert rows_of(two_feed.kpis_basic(alerts, AS_OF)) == want["kpis_basic"]


def test_one_scan_refresh_equals_the_single_reports(spark, tmp_path):
    loc = data_dir("odd")
    alerts, types = read_alerts(spark, loc), read_attack_types(spark, loc)
    records = refresh.refresh_dashboard(alerts, types, str(tmp_path / "out"), AS_OF)
    single = {
        "attacks_by_type": dashboard.attacks_by_type(alerts, types),
        "attacks_by_hour": dashboard.attacks_by_hour(alerts),
        "attacks_by_day": dashboard.attacks_by_day(alerts),
        "attacks_by_country": dashboard.attacks_by_country(alerts),
        "kpis": dashboard.kpis(alerts, AS_OF),
        "attacks_last_7_days": dashboard.attacks_last_7_days(alerts, AS_OF),
        "attacks_last_24h": dashboard.attacks_last_24h(alerts, AS_OF),
        "top_ips": dashboard.top_ips(alerts),
    }
    for name, report in single.items():
        got = [json.loads(r.record) for r in records.where(f"report = '{name}'").orderBy("pos").collect()]
        assert got == [r.asDict() for r in report.collect()], name
