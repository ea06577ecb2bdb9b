"""Incidents, takeovers, spikes, reconciliation, cleaning and lateness against plain computations on made-up alerts."""

from __future__ import annotations

import collections
import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from alertscope.functions.text import without_accents
from alertscope.plans import arrival, cleaning, jobs, reconciliation
from alertscope.schema import ALERT_SCHEMA, FAMILIES, RAW_ALERT_COLUMNS
from alertscope.sources import read_attack_types, read_raw_feeds
from alertscope.sources.feeds import read_receipts
from tests.conftest import assert_same_rows, data_dir, rows_of

START = dt.datetime(2024, 3, 1)
HOUR = dt.timedelta(hours=1)


def alert(familia, ts, ip="192.0.2.1", client=1, fecha=None):
    fecha = fecha or (ts.date() if ts else None)
    return (familia, 1, 1, fecha, None, ts, "alto", client, ip, "ES")


def random_alerts(seed, n=600):
    """Alerts at few distances, so that many pauses are exactly as long as the limits; one address raises a third."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        ts = START + rng.choice([HOUR, HOUR / 2, HOUR * 24]) * rng.randrange(60) + rng.choice([0, 0, 1, -1]) * dt.timedelta(microseconds=1)
        ip = "198.51.100.23" if rng.random() < 0.33 else rng.choice(["192.0.2.1", "192.0.2.1 ", "2001:DB8::1", "2001:db8::1", "", None])
        rows.append(alert(rng.choice(FAMILIES), ts if rng.random() < 0.98 else None, ip, rng.choice([1, 2, 3, None])))
    return rows + rng.sample(rows, n // 10)


@pytest.fixture(params=[1, 2])
def rows(request):
    return random_alerts(request.param)


def test_reconciliation_finds_changed_lost_and_doubled_rows(spark):
    day = lambda n: START.date() + dt.timedelta(n)
    fed = [alert("dos", None, fecha=day(0), client=i) for i in range(4)] + [alert("dos", None, fecha=day(1))] * 3 + [alert("ddos", None, client=None)] * 2
    kept = fed[1:4] + [fed[0][:3] + (day(2),) + fed[0][4:]] + fed[4:6] + fed[7:] + fed[7:8]
    frames = [spark.createDataFrame(side, ALERT_SCHEMA) for side in (fed, kept)]
    assert_same_rows(rows_of(reconciliation.load_reconciliation(*frames)), [
        ("dos", day(0), 4, 3, 1, 0), ("dos", day(2), 0, 1, 0, 1), ("dos", day(1), 3, 2, 1, 0), ("ddos", None, 2, 3, 0, 1),
    ])


def test_a_complete_load_reconciles(spark, tmp_path):
    jobs.unify_alert_feeds(spark, data_dir("odd"), str(tmp_path / "table"))
    report = jobs.load_reconciliation(spark, data_dir("odd"), str(tmp_path / "table"))
    assert report.where("missing != 0 or surplus != 0 or feed_rows != table_rows").count() == 0 < report.count()


def test_labels_are_tidied(spark):
    texts = ["bajo", " ALTO\n", "Alta", "crítico", "crítica", "CRÍTICA", "media ", "Médio", "N/A", "", None, "alto!"]
    found = spark.createDataFrame([(t,) for t in texts], "riesgo string").select(cleaning.tidy_risk("riesgo")).collect()
    assert [r[0] for r in found] == ["BAJO", "ALTO", "ALTO", "CRÍTICO", "CRÍTICO", "CRÍTICO", "MEDIO", "MEDIO", None, None, None, None]
    assert spark.range(1).select(without_accents(F.lit("Ñandú Ǖ ß ж"))).first()[0] == "Nandu U ß ж"


def test_clean_and_quarantined_rows_are_the_distinct_rows(spark, tmp_path):
    raw = read_raw_feeds(spark, data_dir("odd"), stored_country=True)
    broken = raw.limit(20).withColumn("hora", F.lit("25:00:00")).unionByName(raw.limit(5).withColumn("hora", F.lit("noon")))
    raw = raw.unionByName(broken)
    cleaning.write_clean_alerts(raw, read_attack_types(spark, data_dir("odd")), str(tmp_path / "clean"))
    clean = cleaning.read_clean_alerts(spark, str(tmp_path / "clean"))
    aside = cleaning.read_quarantined_alerts(spark, str(tmp_path / "clean"))
    assert clean.count() + aside.count() == raw.distinct().count()
    assert aside.select(*RAW_ALERT_COLUMNS).exceptAll(raw.distinct()).count() == 0
    reasons = {part for r in aside.select("reason").distinct().collect() for part in r.reason.split(", ")}
    assert {"no id", "no date", "no time", "malformed time", "no type", "unknown type"} >= reasons >= {"malformed time", "unknown type"}
    assert clean.where("id is null or ts is null or id_tipo is null").count() == 0


def test_lateness_of_repeated_alerts(spark):
    rng = random.Random(3)
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    sent, logged, expected = [], [], collections.Counter()
    for i in range(60):
        copies, receipts = rng.choice([1, 1, 2, 3]), rng.choice([0, 1, 1, 2, 4])
        instants = sorted(at(rng.randrange(60)) for _ in range(rng.choice([1, 1, copies])))
        instants = (instants * copies)[:copies] if len(instants) == 1 else instants
        times = sorted(at(rng.randrange(500)) for _ in range(receipts))
        sent += [("dos", i, None, t.date(), None, t, None, None, None, None) for t in instants]
        logged += [("dos", i, t) for t in times]
        expected.update((t, times[n] if n < receipts else None) for n, t in enumerate(instants))
    rng.shuffle(sent), rng.shuffle(logged)
    receipts = spark.createDataFrame(logged + [("dos", None, at(1))], "familia string, id bigint, received_at timestamp_ntz")
    found = collections.Counter()
    for row in arrival.delivered_alerts(spark.createDataFrame(sent, ALERT_SCHEMA), receipts).collect():
        found[row.ts, row.received_at] += row.copies
    assert found == expected


def test_one_alert_from_the_future_makes_no_other_late(spark):
    rows = [("dos", i, None, START.date(), None, START + i * HOUR, None, None, None, None) for i in range(1, 11)]
    future = dt.datetime(2030, 1, 1)
    alerts = spark.createDataFrame([("dos", 0, None, future.date(), None, future, None, None, None, None), *rows], ALERT_SCHEMA)
    logged = [("dos", i, START + i * HOUR + (3 * HOUR if i == 10 else HOUR / 60)) for i in range(11)]
    receipts = spark.createDataFrame(logged, "familia string, id bigint, received_at timestamp_ntz")
    report = {r.fecha: r for r in arrival.late_arrival_monitor(alerts, receipts).collect()}
    assert (report[START.date()].alerts, report[START.date()].late_alerts, report[START.date()].max_lateness_h) == (10, 1, 3.0)
    assert (report[future.date()].late_alerts, report[future.date()].early_alerts) == (0, 1)


def test_most_alerts_of_the_feeds_are_measured(spark):
    rows = rows_of(jobs.late_arrival_monitor(spark, data_dir("sf0.001")))
    total, timed, late = (sum(r[i] for r in rows) for i in (2, 3, 4))
    assert timed > 0.95 * total and 0.01 < late / timed < 0.06
    assert read_receipts(spark, data_dir("sf0.001")).columns == ["familia", "id", "received_at"]
