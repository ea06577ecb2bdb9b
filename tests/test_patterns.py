"""Networks, sequences, message templates and customer summaries against plain computations on made-up alerts."""

from __future__ import annotations

import collections
import datetime as dt
import ipaddress
import itertools
import random

from pyspark.sql import functions as F

from alertscope.functions.addresses import address_digits
from alertscope.plans import jobs, networks, periods, sequences, templates
from alertscope.schema import ALERT_SCHEMA, FAMILIES
from alertscope.sources import read_alerts
from tests.conftest import assert_same_rows, data_dir, rows_of
from tests.test_incidents import HOUR, START, alert, random_alerts

ADDRESSES = [
    "192.0.2.1", " 192.0.2.1\t", "192.0.2.01", "256.1.1.1", "1.2.3", "1.2.3.4.5", "0.0.0.0", "", None, "::", "::1", "1::", "2001:DB8::1", "2001:db8:0:0:0:0:0:1",
    "2001:0db8::0001", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8::", "1::2::3", ":::", "1:2:3:4:5:6:7", "12345::", "g::", "fe80::1%eth0",
    "::ffff:192.0.2.1", "::192.0.2.1", "1:2:3:4:5:6:192.0.2.1", "1:2:3:4:5:6:7:192.0.2.1", "::ffff:1.2.3", ":1", "1:", "1:2:0:0:5:0:0:8", "1:0:0:4:0:0:0:8", "x.0.2.1",
]


def parsed(text):
    try:
        return None if text is None or "%" in text else ipaddress.ip_address(text.strip(" \t\r\n"))
    except ValueError:
        return None


def test_addresses_are_read_in_any_spelling(spark):
    found = spark.createDataFrame([(a,) for a in ADDRESSES], "ip string").select("ip", address_digits("ip")).collect()
    assert {r[0]: r[1] for r in found} == {a: ip.packed.hex() if (ip := parsed(a)) else None for a in ADDRESSES}


def test_networks_match_all_prefixes(spark):
    rng = random.Random(1)
    pool = ADDRESSES + [f"10.{rng.randrange(3)}.{rng.randrange(2)}.{rng.randrange(9)}" for _ in range(40)] + [f"2001:db8:{rng.randrange(3):x}:{rng.randrange(2)}::{rng.randrange(9)}" for _ in range(40)]
    texts = [rng.choice(pool) for _ in range(900)]
    counts = collections.Counter(ip for text in texts if (ip := parsed(text)))
    expected, left = [], dict(counts)
    for lengths in zip(*networks.LENGTHS.values()):
        inside = collections.defaultdict(list)
        for ip in counts:
            inside[ipaddress.ip_network((ip, lengths[ip.version == 6]), strict=False)].append(ip)
        for network, members in inside.items():
            own = sum(left[ip] for ip in members)
            if own >= 0.02 * counts.total():
                expected.append((str(network), sum(counts[ip] for ip in members), own))
                left |= dict.fromkeys(members, 0)
    alerts = spark.createDataFrame([alert("dos", START, ip) for ip in texts], ALERT_SCHEMA)
    assert {r[0].partition("/")[2] for r in expected} >= {"32", "24", "64", "128"}
    assert_same_rows(rows_of(networks.attacking_networks(alerts, 0.02)), expected)


def test_sequences_match_all_subsequences(spark):
    rows = [r for r in random_alerts(7, 260)] + [alert("dos", START + i * HOUR / 2, client=9) for i in range(200)]
    bursts = []
    for client in {r[7] for r in rows} - {None}:
        last = None
        for ts, same in itertools.groupby(sorted((r[5], r[0]) for r in rows if r[7] == client and r[5]), key=lambda r: r[0]):
            if last is None or ts - last > HOUR:
                bursts.append((client, []))
            bursts[-1][1].append({family for _, family in same})
            last = ts
    holders = collections.defaultdict(list)
    for client, instants in bursts:
        held = {()}
        for families in instants:
            held |= {(*p, f) for p in held if len(p) < 5 for f in families}
        for pattern in held:
            holders[pattern].append(client)
    expected = [(" > ".join(p), len(c), len(set(c)), len(c) / len(bursts)) for p, c in holders.items() if len(p) > 1 and len(c) >= 0.005 * len(bursts)]
    assert len(expected) > 30
    assert_same_rows(rows_of(sequences.attack_sequences(spark.createDataFrame(rows, ALERT_SCHEMA), support=0.005)), expected)


def test_patterns_of_long_sequences_are_counted_where_they_are_read(spark):
    """A sequence that holds all patterns must not become a row for each of them in between."""
    rows = [alert(FAMILIES[i % 5 if i % 7 else i % 3], START + i * HOUR / 60, client=client) for client in range(40) for i in range(120)]
    found = sequences.attack_sequences(spark.createDataFrame(rows, ALERT_SCHEMA))
    listed = rows_of(found)
    assert len(listed) == sum(5**n for n in range(2, 6)) and {r[1:] for r in listed} == {(40, 40, 1.0)}
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_templates_match_all_pairs(spark):
    rng = random.Random(2)
    names = ["ana", "luis", "eva", "Ana"]
    planted = [
        lambda: f"login fallido para {rng.choice(names)} desde 10.0.0.{rng.randrange(9)} con {rng.choice(names)}  agente x{rng.randrange(9)}",
        lambda: f"pico de {rng.randrange(99)} Mbps\tcontra {rng.choice(names)} en {rng.choice(names)} por {rng.choice(names)}",
        lambda: " ".join(rng.choice("ab") for _ in range(rng.randrange(1, 12))),
        lambda: rng.choice(["", " ", "\n", "uno", "dos"]),
    ]
    rows = [(rng.choice(FAMILIES), rng.choice(planted)()) for _ in range(500)] + [("dos", None)]
    split = [(family, tuple("<*>" if any(c in "0123456789" for c in word) else word for word in text.split())) for family, text in rows if text is not None]
    groups = []
    for words in {words for _, words in split}:
        near = [g for g in groups if any(len(w) == len(words) and 10 * sum(map(str.__eq__, w, words)) >= 7 * len(w) for w in g)]
        groups = [g for g in groups if g not in near] + [[words, *itertools.chain(*near)]]
    template = {w: " ".join(words[0] if len(set(words)) == 1 else "<*>" for words in zip(*group)) for group in groups for w in group}
    expected = collections.defaultdict(list)
    for family, words in split:
        expected[template[words]].append(family)
    found = templates.alert_message_templates(spark.createDataFrame(rows, "familia string, detalle string"))
    assert_same_rows(rows_of(found), [(t, len(f), sorted(set(f))) for t, f in expected.items()])
    assert "login fallido para <*> desde <*> con <*> agente <*>" in expected


def test_customers_of_any_period_are_close(spark, tmp_path):
    table, alerts = str(tmp_path / "summaries"), read_alerts(spark, data_dir("sf0.01"))
    for part in range(2):  # two loads, which share dates and customers
        periods.add_customer_summaries(alerts.where(F.pmod(F.xxhash64("id", "ip"), F.lit(2)) == part), table)
    day = lambda month, number: dt.date(2024, month, number)
    asked = [(day(1, 1), day(3, 31)), (day(1, 5), day(1, 5)), (day(2, 1), day(2, 29)), (day(3, 2), day(3, 1)), (day(6, 1), day(6, 2)), (day(1, 20), day(2, 3))] * 2
    found = rows_of(periods.customers_in_any_period(spark, table, asked))
    assert len(found) == 6
    for first, last, estimate in found:
        exact = alerts.where(F.col("fecha").between(first, last)).agg(F.count_distinct("id_cliente")).first()[0]
        assert abs(estimate - exact) <= 0.05 * exact, (first, last)
    dates = alerts.where("fecha is not null").select("fecha").distinct().count()
    assert periods.customers_in_any_period(spark, table).count() == 3 * dates


def test_jobs_run_on_odd_tables(spark):
    assert jobs.alert_message_templates(spark, data_dir("odd")).agg(F.sum("alerts")).first()[0] > 0
    assert {"198.51.100.23/32"} <= {r.network for r in jobs.attacking_networks(spark, data_dir("odd")).collect()}
