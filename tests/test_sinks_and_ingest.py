"""Round trips: JSON records, sliced JDBC reads, incremental and streaming loads."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pyarrow.parquet as pq

from alertscope.plans import refresh
from alertscope.schema import ALERT_SCHEMA, FEED_TABLES, TYPES_TABLE
from alertscope.sources import read_alerts, read_attack_types
from alertscope.streaming import (
    read_streaming_report,
    start_streaming_report,
)
from tests.conftest import AS_OF, assert_same_rows, data_dir, rows_of
from tests.fixtures import GOLDEN_AS_OF, GOLDEN_EXPECTED, GOLDEN_ROWS, write_feeds

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_dashboard_refresh_writes_every_report(spark, tmp_path):
    loc = write_feeds(spark, str(tmp_path / "feeds"), GOLDEN_ROWS)
    out = str(tmp_path / "dashboard")
    records = refresh.refresh_dashboard(read_alerts(spark, loc), read_attack_types(spark, loc), out, GOLDEN_AS_OF)
    assert sorted(os.listdir(out)) == sorted(refresh.LIVE_REPORTS)
    for name in refresh.LIVE_REPORTS:
        lines = []
        for part in sorted(os.listdir(os.path.join(out, name))):
            if part.startswith("part-"):
                with open(os.path.join(out, name, part), encoding="utf-8") as fh:
                    lines += [json.loads(line) for line in fh if line.strip()]
        expected = [list(r) for r in GOLDEN_EXPECTED[name]]
        assert [list(rec.values()) for rec in lines] == expected, name
    kpis = [json.loads(r.record) for r in records.where("report = 'kpis'").collect()]
    assert kpis == [{"total_alertas": 12, "ultimas_24h": 4, "nivel_riesgo": "ALTO", "clientes_afectados": 6}]
    by_day = [json.loads(r.record) for r in records.where("report = 'attacks_by_day'").orderBy("pos").collect()]
    assert by_day[-1] == {"date": "None", "count": 1}


def test_null_fields_are_written(spark, tmp_path):
    types = [(1, None)]
    rows = [("phishing", 1, 1, dt.date(2024, 3, 10), "10:00:00", "bajo", 1, "a", None)]
    loc = write_feeds(spark, str(tmp_path / "feeds"), rows, types)
    records = refresh.refresh_dashboard(read_alerts(spark, loc), read_attack_types(spark, loc), str(tmp_path / "d"), AS_OF)
    rec = records.where("report = 'attacks_by_type'").first().record
    assert json.loads(rec) == {"name": None, "value": 1}


def _derby_with(spark, loc):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    for table in list(FEED_TABLES.values()) + [TYPES_TABLE]:
        spark.read.parquet(f"{loc}/{table}.parquet").write.jdbc(url, table, properties=DERBY)
    return url


def _land(sf_dir, landing, index, slices):
    for table in FEED_TABLES.values():
        data = pq.read_table(os.path.join(sf_dir, f"{table}.parquet"))
        n = data.num_rows
        lo, hi = n * index // slices, n * (index + 1) // slices
        os.makedirs(os.path.join(landing, f"{table}.parquet"), exist_ok=True)
        pq.write_table(data.slice(lo, hi - lo), os.path.join(landing, f"{table}.parquet", f"part-{index}.parquet"))
    types = os.path.join(landing, f"{TYPES_TABLE}.parquet")
    if not os.path.exists(types):
        pq.write_table(pq.read_table(os.path.join(sf_dir, f"{TYPES_TABLE}.parquet")), types)


def test_streaming_report_keeps_only_recent_own_snapshots(spark, tmp_path):
    src = data_dir("sf0.001")
    landing = str(tmp_path / "landing")
    for i in range(4):
        _land(src, landing, i, 4)
    q = start_streaming_report(
        spark, "attacks_by_day", landing, str(tmp_path / "r"), str(tmp_path / "c"), available_now=True,
        keep_snapshots=2, max_files_per_trigger=1,
    )
    q.awaitTermination()
    snapshots = os.listdir(str(tmp_path / "r" / "snapshots"))
    assert len(snapshots) == 2
    assert q.lastProgress is not None and q.lastProgress["batchId"] >= 3
    got = rows_of(read_streaming_report(spark, str(tmp_path / "r")))
    want = rows_of(read_alerts(spark, src).groupBy("fecha").count())
    assert_same_rows(got, want)


def test_all_reports_come_from_one_count_of_the_alerts(spark):
    src = data_dir("sf0.001")
    records, summary = refresh.dashboard_records(read_alerts(spark, src), read_attack_types(spark, src), AS_OF)
    leaves = records._jdf.queryExecution().withCachedData().collectLeaves()
    summary.unpersist()
    # Besides the kept summary, only the types are read.
    assert [leaves.apply(i).nodeName() == "InMemoryRelation" for i in range(leaves.size())].count(False) == 1


def test_summary_counts_null_keys_and_repeated_alerts(spark):
    day = dt.date(2024, 3, 31)
    rows = [("dos", 1, 1, day, 0, None, "alto", 7, "192.0.2.1", "ES")] * 2 + [("dos", None, None, None, None, None, None, None, None, None)]
    found = refresh.dashboard_summary(spark.createDataFrame(rows, ALERT_SCHEMA), AS_OF).collect()
    counts = {(r.grp, None if r.grp == "total" else r[r.grp]): r.n for r in found}
    keys = {"id_tipo": 1, "hour": 0, "fecha": day, "country": "ES", "ip": "192.0.2.1", "id_cliente": 7}
    assert counts == {(k, v): 2 for k, v in keys.items()} | {(k, None): 1 for k in keys} | {("total", None): 3}
    assert refresh.dashboard_summary(spark.createDataFrame([], ALERT_SCHEMA), AS_OF).count() == 0
