"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from alertscope.schema import FEED_TABLES, TYPES_TABLE

# Instant the time-relative reports are checked at.
AS_OF = "2024-03-31 12:30:00"

TABLES = tuple(FEED_TABLES.values()) + (TYPES_TABLE,)


def data_dir(name: str) -> str:
    """A test-data folder (`sf0.001`, `sf0.01`, `sf0.1`, `odd`) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="alertscope-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("alertscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Keep a checkpoint folder the environment configures; set a scratch one only where none is set.
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="alertscope-run-")


def run_duckdb(sql: str, location: str, as_of: str = AS_OF) -> list[tuple]:
    """Run DuckDB SQL over the tables of a data folder, registered as views."""
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(location, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql.replace("{as_of}", as_of)).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = norm_rows(actual), norm_rows(expected)
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
        a, e = sorted(a, key=key), sorted(e, key=key)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
