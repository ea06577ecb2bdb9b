"""Snapshot tables: whole-table rewrites that readers see atomically.

A table is a folder of snapshots, `<table>/snapshots/<id>/`, each written by
one Spark job. Spark's output committer writes `_SUCCESS` into a snapshot
only after every task's files are in place, so readers take the newest
snapshot that has the marker: a rewrite is all-or-nothing, and a failed or
running rewrite is never seen. Nothing is deleted; older snapshots stay for
rollback until the table's owner expires them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "snapshots"
COMMIT_MARKER = "_SUCCESS"


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs keep their default output and streaming checkpoints there. A missing
    setting is an error on every master: a machine-local folder would not
    survive the loss of that machine, nor be seen by the other ones.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share before running this job")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_work_dir(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def new_snapshot_id(prefix: str = "") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(
    df: DataFrame,
    table: str,
    partition_by: tuple[str, ...] = (),
    fmt: str = "parquet",
    snapshot_id: str | None = None,
) -> str:
    """Write `df` as a new snapshot of `table`; returns the snapshot folder.

    With `partition_by`, rows land in Hive-style folders, NULL values in the
    `__HIVE_DEFAULT_PARTITION__` folder of their column.
    """
    path = f"{table.rstrip('/')}/{SNAPSHOTS}/{snapshot_id or new_snapshot_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def remove_own_snapshot(spark: SparkSession, path: str) -> None:
    """Delete a snapshot folder that the caller itself wrote earlier in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed snapshot of `table`, or None."""
    root = f"{table.rstrip('/')}/{SNAPSHOTS}"
    for name in reversed(list_dirs(spark, root)):
        if path_exists(spark, f"{root}/{name}/{COMMIT_MARKER}"):
            return f"{root}/{name}"
    return None


def read_snapshot(spark: SparkSession, table: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """The newest committed snapshot of `table`."""
    path = latest_snapshot(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {table}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
