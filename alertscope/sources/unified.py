"""The unified alert table every report can read instead of the raw feeds.

It holds the canonical alert columns for all five feeds, partitioned by
`fecha` so the rolling reports prune whole days, and it is rewritten as a
new snapshot on each run so readers never see a half-written table.

Single dates of a snapshot can be corrected later. A correction is a folder
beside the snapshots, `<table>/corrections/<snapshot>/<id>/`: `changes` says
what differed, `alerts` holds all rows of those dates. It counts from the
moment Spark commits `alerts`, its last part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.schema import ALERT_COLUMNS, ALERT_SCHEMA, FAMILIES
from alertscope.sources.feeds import read_alerts
from alertscope.sources.tables import COMMIT_MARKER, latest_snapshot, list_dirs, new_snapshot_id, path_exists, read_snapshot, write_snapshot

CORRECTIONS = "corrections"


def write_unified_alerts(alerts: DataFrame, table: str) -> str:
    """Write conformed alerts as a new snapshot partitioned by `fecha`; returns its folder.

    A malformed `hora` fails the write (see `hora_to_micros`), so no snapshot
    is committed from a broken export.
    """
    return write_snapshot(alerts.select(*ALERT_COLUMNS), table, partition_by=("fecha",))


def _on_dates(changes: DataFrame) -> Column:
    """Whether a row has one of the dates in `changes`, of which NULL may be one."""
    dates = [row.fecha for row in changes.select("fecha").distinct().collect()]
    known = F.coalesce(F.col("fecha").isin([d for d in dates if d]), F.lit(False))
    return known | F.col("fecha").isNull() if None in dates else known


def _corrections(spark: SparkSession, table: str) -> str:
    """Folder of the corrections of the table's newest snapshot."""
    snapshot = latest_snapshot(spark, table)
    if snapshot is None:
        raise FileNotFoundError(f"no committed snapshot under {table}")
    return f"{table.rstrip('/')}/{CORRECTIONS}/{snapshot.rpartition('/')[2]}"


def read_unified_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed unified alert table with its corrections, columns in canonical order."""
    alerts = read_snapshot(spark, table, schema=ALERT_SCHEMA).select(*ALERT_COLUMNS)
    root = _corrections(spark, table)
    for name in list_dirs(spark, root):
        if path_exists(spark, f"{root}/{name}/alerts/{COMMIT_MARKER}"):
            corrected = spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/{name}/alerts").select(*ALERT_COLUMNS)
            alerts = alerts.where(~_on_dates(spark.read.parquet(f"{root}/{name}/changes"))).unionByName(corrected)
    return alerts


def correct_unified_alerts(feeds: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Replace the dates that `changes` names by their rows in `feeds`; returns `changes` as stored.

    Files of other dates stay as they are. Readers see all corrected dates at
    once or none; a run that stops midway leaves nothing that they read.
    """
    spark = feeds.sparkSession
    folder = f"{_corrections(spark, table)}/{new_snapshot_id()}"
    changes.write.parquet(f"{folder}/changes")
    stored = spark.read.schema(changes.schema).parquet(f"{folder}/changes")
    if not stored.isEmpty():
        feeds.select(*ALERT_COLUMNS).where(_on_dates(stored)).write.partitionBy("fecha").parquet(f"{folder}/alerts")
    return stored


def unify_alert_feeds(spark: SparkSession, location: str, table: str, families=FAMILIES) -> DataFrame:
    """Read the raw feeds with their declared schemas, conform, stack and write the table.

    Returns the committed table as read back from storage.
    """
    write_unified_alerts(read_alerts(spark, location, families), table)
    return read_unified_alerts(spark, table)
