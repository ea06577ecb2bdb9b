"""Session settings the jobs are tuned for.

`configure` applies them to an existing session (only the ones the session
does not set already, so cluster-wide settings win); `build_session` creates a
session with them. The settings matter at large scale:

- Adaptive execution re-plans each stage from the sizes actually shuffled:
  it coalesces small partitions, switches joins to broadcast when a side
  turns out small, and splits skewed partitions (a hot address or customer
  can hold a third of a feed).
- Shuffle partitions start high and are coalesced to the advisory size, so
  one setting fits both a day of alerts and a year of them.
- Input splits of 256 MB keep scan tasks few but short.
- Streaming state lives in RocksDB, off the JVM heap, so per-key state (one
  row per address or customer) can exceed executor memory.
- Time is read as wall-clock time in UTC; instants are zone-free anyway.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply the scale settings the session does not already set (and `overrides` always)."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    for key, value in (overrides or {}).items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "alertscope", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with the scale settings; keyword overrides use Spark setting names with dots."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
