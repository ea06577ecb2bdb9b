"""Readers and writers: Parquet feeds, the relational source, report sinks and the unified table."""

from alertscope.sources.feeds import (
    conform_feed,
    feed_path,
    read_alerts,
    read_attack_types,
    read_raw_feed,
    read_raw_feeds,
    union_alerts,
)

__all__ = [
    "conform_feed",
    "feed_path",
    "read_alerts",
    "read_attack_types",
    "read_raw_feed",
    "read_raw_feeds",
    "union_alerts",
]
