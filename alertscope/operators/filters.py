"""Row filters over the unified alerts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope.functions.instants import as_of_literal, calendar_cutoff, rolling_cutoff


def within_last(
    alerts: DataFrame,
    as_of: str | dt.datetime | None,
    window: dt.timedelta | str | int,
    upper_bound: bool = False,
) -> DataFrame:
    """Alerts whose instant is at or after `as_of - window`; NULL instants drop out.

    There is no upper bound unless asked for, so future-dated alerts stay. The
    redundant `fecha` predicate is implied by `ts >= cutoff` (an instant is at
    most one day after its date's midnight); it is what lets a date-partitioned
    table prune partitions and the Parquet reader skip row groups by date.
    """
    cutoff = rolling_cutoff(as_of, window)
    cond = (F.col("ts") >= cutoff) & (F.col("fecha") >= F.date_sub(cutoff.cast("date"), 1))
    if upper_bound:
        cond = cond & (F.col("ts") < as_of_literal(as_of))
    return alerts.where(cond)


def since_calendar_days(alerts: DataFrame, as_of: str | dt.datetime | None, days: int = 7) -> DataFrame:
    """Alerts dated on or after the calendar day `days` days before `as_of` (no upper bound)."""
    return alerts.where(F.col("fecha") >= calendar_cutoff(as_of, days))


def with_known_country(alerts: DataFrame) -> DataFrame:
    """Drop alerts without a country; the empty string is a country."""
    return alerts.where(F.col("country").isNotNull())


def with_known_ip(alerts: DataFrame) -> DataFrame:
    """Drop alerts without a source address; the empty string is an address."""
    return alerts.where(F.col("ip").isNotNull())


def select_families(alerts: DataFrame, families: Iterable[str]) -> DataFrame:
    """Keep the chosen families; on a union of literal branches this removes whole scans."""
    return alerts.where(F.col("familia").isin(list(families)))
