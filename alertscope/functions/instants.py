"""Time of day, alert instants and report cutoffs.

A raw alert carries its day (`fecha`, DATE) and its time of day (`hora`, text
`HH:MM:SS` or `HH:MM:SS.ffffff`, from 00:00:00 up to 24:00:00). The alert
instant is the day at midnight plus the time of day, as a zone-free
TIMESTAMP_NTZ, so `24:00:00` lands on the next midnight while the alert keeps
its own `fecha`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accepted time-of-day text: 00:00:00 to 23:59:59 with an optional six-digit
# fraction, or exactly 24:00:00 (end of the day).
HORA_PATTERN = r"^(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{6})?|24:00:00(\.000000)?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hora_to_micros(hora: Column | str) -> Column:
    """Microseconds since midnight of a `hora` text; NULL stays NULL.

    Malformed text fails the job through `raise_error` instead of turning into
    NULL, so a broken export can never silently shrink the reports.
    """
    h = _col(hora)
    micros = (
        F.substring(h, 1, 2).cast("bigint") * MICROS_PER_HOUR
        + F.substring(h, 4, 2).cast("bigint") * (60 * MICROS_PER_SECOND)
        + F.substring(h, 7, 2).cast("bigint") * MICROS_PER_SECOND
        + F.when(F.length(h) > 8, F.substring(h, 10, 6).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    )
    return (
        F.when(h.isNull(), F.lit(None).cast("bigint"))
        .when(h.rlike(HORA_PATTERN), micros)
        .otherwise(F.raise_error(F.concat(F.lit("malformed hora value: "), h)).cast("bigint"))
    )


def event_time(fecha: Column | str, hora_us: Column | str) -> Column:
    """Alert instant: the date at midnight plus the time of day; NULL if either is NULL."""
    return F.timestamp_add("MICROSECOND", _col(hora_us), _col(fecha).cast("timestamp_ntz"))


def hour_of_day(hora_us: Column | str) -> Column:
    """Hour part of the time of day (0 to 24); NULL when the time is NULL.

    Taken from the time itself, not from the instant, so alerts without a date
    still have an hour and `24:00:00` stays hour 24.
    """
    return F.floor(_col(hora_us) / F.lit(MICROS_PER_HOUR)).cast("int")


def hour_of_timestamp(ts: Column | str) -> Column:
    """Hour (0 to 23) of an instant."""
    return F.hour(_col(ts))


def day_of(ts: Column | str) -> Column:
    """Calendar day of an instant."""
    return _col(ts).cast("date")


def as_of_literal(as_of: str | dt.datetime | dt.date | None) -> Column:
    """The report instant as a zone-free timestamp column.

    None means the current wall-clock time of the session (`localtimestamp`),
    fixed once per query. Text and datetime values are taken as wall-clock
    times without any zone conversion.
    """
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(as_of, dt.date):
        return F.lit(as_of.isoformat()).cast("timestamp_ntz")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def interval_micros(window: dt.timedelta | str | int) -> int:
    if isinstance(window, dt.timedelta):
        return (window.days * 86_400 + window.seconds) * MICROS_PER_SECOND + window.microseconds
    if isinstance(window, int):
        return window * MICROS_PER_HOUR
    amount, unit = str(window).strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "second": MICROS_PER_SECOND, "minute": 60 * MICROS_PER_SECOND,
             "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY, "week": 7 * MICROS_PER_DAY}[unit]
    return int(amount) * scale


def rolling_cutoff(as_of: str | dt.datetime | None, window: dt.timedelta | str | int) -> Column:
    """`as_of` minus a duration (timedelta, text such as "24 hours", or whole hours)."""
    return F.timestamp_add("MICROSECOND", F.lit(-interval_micros(window)), as_of_literal(as_of))


def calendar_cutoff(as_of: str | dt.datetime | None, days: int) -> Column:
    """Midnight of the calendar day `days` days before the date of `as_of`, as a DATE."""
    return F.date_sub(as_of_literal(as_of).cast("date"), int(days))


def hour_start(ts: Column | str) -> Column:
    """The instant truncated to its whole hour, computed on wall-clock fields (no zone involved)."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, from its wall-clock fields.

    Built from the date and time-of-day fields so that no session time zone
    (and no daylight-saving gap) takes part.
    """
    t = _col(ts)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        days * MICROS_PER_DAY
        + F.hour(t).cast("bigint") * MICROS_PER_HOUR
        + F.minute(t).cast("bigint") * (60 * MICROS_PER_SECOND)
        + (seconds * MICROS_PER_SECOND).cast("bigint")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from `start` to `end` (zone-free timestamps)."""
    return epoch_micros(end) - epoch_micros(start)
