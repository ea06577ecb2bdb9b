"""Display labels used by the dashboard's JSON records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_label(fecha: Column | str) -> Column:
    """ISO text `YYYY-MM-DD` of a date; a missing date reads `None`."""
    return F.coalesce(_col(fecha).cast("string"), F.lit("None"))


def hour_label(hour: Column | str) -> Column:
    """Two-digit hour plus `:00`; NULL hour stays NULL."""
    h = _col(hour)
    return F.when(h.isNotNull(), F.format_string("%02d:00", h))
