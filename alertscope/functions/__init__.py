"""Column expressions: time of day, instants, risk scores and display labels.

Every function returns a built-in Spark Column, so it stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from alertscope.functions.instants import (
    MICROS_PER_HOUR,
    MICROS_PER_DAY,
    as_of_literal,
    calendar_cutoff,
    day_of,
    event_time,
    hora_to_micros,
    hour_of_day,
    hour_of_timestamp,
    hour_start,
    micros_between,
    rolling_cutoff,
)
from alertscope.functions.labels import date_label, hour_label
from alertscope.functions.risk import (
    RISK_LABELS,
    mean_or_zero,
    risk_label,
    risk_score,
    risk_upper,
)

__all__ = [
    "MICROS_PER_HOUR",
    "MICROS_PER_DAY",
    "RISK_LABELS",
    "as_of_literal",
    "calendar_cutoff",
    "date_label",
    "day_of",
    "event_time",
    "hora_to_micros",
    "hour_label",
    "hour_of_day",
    "hour_of_timestamp",
    "hour_start",
    "micros_between",
    "mean_or_zero",
    "risk_label",
    "risk_score",
    "risk_upper",
    "rolling_cutoff",
]
