"""Risk scoring of the free-text sensor label and the overall risk level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score of each upper-cased risk label; anything else (other words, padded or
# mis-accented spellings, NULL) is unscored. The accented letter is the
# precomposed U+00CD.
RISK_SCORES = {
    "BAJO": 1,
    "MEDIO": 2,
    "ALTO": 3,
    "CRÍTICO": 4,
    "CRITICO": 4,
    "CRÍTICA": 4,
    "CRITICA": 4,
}

# Risk level labels, lowest first, and the mean score at which each higher
# label starts (a mean exactly on a threshold takes the higher label).
RISK_LABELS = ("BAJO", "MEDIO", "ALTO", "CRÍTICO")
RISK_THRESHOLDS = (1.5, 2.5, 3.5)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_upper(riesgo: Column | str) -> Column:
    """Upper-cased label (Unicode rules), not trimmed and not accent-folded."""
    return F.upper(_col(riesgo))


def risk_score(riesgo: Column | str) -> Column:
    """Integer score 1-4 of a raw risk label, NULL when the label is unscored."""
    u = risk_upper(riesgo)
    expr = None
    for score in sorted(set(RISK_SCORES.values())):
        labels = [k for k, v in RISK_SCORES.items() if v == score]
        cond = u == labels[0] if len(labels) == 1 else u.isin(*labels)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(None)).cast("int")


def mean_or_zero(mean: Column | str) -> Column:
    """A missing mean (nothing scored) counts as 0."""
    return F.coalesce(_col(mean).cast("double"), F.lit(0.0))


def risk_label(mean: Column | str) -> Column:
    """Label of a mean score; NULL or no scored alerts gives the lowest label."""
    m = mean_or_zero(mean)
    expr = F.when(m < RISK_THRESHOLDS[0], F.lit(RISK_LABELS[0]))
    for threshold, label in zip(RISK_THRESHOLDS[1:], RISK_LABELS[1:-1]):
        expr = expr.when(m < threshold, F.lit(label))
    return expr.otherwise(F.lit(RISK_LABELS[-1]))
