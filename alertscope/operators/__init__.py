"""Reusable DataFrame operators: filters, joins, grouped counts and top-k."""

from alertscope.operators.aggregates import count_by, fill_labels, top_k, top_k_per_group
from alertscope.operators.filters import (
    select_families,
    since_calendar_days,
    with_known_country,
    with_known_ip,
    within_last,
)
from alertscope.operators.joins import broadcast_if_small, join_attack_type

__all__ = [
    "broadcast_if_small",
    "count_by",
    "fill_labels",
    "join_attack_type",
    "select_families",
    "since_calendar_days",
    "top_k",
    "top_k_per_group",
    "with_known_country",
    "with_known_ip",
    "within_last",
]
