"""Reusable DataFrame operators."""

from tallyframe.operators.dedup import latest_by_time, latest_per_key
from tallyframe.operators.ranking import check_k, sort_by_key, top_k, top_k_ascending, top_k_per_group
from tallyframe.operators.relational import (
    avg_by_key,
    count_by_key,
    distinct_scores,
    explode_tokens,
    in_range,
    join_labels,
    project_fields,
    sum_by_keys,
)
from tallyframe.operators.sessions import sessionize

__all__ = [
    "avg_by_key",
    "check_k",
    "count_by_key",
    "distinct_scores",
    "explode_tokens",
    "in_range",
    "join_labels",
    "latest_by_time",
    "latest_per_key",
    "project_fields",
    "sessionize",
    "sort_by_key",
    "sum_by_keys",
    "top_k",
    "top_k_ascending",
    "top_k_per_group",
]
