"""Relational steps with real logic, shared by the analyses."""

from roadlens.operators.dedup import (
    ascending_nulls_last,
    first_per_key,
    first_per_key_all_columns,
    row_digest,
    smallest_per_key,
)
from roadlens.operators.matching import (
    BROADCAST_ROW_LIMIT,
    keys_of,
    matching,
    matching_distinct,
    matching_top_values,
    not_matching,
    not_matching_distinct,
)
from roadlens.operators.ranking import (
    rank_slice,
    ranking_order,
    top_k,
    top_per_group,
    with_position,
)

__all__ = [
    "BROADCAST_ROW_LIMIT",
    "ascending_nulls_last",
    "first_per_key",
    "first_per_key_all_columns",
    "keys_of",
    "matching",
    "matching_distinct",
    "matching_top_values",
    "not_matching",
    "not_matching_distinct",
    "rank_slice",
    "ranking_order",
    "row_digest",
    "smallest_per_key",
    "top_k",
    "top_per_group",
    "with_position",
]
