"""Column-agnostic operators that the analyses compose."""

from merchlens.operators.aggregates import (
    conditional_counts,
    distinct_values,
    global_metrics,
    group_count_distinct,
    group_metrics,
    ratio_of_means,
)
from merchlens.operators.components import components_of_pairs, connected_components
from merchlens.operators.dedupe import count_copies, keep_best_per_key
from merchlens.operators.ranking import (
    global_row_number,
    lower_median_by_group,
    previous_by_group,
    running_total_by_group,
    sorted_limit,
    top_k_dense,
)
from merchlens.operators.sessions import sessionize
from merchlens.operators.setops import key_difference, unmatched_rows
from merchlens.operators.shares import share_of_all, share_within_group

__all__ = [
    "conditional_counts", "distinct_values", "global_metrics", "group_count_distinct",
    "group_metrics", "ratio_of_means", "components_of_pairs",
    "connected_components", "count_copies",
    "keep_best_per_key", "global_row_number", "lower_median_by_group",
    "previous_by_group", "running_total_by_group", "sorted_limit", "top_k_dense",
    "sessionize", "key_difference", "unmatched_rows", "share_of_all", "share_within_group",
]
