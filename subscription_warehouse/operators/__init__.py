"""Reusable DataFrame operators."""

from subscription_warehouse.operators.graph import connected_components, star_edges
from subscription_warehouse.operators.keys import latest_per_key, lookup_first
from subscription_warehouse.operators.ordering import newest_first, sequence_within_groups, with_global_rank
from subscription_warehouse.operators.running import running_totals
from subscription_warehouse.operators.sets import bag_difference, distinct_user_ids, table_diff, union_batches
from subscription_warehouse.operators.skew import heavy_keys, salted_join

__all__ = [
    "connected_components",
    "star_edges",
    "latest_per_key", "lookup_first", "newest_first", "sequence_within_groups", "with_global_rank",
    "bag_difference", "distinct_user_ids", "table_diff", "union_batches", "heavy_keys", "running_totals", "salted_join",
]
