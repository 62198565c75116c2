"""DataFrame -> DataFrame operators built only from Spark's own expressions."""

from .normalize import (clean_by_type, clean_strings, conform, fold_names,
                        parse_counters, split_valid, stamp, stringify,
                        to_clean_text)
from .relational import (broadcast_if_small, latest_per_key, latest_with_ties,
                         left_join_hot_right, union_all, union_tagged,
                         unpivot_positive)

__all__ = [
    "broadcast_if_small", "clean_by_type", "clean_strings", "conform",
    "fold_names", "latest_per_key", "latest_with_ties", "left_join_hot_right",
    "parse_counters", "split_valid", "stamp", "stringify", "to_clean_text",
    "union_all", "union_tagged", "unpivot_positive",
]
