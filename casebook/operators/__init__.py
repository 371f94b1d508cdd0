"""Table operators shared by the jobs of several domains."""

from casebook.operators.ranking import join_null_safe, keep_top_ties, top_k
from casebook.operators.quantiles import exact_percentiles
from casebook.operators.intervals import attribute_intervals
from casebook.operators.partitions import partition_by_rows

__all__ = [
    "keep_top_ties",
    "join_null_safe",
    "top_k",
    "exact_percentiles",
    "attribute_intervals",
    "partition_by_rows",
]
