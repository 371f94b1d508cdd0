"""Column expressions shared by the jobs."""

from casebook.functions.text import missing_to_null, parse_id_list, strip_suffix
from casebook.functions.numeric import exact_pct, ratio_pct, round_half_up, trunc_div, trunc_mean
from casebook.functions.dates import minutes_crossed, parse_short_date

__all__ = [
    "missing_to_null",
    "parse_id_list",
    "strip_suffix",
    "exact_pct",
    "ratio_pct",
    "round_half_up",
    "trunc_div",
    "trunc_mean",
    "minutes_crossed",
    "parse_short_date",
]
