"""Text cleanup expressions for raw, hand-typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def missing_to_null(col: Column) -> Column:
    """NULL for the spellings of a missing value: NULL, blank text or 'null' in any case."""
    trimmed = F.trim(col)
    return F.when((trimmed == "") | (F.lower(trimmed) == "null"), F.lit(None)).otherwise(col)


def parse_id_list(col: Column) -> Column:
    """Parse comma-separated integer ids into ``array<int>``.

    Entries are trimmed; blank or non-integer entries are dropped; order and
    repeats are kept ('7, 7' gives [7, 7]). A missing value or a list with
    no valid entry gives NULL.
    """
    cleaned = missing_to_null(col)
    ids = F.filter(
        F.transform(F.split(cleaned, ","), lambda x: F.trim(x).try_cast("int")),
        lambda x: x.isNotNull(),
    )
    return F.when(F.size(ids) > 0, ids)


def strip_suffix(col: Column, suffixes: list[str]) -> Column:
    """Trim, drop one trailing unit from ``suffixes`` (any case), trim again.

    Suffixes are tried in the given order, so list longer spellings first
    ('minutes' before 'minute').
    """
    trimmed = F.trim(col)
    lowered = F.lower(trimmed)
    result = trimmed
    for suffix in reversed(suffixes):
        result = F.when(
            lowered.endswith(suffix.lower()),
            F.substring(trimmed, F.lit(1), F.length(trimmed) - len(suffix)),
        ).otherwise(result)
    return F.trim(result)
