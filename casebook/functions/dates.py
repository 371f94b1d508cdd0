"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_short_date(col: Column) -> Column:
    """Parse 'd/M/yy' text (zero padding optional) into a date.

    Two-digit years 00-49 mean 20xx and 50-99 mean 19xx. Text that does not
    parse gives NULL.
    """
    parts = F.split(F.trim(col), "/")
    day = F.get(parts, 0).try_cast("int")
    month = F.get(parts, 1).try_cast("int")
    year_text = F.get(parts, 2)
    yy = year_text.try_cast("int")
    year = F.when(yy < 50, yy + 2000).otherwise(yy + 1900)
    well_formed = (F.size(parts) == 3) & year_text.rlike("^[0-9]{2}$")
    canonical = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    return F.when(well_formed, F.try_to_date(canonical, "y-M-d"))


def minutes_crossed(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: 10:00:59 to 10:01:01 is 1."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))
