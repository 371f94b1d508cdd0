"""Point-in-interval attribution: match each event to every interval containing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attribute_intervals(
    events: DataFrame,
    intervals: DataFrame,
    time_col: str,
    start_col: str,
    end_col: str,
    times: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``events`` to every interval with ``start <= time <= end``.

    An event inside several intervals appears once per interval; an event in
    none, or with a NULL time, appears once with NULL interval columns.

    Each interval is entered under the calendar days it touches, so the match
    is an equality join on the day, and the exact bounds are compared only
    there. Days before the first and after the last event are left out: an
    interval without an end in sight costs no more days than the events span.
    That span is read from ``times``, a table with the same ``time_col`` that is
    cheaper to read than ``events``, where one is given.
    """
    day = "__day"
    read = events if times is None else times
    first = read.agg(F.to_date(F.min(time_col))).scalar()
    last = read.agg(F.to_date(F.max(time_col))).scalar()
    bounds = intervals.withColumns(
        {"__first": F.greatest(F.to_date(start_col), first), "__last": F.least(F.to_date(end_col), last)}
    )
    by_day = (
        bounds.filter(F.col("__first") <= F.col("__last"))
        .withColumn(day, F.explode(F.sequence("__first", "__last")))
        .drop("__first", "__last")
    )
    keyed = events.withColumn(day, F.to_date(time_col))
    inside = (F.col(time_col) >= F.col(start_col)) & (F.col(time_col) <= F.col(end_col))
    return keyed.join(by_day, (keyed[day] == by_day[day]) & inside, "left").drop(day)
