"""Shuffles whose tasks stay the same size when the input grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task groups. Grouping takes several hundred bytes a row, and rows shrink to a few bytes in the shuffle.
ROWS_PER_TASK = 1_000_000


def partition_by_rows(
    df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK, counted: DataFrame | None = None
) -> DataFrame:
    """``df`` hash-partitioned by ``keys`` into as many partitions as its number of rows asks for.

    Adaptive execution merges partitions by their compressed bytes, so a task
    could get many millions of small rows. The rows are counted first, which
    reads no column of a stored table. ``counted`` is a table of about as many
    rows to count instead, for a ``df`` that takes long to compute.
    """
    parallel = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallel, (counted or df).count() // rows_per_task + 1), *keys)
