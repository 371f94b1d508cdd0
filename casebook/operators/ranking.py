"""Ranking operators: top-k and best rows with ties.

None of them sorts a whole fact table inside a window: ties are found by
aggregating the best value per group and joining it back, which Spark
pre-aggregates on the map side, so one huge group never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, k: int, tie_break: list[str]) -> DataFrame:
    """The ``k`` rows with the highest ``metric``, ties broken by ``tie_break`` ascending.

    Spark runs this as a per-partition top-k followed by a merge of k rows
    per partition (TakeOrderedAndProject), never a full sort.
    """
    return df.orderBy(F.col(metric).desc(), *[F.col(c).asc() for c in tie_break]).limit(k)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where a NULL key matches a NULL key."""
    renamed = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    condition = [F.col(k).eqNullSafe(F.col(f"__right_{k}")) for k in keys]
    return left.join(renamed, condition).drop(*[f"__right_{k}" for k in keys])


def keep_top_ties(df: DataFrame, keys: list[str], metric: str) -> DataFrame:
    """Rows whose ``metric`` equals the maximum of their group; all ties kept.

    With no ``keys`` the maximum is taken over the whole table.
    """
    best_name = "__best"
    if keys:
        best = df.groupBy(*keys).agg(F.max(metric).alias(best_name))
        joined = join_null_safe(df, best, keys)
    else:
        best = df.agg(F.max(metric).alias(best_name))
        joined = df.join(F.broadcast(best), F.col(metric) == F.col(best_name))
    return joined.filter(F.col(metric) == F.col(best_name)).drop(best_name)
