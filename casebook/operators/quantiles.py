"""Exact percentiles with linear interpolation, computed from value counts.

Values are first counted per (group, value). That count is pre-aggregated
on the map side, so the shuffle carries one row per distinct value and
partition, and a group with a huge number of rows costs no more than its
number of distinct values. Cumulative counts then locate the values at
positions floor((n-1)p) and ceil((n-1)p) of each group's sorted list.

The cumulative counts are taken without sorting a whole group in one task:
every value falls into a bin that depends on the value alone, each bin sums
its counts per group, a window over those few sums gives every bin its
starting offset, and the running count is then taken inside each bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.ranking import join_null_safe

# Bins for each factor e of a value's size: neighbours in a bin differ by 0.4% or less than one.
BINS_PER_E = 256


def value_bin(value: Column) -> Column:
    """A bin number that never falls as ``value`` grows; a double has some 180,000 bins per sign."""
    number = value.cast("double")
    return F.signum(number) * F.floor(F.log1p(F.abs(number)) * BINS_PER_E)


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
) -> DataFrame:
    """One row per group of ``keys`` with a column per entry of ``probs``.

    For a group's n sorted values v[0..n-1], percentile p is the value at
    position (n-1)p, linearly interpolated between neighbours. NULL values
    are ignored; groups without values are absent. NULL keys form a group.
    """
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    binned = counts.withColumn("__bin", value_bin(F.col(value)))
    partial = binned.groupBy("__bin", *keys).agg(F.sum("__n").alias("__pn"))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    earlier = group.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (bin, group), however many values a group has.
    offsets = partial.select(
        "__bin",
        *keys,
        F.coalesce(F.sum("__pn").over(earlier), F.lit(0)).alias("__off"),
        F.sum("__pn").over(group).alias("__total"),
    )
    if not keys:
        offsets = F.broadcast(offsets)
    upto = (
        Window.partitionBy("__bin", *keys)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = join_null_safe(binned, offsets, ["__bin", *keys]).select(
        *keys,
        F.col(value).cast("double").alias("__v"),
        (F.col("__off") + F.sum("__n").over(upto) - F.col("__n")).alias("__lo"),
        (F.col("__off") + F.sum("__n").over(upto)).alias("__hi"),
        "__total",
    )
    targets = []
    for name, p in probs.items():
        pos = (F.col("__total") - 1) * F.lit(p)
        targets.append(
            F.struct(
                F.lit(name).alias("name"),
                pos.alias("pos"),
                F.floor(pos).alias("below"),
                F.ceil(pos).alias("above"),
            )
        )
    exploded = ranked.select("*", F.explode(F.array(*targets)).alias("__t"))
    # A distinct value covers 0-based positions [__lo, __hi).
    covers_below = (F.col("__t.below") >= F.col("__lo")) & (F.col("__t.below") < F.col("__hi"))
    covers_above = (F.col("__t.above") >= F.col("__lo")) & (F.col("__t.above") < F.col("__hi"))
    picked = (
        exploded.filter(covers_below | covers_above)
        .groupBy(*keys, F.col("__t.name").alias("__name"))
        .agg(
            F.max(F.when(covers_below, F.col("__v"))).alias("__vb"),
            F.max(F.when(covers_above, F.col("__v"))).alias("__va"),
            F.first("__t.pos").alias("__pos"),
            F.first("__t.below").alias("__below"),
        )
        .withColumn(
            "__p",
            F.col("__vb") + (F.col("__pos") - F.col("__below")) * (F.col("__va") - F.col("__vb")),
        )
    )
    result = picked.groupBy(*keys).pivot("__name", list(probs)).agg(F.first("__p"))
    return result.select(*keys, *[F.col(name).cast("double").alias(name) for name in probs])
