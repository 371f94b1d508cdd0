"""Expected sales and lasting changes of level in weekly store sales.

Both jobs sum the clean weekly rows in parallel first. What remains per series is
one total a week, so each series fits into one task whatever the sales behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.plans.weekly_sales import ANCHOR, clean_weekly_sales
from casebook.sources import read_table

SHORTEST_PERIOD = 4
# Costs closer than this share of a series' spread count as equal.
EQUAL_COST = 1e-9


def sales_without_change(clean: DataFrame, change_date: str = ANCHOR) -> DataFrame:
    """Weekly sales since ``change_date`` next to what season and year alone let expect.

    For each region and platform, the logarithms of the weekly totals before the
    change are fitted as an effect of the year plus one of the week of the year.
    Where those totals don't determine the sum of both effects, nothing is
    expected. Totals of 0 or less are left out.
    """
    keys = ["region", "platform"]
    weeks = (
        clean.filter(F.col("week_date").isNotNull())
        .groupBy(*keys, "calendar_year", "week_number")
        .agg(F.sum("sales").alias("actual_sales"), (F.min("week_date") < F.to_date(F.lit(change_date))).alias("before"))
        .filter("actual_sales > 0")
    )

    def expect(series: pd.DataFrame) -> pd.DataFrame:
        effects = pd.get_dummies(series[["calendar_year", "week_number"]].astype(str)).to_numpy(float)
        before = series["before"].to_numpy(bool)
        asked = series[~before].copy()
        fitted, new = effects[before], effects[~before]
        inverse = np.linalg.pinv(fitted) if len(fitted) else np.zeros((effects.shape[1], 0))
        known = np.isclose(new @ inverse @ fitted, new, atol=1e-6).all(axis=1) if len(fitted) else np.zeros(len(new), bool)
        expected = np.exp(new @ inverse @ np.log(series["actual_sales"].to_numpy(float)[before]))
        asked["expected_sales"] = pd.Series(expected, asked.index).astype(object).where(known, None)
        return asked.drop(columns="before")

    schema = weeks.drop("before").withColumn("expected_sales", F.lit(None).cast("double")).schema
    # One row per week of a region and platform: as many as the calendar has.
    expected = weeks.groupBy(*keys).applyInPandas(expect, schema)
    difference = F.col("actual_sales") - F.col("expected_sales")
    return expected.select(
        *keys, "calendar_year", "week_number", "actual_sales", "expected_sales",
        difference.alias("difference"), (100 * difference / F.col("expected_sales")).alias("percentage"),
    )


def level_periods(totals: np.ndarray, shortest: int = SHORTEST_PERIOD) -> list[int]:
    """Where the periods of a series begin, cut so that levels explain it best.

    A cut costs the squared distances of all totals to their period's mean, and
    per period twice the series' variance times the logarithm of its length. Of
    equal costs, fewer periods win, then earlier cuts.
    """
    n = len(totals)
    if n < 2 * shortest:
        return [0]
    values = totals - totals.mean()
    sums, squares = (np.append(0, np.cumsum(x)) for x in (values, values**2))
    price, equal = 2 * values.var() * np.log(n), EQUAL_COST * max(squares[-1], 1e-300)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts: list[tuple] = [()] * (n + 1)
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + spread + price
        near = np.flatnonzero(total <= total.min() + equal)
        best = min(near.tolist(), key=lambda s: (len(cuts[s]), cuts[s], s))
        cost[end], cuts[end] = total[best], (*cuts[best], best)
    return list(cuts[n])


def store_sales_shifts(clean: DataFrame, shortest: int = SHORTEST_PERIOD) -> DataFrame:
    """Periods in which a store's weekly sales on a platform kept their level.

    One row per period with its first and last week, number of weeks, mean and
    the change in percent from the period before; NULL for the first period and
    after a mean of 0.
    """
    series = (
        clean.filter(F.col("week_date").isNotNull())
        .groupBy("store_id", "platform", "week_date")
        .agg(F.sum("sales").alias("sales"))
        .groupBy("store_id", "platform")
        # One element a week.
        .agg(F.sort_array(F.collect_list(F.struct("week_date", "sales"))).alias("weeks"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [level_periods(np.array([w["sales"] for w in weeks], float), shortest) for weeks in batch.column("weeks").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.list_(pa.int32()))], [*batch.schema.names, "starts"])

    schema = series.withColumn("starts", F.array().cast("array<int>")).schema
    cuts = series.mapInArrow(cut, schema)
    period = F.slice("weeks", F.col("first") + 1, F.coalesce(F.get("starts", F.col("i") + 1), F.size("weeks")) - F.col("first"))
    mean = lambda weeks: F.aggregate(weeks, F.lit(0).cast("long"), lambda total, w: total + w["sales"]) / F.size(weeks)
    periods = cuts.select("*", F.posexplode("starts").alias("i", "first")).withColumn("period", period)
    before = F.slice("weeks", F.get("starts", F.col("i") - 1) + 1, F.col("first") - F.get("starts", F.col("i") - 1))
    periods = periods.withColumns({"mean_sales": mean(F.col("period")), "before": F.when(F.col("i") > 0, mean(before))})
    return periods.select(
        "store_id", "platform",
        F.get("period", F.lit(0))["week_date"].alias("start_date"),
        F.element_at("period", -1)["week_date"].alias("end_date"),
        F.size("period").cast("long").alias("weeks"),
        "mean_sales",
        (100 * (F.try_divide("mean_sales", "before") - 1)).alias("change"),
    )


def run_sales_without_packaging_change(spark: SparkSession, root: str) -> DataFrame:
    return sales_without_change(clean_weekly_sales(read_table(spark, root, "weekly_sales")))


def run_store_sales_shifts(spark: SparkSession, root: str) -> DataFrame:
    return store_sales_shifts(clean_weekly_sales(read_table(spark, root, "weekly_sales")))
