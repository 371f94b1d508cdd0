"""Audience interest metrics: schema repair, cleaning, key audits and coverage.

Inputs are ``interest_metrics`` (one row per interest and month, with the
month as raw 'MM-yyyy' text in ``month_year`` and its number in
``_month``; rows may lack an interest id or a month) and ``interest_map``
(id, interest_name, created_at), a lookup of interests.

The map is joined plainly, and Spark broadcasts it when its size allows. Key audits use
anti-joins and distinct counts instead of materialising a full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import exact_pct
from casebook.sources import read_table


METRIC_COLUMNS = ["_month", "interest_id", "old_month_year", "month_year"]


def normalize_interest_month(metrics: DataFrame) -> DataFrame:
    """Keep the raw month text as old_month_year and add month_year as the month's first day."""
    first_day = F.try_to_date(F.concat(F.lit("01-"), F.trim(F.col("month_year"))), "dd-MM-yyyy")
    return metrics.select(
        F.col("_month").cast("int").alias("_month"),
        F.col("interest_id").cast("long").alias("interest_id"),
        F.col("month_year").alias("old_month_year"),
        first_day.alias("month_year"),
    )


def interest_records_by_month(metrics: DataFrame) -> DataFrame:
    """Rows with an interest id per month; the NULL month first, then months descending."""
    return (
        metrics.groupBy(F.col("month_year").alias("time"))
        .agg(F.count("interest_id").alias("records"))
        .orderBy(F.col("time").desc_nulls_first())
    )


def drop_null_interest_rows(metrics: DataFrame) -> DataFrame:
    """Metric rows that carry an interest id; all others are removed."""
    return metrics.filter(F.col("interest_id").isNotNull())


def interest_key_reconciliation(interest_map: DataFrame, metrics: DataFrame) -> DataFrame:
    """Distinct ids on each side, metric rows missing from the map and map rows absent
    from the metrics (each unmatched count NULL when it is 0)."""
    ids = interest_map.select("id")
    metric_ids = metrics.select("interest_id").filter(F.col("interest_id").isNotNull()).distinct()
    unmatched_metrics = metrics.join(ids, metrics["interest_id"] == ids["id"], "left_anti").agg(F.count(F.lit(1)).alias("not_in_metric"))
    unmatched_map = interest_map.join(
        metric_ids, interest_map["id"] == metric_ids["interest_id"], "left_anti"
    ).agg(F.count(F.lit(1)).alias("not_in_map"))
    map_ids = interest_map.agg(F.count_distinct("id").alias("map_id_count"))
    metrics_ids = metric_ids.agg(F.count(F.lit(1)).alias("metrics_id_count"))
    nonzero = lambda c: F.when(F.col(c) > 0, F.col(c)).alias(c)
    return (
        map_ids.crossJoin(metrics_ids)
        .crossJoin(unmatched_metrics)
        .crossJoin(unmatched_map)
        .select("map_id_count", "metrics_id_count", nonzero("not_in_metric"), nonzero("not_in_map"))
    )


def _with_map(metrics: DataFrame, interest_map: DataFrame) -> DataFrame:
    lookup = interest_map.select("id", "interest_name", "created_at")
    return metrics.join(lookup, metrics["interest_id"] == lookup["id"])


def interest_detail(metrics: DataFrame, interest_map: DataFrame, interest_id: int) -> DataFrame:
    """Metric rows of one interest with a month, followed by its map columns."""
    rows = metrics.filter((F.col("interest_id") == interest_id) & F.col("_month").isNotNull())
    return _with_map(rows, interest_map).select(*METRIC_COLUMNS, "id", "interest_name", "created_at")


def metrics_before_creation(metrics: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Joined metric rows whose month starts before the interest was created."""
    month_start = F.col("month_year").cast("timestamp_ntz")
    return _with_map(metrics, interest_map).agg(
        F.count_if(month_start < F.col("created_at")).alias("records")
    )


def months_per_interest(metrics: DataFrame) -> DataFrame:
    """Distinct months per interest id, over rows with a month."""
    return (
        metrics.filter(F.col("month_year").isNotNull())
        .groupBy("interest_id")
        .agg(F.count_distinct("month_year").alias("total_months"))
    )


def interests_in_every_month(metrics: DataFrame, interest_map: DataFrame) -> DataFrame:
    """Names of interests present in every month of the metrics, sorted ignoring case."""
    months = metrics.filter(F.col("month_year").isNotNull()).agg(
        F.count_distinct("month_year").alias("__all")
    )
    full = (
        months_per_interest(metrics)
        .crossJoin(F.broadcast(months))
        .filter(F.col("total_months") == F.col("__all"))
    )
    names = interest_map.select("id", "interest_name")
    return (
        full.join(names, full["interest_id"] == names["id"])
        .select("interest_name")
        .distinct()
        .orderBy(F.lower("interest_name"), "interest_name")
    )


def _covered(metrics: DataFrame) -> DataFrame:
    """Interests per number of months present, those with at least that many (``reached``) and all (``known``)."""
    per_count = months_per_interest(metrics).groupBy("total_months").agg(
        F.count(F.lit(1)).alias("interests")
    )
    # One row per distinct month count: a handful of rows, so one window partition is fine.
    down = Window.orderBy(F.col("total_months").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_count.withColumns(
        {"reached": F.sum("interests").over(down), "known": F.sum("interests").over(Window.partitionBy())}
    )


def interest_month_coverage(metrics: DataFrame) -> DataFrame:
    """Interests per number of months present, with the cumulative share of interests
    having at least that many months, 2 dp."""
    share = exact_pct(F.col("reached"), F.col("known"))
    return _covered(metrics).select("total_months", "interests", share.alias("cumulative_percentage"))


def coverage_threshold(metrics: DataFrame, share: float = 90.0) -> DataFrame:
    """One row: the largest month count at which interests with at least that many
    months reach ``share`` percent of all interests (the coverage cut-off)."""
    reached = 100 * F.col("reached") >= share * F.col("known")
    return _covered(metrics).filter(reached).agg(F.max("total_months").alias("threshold"))


def interest_pruning_impact(metrics: DataFrame, share: float = 90.0) -> DataFrame:
    """What removing interests seen in fewer months than the coverage cut-off removes:
    the cut-off, the interests removed and their metric records (rows with a month)."""
    per_interest = (
        metrics.filter(F.col("month_year").isNotNull())
        .groupBy("interest_id")
        .agg(
            F.count_distinct("month_year").alias("total_months"),
            F.count(F.lit(1)).alias("records"),
        )
    )
    cut = coverage_threshold(metrics, share)
    removed = F.col("total_months") < F.col("threshold")
    return (
        per_interest.crossJoin(F.broadcast(cut))
        .groupBy("threshold")
        .agg(
            F.count_if(removed).alias("interests_removed"),
            F.coalesce(F.sum(F.when(removed, F.col("records"))), F.lit(0)).alias("records_removed"),
        )
    )


def interests_per_month_after_pruning(metrics: DataFrame, share: float = 90.0) -> DataFrame:
    """Distinct interests per month once interests below the coverage cut-off are removed."""
    dated = metrics.filter(F.col("month_year").isNotNull())
    kept = (
        months_per_interest(metrics)
        .crossJoin(F.broadcast(coverage_threshold(metrics, share)))
        .filter(F.col("total_months") >= F.col("threshold"))
        .select("interest_id")
    )
    return (
        dated.join(kept, "interest_id", "left_semi")
        .groupBy("month_year")
        .agg(F.count_distinct("interest_id").alias("interests"))
    )


def interest_leaders_by_month(metrics: DataFrame, interest_map: DataFrame, places: int = 10) -> DataFrame:
    """Each month's ``places`` strongest interests by average composition, ties included, with their trend.

    ``metrics`` are raw rows. The average composition is composition divided by
    index_value, the highest of an interest's rows in the month. The trend is its
    mean over the month and the two months before, as far as it has a value.
    Rows without an interest, a valid month or an index are left out.

    Ranks are cut to ``places`` before the rows of a month meet in one task.
    """
    month = F.when(
        F.col("month_year").rlike(r"^(0[1-9]|1[0-2])-[0-9]{4}\z"),
        F.make_date(F.substring("month_year", 4, 4).try_cast("int"), F.substring("month_year", 1, 2).try_cast("int"), F.lit(1)),
    )
    average = F.try_divide(F.col("composition"), F.col("index_value"))
    per_month = (
        metrics.filter(F.col("interest_id").isNotNull() & (F.col("index_value") != 0))
        .select("interest_id", month.alias("month_year"), average.alias("average_composition"))
        .filter(F.col("month_year").isNotNull())
        .groupBy("interest_id", "month_year")
        .agg(F.max("average_composition").alias("average_composition"))
    )
    month_number = F.year("month_year") * 12 + F.month("month_year")
    three_months = Window.partitionBy("interest_id").orderBy(month_number).rangeBetween(-2, 0)
    in_month = Window.partitionBy("month_year").orderBy(F.col("average_composition").desc())
    leaders = (
        per_month.withColumn("three_month_average", F.avg("average_composition").over(three_months))
        .withColumn("position", F.rank().over(in_month))
        .filter(F.col("position") <= places)
    )
    names = interest_map.select(F.col("id").alias("interest_id"), "interest_name")
    return leaders.join(names, "interest_id", "left").select(
        "month_year", "position", "interest_id", "interest_name", "average_composition", "three_month_average"
    )


def run_interest_leaders_by_month(spark: SparkSession, root: str) -> DataFrame:
    return interest_leaders_by_month(
        read_table(spark, root, "interest_metrics"), read_table(spark, root, "interest_map")
    )


INTEREST_LEADERS_BY_MONTH_SQL = """
WITH m AS (
  SELECT interest_id, TRY_STRPTIME(month_year, '%m-%Y')::DATE AS month_year, max(composition / index_value) AS average
  FROM interest_metrics WHERE interest_id IS NOT NULL AND index_value <> 0
  GROUP BY 1, 2 HAVING month_year IS NOT NULL
),
r AS (
  SELECT *, rank() OVER (PARTITION BY month_year ORDER BY average DESC) AS position,
         (SELECT avg(p.average) FROM m p WHERE p.interest_id = m.interest_id
          AND p.month_year BETWEEN m.month_year - INTERVAL 2 MONTH AND m.month_year) AS trend
  FROM m
)
SELECT month_year, position, interest_id, interest_name, average AS average_composition, trend AS three_month_average
FROM r LEFT JOIN interest_map ON id = interest_id WHERE position <= 10
"""
