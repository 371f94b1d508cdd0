"""Weekly store sales: cleaning, exploration and before-and-after comparisons.

The raw ``weekly_sales`` table holds one row per store, week, platform,
segment and customer type, with the week's Monday as 'd/M/yy' text and
sales and transaction counts as 32-bit integers. ``clean_weekly_sales``
parses and enriches it; every other job runs over those clean rows.

All sums are taken as 64-bit integers, because totals overflow 32 bits.
Before-and-after comparisons compute every window of every anchor in one
pass over the data with conditional sums, instead of one scan per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions import parse_short_date, ratio_pct, round_half_up, exact_pct
from casebook.plans.duck import pct_sql
from casebook.sources import read_table, write_table

ANCHOR = "2020-06-15"
WINDOW_WEEKS = (4, 12)

# Age band by the last character of the segment code.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
# Demographic by the first character of the segment code.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
# Segment text that stands for an unknown segment.
UNKNOWN_SEGMENT = "null"

CLEAN_COLUMNS = [
    "store_id", "week_date", "week_number", "month_number", "calendar_year", "region", "platform",
    "segment", "customer_type", "age_band", "demographic", "transactions", "avg_transaction", "sales",
]


def _code_lookup(segment: Column, code: Column, table: dict[str, str]) -> Column:
    names = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
    return F.when(segment == UNKNOWN_SEGMENT, F.lit("unknown")).otherwise(names[code])


def clean_weekly_sales(raw: DataFrame) -> DataFrame:
    """Parse and enrich raw weekly sales; exact copies appear once.

    Unparseable week text gives NULL date fields but keeps the row.
    """
    week_date = parse_short_date(F.col("week_date"))
    segment = F.col("segment")
    return (
        raw.distinct()
        .withColumn("week_date", week_date)
        .select(
            "store_id",
            "week_date",
            F.weekofyear("week_date").alias("week_number"),
            F.month("week_date").alias("month_number"),
            F.year("week_date").alias("calendar_year"),
            "region",
            "platform",
            "segment",
            "customer_type",
            _code_lookup(segment, F.substring(segment, -1, 1), AGE_BANDS).alias("age_band"),
            _code_lookup(segment, F.substring(segment, 1, 1), DEMOGRAPHICS).alias("demographic"),
            "transactions",
            round_half_up(F.col("sales"), F.col("transactions"), scale=2, factor=1, wide=False).alias(
                "avg_transaction"
            ),
            F.col("sales").cast("long").alias("sales"),
        )
    )


def sales_week_days(clean: DataFrame) -> DataFrame:
    """Distinct weekday names of dated sales weeks."""
    return (
        clean.filter(F.col("week_date").isNotNull())
        .select(F.date_format("week_date", "EEEE").alias("week_day"))
        .distinct()
    )


def missing_week_numbers(clean: DataFrame, weeks: int = 52) -> DataFrame:
    """Week numbers 1..``weeks`` that no sales week carries in any year."""
    present = clean.select(F.col("week_number").alias("number")).distinct()
    numbers = clean.sparkSession.range(1, weeks + 1).select(F.col("id").cast("int").alias("number"))
    return numbers.join(present, "number", "left_anti")


def transactions_by_year(clean: DataFrame) -> DataFrame:
    """Total transactions per calendar year."""
    return clean.groupBy("calendar_year").agg(
        F.sum(F.col("transactions").cast("long")).alias("total_transactions")
    )


def sales_by_region_month(clean: DataFrame) -> DataFrame:
    """Total sales per region and month number, years merged."""
    return clean.groupBy("region", "month_number").agg(F.sum("sales").alias("total_sales"))


def transactions_by_platform(clean: DataFrame) -> DataFrame:
    """Total transactions per platform."""
    return clean.groupBy("platform").agg(
        F.sum(F.col("transactions").cast("long")).alias("total_transactions")
    )


def _share(part: Column, whole: Column) -> Column:
    return exact_pct(part, whole)


def platform_monthly_share(clean: DataFrame) -> DataFrame:
    """Per year and month, the Retail and the Shopify share of sales, 2 dp."""
    sales_of = lambda platform: F.sum(F.when(F.col("platform") == platform, F.col("sales")))
    return (
        clean.filter(F.col("week_date").isNotNull())
        .groupBy("calendar_year", "month_number")
        .agg(
            F.sum("sales").alias("total"),
            sales_of("Retail").alias("retail"),
            sales_of("Shopify").alias("shopify"),
        )
        .select(
            "calendar_year",
            "month_number",
            _share(F.col("retail"), F.col("total")).alias("retail_percentage"),
            _share(F.col("shopify"), F.col("total")).alias("shopify_percentage"),
        )
    )


def demographic_yearly_share(clean: DataFrame) -> DataFrame:
    """Per year, the share of sales of the unknown, Families and Couples demographics, 2 dp."""
    sales_of = lambda name: F.sum(F.when(F.col("demographic") == name, F.col("sales")))
    return (
        clean.filter(F.col("calendar_year").isNotNull())
        .groupBy("calendar_year")
        .agg(
            F.sum("sales").alias("total"),
            sales_of("unknown").alias("unknown"),
            sales_of("Families").alias("families"),
            sales_of("Couples").alias("couples"),
        )
        .select(
            "calendar_year",
            _share(F.col("unknown"), F.col("total")).alias("unknown_percentage"),
            _share(F.col("families"), F.col("total")).alias("families_percentage"),
            _share(F.col("couples"), F.col("total")).alias("couples_percentage"),
        )
    )


def retail_segment_contribution(clean: DataFrame, platform: str = "Retail") -> DataFrame:
    """Sales and unrounded share of ``platform`` sales per (age band, demographic)."""
    rows = clean.filter(F.col("platform") == platform)
    per_group = rows.groupBy("age_band", "demographic").agg(F.sum("sales").alias("sales"))
    total = per_group.agg(F.sum("sales").alias("__total"))
    return per_group.crossJoin(F.broadcast(total)).select(
        "age_band",
        "demographic",
        "sales",
        ratio_pct(F.col("sales"), F.col("__total")).alias("percentage"),
    )


def tag_period(clean: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """Dated clean rows with period 'before' (week_date < anchor) or 'after'."""
    return clean.filter(F.col("week_date").isNotNull()).withColumn(
        "period",
        F.when(F.col("week_date") < F.to_date(F.lit(anchor)), F.lit("before")).otherwise(F.lit("after")),
    )


def _window_sums(week_date: Column, anchor: Column, weeks: tuple[int, ...]) -> list[Column]:
    """Conditional sums of sales before and after ``anchor`` for every window length."""
    sums = []
    for n in weeks:
        days = 7 * n
        before = (week_date >= F.date_sub(anchor, days)) & (week_date < anchor)
        after = (week_date >= anchor) & (week_date <= F.date_add(anchor, days))
        sums.append(F.sum(F.when(before, F.col("sales"))).alias(f"before_{n}"))
        sums.append(F.sum(F.when(after, F.col("sales"))).alias(f"after_{n}"))
    return sums


def _one_row_per_window(df: DataFrame, keys: list[str], weeks: tuple[int, ...]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("weeks"),
                F.col(f"before_{n}").alias("before_changes_sales"),
                F.col(f"after_{n}").alias("after_changes_sales"),
            )
            for n in weeks
        ]
    )
    variance = F.col("after_changes_sales") - F.col("before_changes_sales")
    return df.select(*keys, F.inline(rows)).select(
        *keys,
        "weeks",
        "before_changes_sales",
        "after_changes_sales",
        variance.alias("variance"),
        exact_pct(variance, F.col("before_changes_sales")).alias("percentage"),
    )


def sales_change_around_anchor(
    clean: DataFrame, anchor: str = ANCHOR, weeks: tuple[int, ...] = WINDOW_WEEKS
) -> DataFrame:
    """Sales in the N weeks before ``anchor`` and from ``anchor`` to N weeks after
    (both ends included), their difference and percent change, per N."""
    sums = clean.agg(*_window_sums(F.col("week_date"), F.to_date(F.lit(anchor)), weeks))
    return _one_row_per_window(sums, [], weeks)


def sales_change_by_year(
    clean: DataFrame, month: int = 6, day: int = 15, weeks: tuple[int, ...] = WINDOW_WEEKS
) -> DataFrame:
    """The before-and-after comparison for every year present, anchored on its
    ``month``/``day``.

    Sales are summed per week first. A week can only fall into the windows of
    the anchors of its own year and the two neighbouring years (windows are
    shorter than a year), so those few sums are offered to three anchors each.
    Years without rows of their own are left out.
    """
    if max(weeks) * 7 >= 365:
        raise ValueError("windows must be shorter than a year")
    dated = clean.filter(F.col("week_date").isNotNull())
    weekly = dated.groupBy("week_date", "calendar_year").agg(F.sum("sales").alias("sales"))
    offered = weekly.select(
        "week_date",
        "calendar_year",
        "sales",
        F.explode(
            F.array(F.col("calendar_year") - 1, F.col("calendar_year"), F.col("calendar_year") + 1)
        ).alias("anchor_year"),
    )
    anchor = F.make_date(F.col("anchor_year"), F.lit(month), F.lit(day))
    own_year = F.bool_or(F.col("calendar_year") == F.col("anchor_year")).alias("present")
    sums = offered.groupBy("anchor_year").agg(*_window_sums(F.col("week_date"), anchor, weeks), own_year)
    present = sums.filter("present").withColumnRenamed("anchor_year", "calendar_year")
    return _one_row_per_window(present, ["calendar_year"], weeks)


def weighted_transaction_size(clean: DataFrame) -> DataFrame:
    """Per year and platform: mean of row averages and total sales over total transactions."""
    return clean.groupBy("calendar_year", "platform").agg(
        F.avg("avg_transaction").alias("avg_row_transaction"),
        F.try_divide(
            F.sum("sales").cast("double"), F.sum(F.col("transactions").cast("long")).cast("double")
        ).alias("avg_weighted_transaction"),
    )


# ---------------------------------------------------------------- runners


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_weekly_sales(read_table(spark, root, "weekly_sales"))


def run_clean_weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw table and store it partitioned by year; returns the stored table."""
    return write_table(_clean(spark, root), "clean_weekly_sales", partition_by=["calendar_year"])


def run_sales_week_days(spark: SparkSession, root: str) -> DataFrame:
    return sales_week_days(_clean(spark, root))


def run_missing_week_numbers(spark: SparkSession, root: str) -> DataFrame:
    return missing_week_numbers(_clean(spark, root))


def run_transactions_by_year(spark: SparkSession, root: str) -> DataFrame:
    return transactions_by_year(_clean(spark, root))


def run_sales_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_region_month(_clean(spark, root))


def run_transactions_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return transactions_by_platform(_clean(spark, root))


def run_platform_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    return platform_monthly_share(_clean(spark, root))


def run_demographic_yearly_share(spark: SparkSession, root: str) -> DataFrame:
    return demographic_yearly_share(_clean(spark, root))


def run_retail_segment_contribution(spark: SparkSession, root: str) -> DataFrame:
    return retail_segment_contribution(_clean(spark, root))


def run_before_after_split(spark: SparkSession, root: str) -> DataFrame:
    """Tag dated rows before or after the change and store them split by period."""
    return write_table(tag_period(_clean(spark, root)), "before_after_split", partition_by=["period"])


def run_sales_change_around_anchor(spark: SparkSession, root: str) -> DataFrame:
    return sales_change_around_anchor(_clean(spark, root))


def run_sales_change_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_change_by_year(_clean(spark, root))


def run_weighted_transaction_size(spark: SparkSession, root: str) -> DataFrame:
    return weighted_transaction_size(_clean(spark, root))


# ---------------------------------------------------------------- check SQL (DuckDB)

_PARSED_SQL = """
SELECT *, CASE WHEN len(p) = 3 AND length(p[3]) = 2 AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
  THEN TRY_CAST(make_date(
         CASE WHEN CAST(p[3] AS INTEGER) < 50 THEN 2000 ELSE 1900 END + CAST(p[3] AS INTEGER),
         TRY_CAST(p[2] AS INTEGER), TRY_CAST(p[1] AS INTEGER)) AS DATE) END AS d
FROM (SELECT *, string_split(trim(week_date), '/') AS p FROM (SELECT DISTINCT * FROM weekly_sales))
"""


def _lookup_sql(code: str, table: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {code} = '{k}' THEN '{v}'" for k, v in table.items())
    return f"CASE WHEN segment = '{UNKNOWN_SEGMENT}' THEN 'unknown' {whens} END"


CLEAN_WEEKLY_SALES_SQL = f"""
SELECT store_id, d AS week_date, CAST(weekofyear(d) AS INTEGER) AS week_number,
       CAST(month(d) AS INTEGER) AS month_number, CAST(year(d) AS INTEGER) AS calendar_year,
       region, platform, segment, customer_type,
       {_lookup_sql("right(segment, 1)", AGE_BANDS)} AS age_band,
       {_lookup_sql("left(segment, 1)", DEMOGRAPHICS)} AS demographic,
       transactions,
       CASE WHEN transactions = 0 THEN NULL ELSE
         CAST(round(CAST(sales AS DECIMAL(38, 10)) / transactions, 2) AS DOUBLE) END AS avg_transaction,
       CAST(sales AS BIGINT) AS sales
FROM ({_PARSED_SQL})
"""

_CLEAN = f"({CLEAN_WEEKLY_SALES_SQL})"

SALES_WEEK_DAYS_SQL = f"SELECT DISTINCT dayname(week_date) AS week_day FROM {_CLEAN} WHERE week_date IS NOT NULL"

MISSING_WEEK_NUMBERS_SQL = f"""
SELECT CAST(n AS INTEGER) AS number FROM range(1, 53) t(n)
WHERE n NOT IN (SELECT week_number FROM {_CLEAN} WHERE week_number IS NOT NULL)
"""

TRANSACTIONS_BY_YEAR_SQL = f"""
SELECT calendar_year, CAST(sum(transactions) AS BIGINT) AS total_transactions FROM {_CLEAN} GROUP BY 1
"""

SALES_BY_REGION_MONTH_SQL = f"""
SELECT region, month_number, CAST(sum(sales) AS BIGINT) AS total_sales FROM {_CLEAN} GROUP BY 1, 2
"""

TRANSACTIONS_BY_PLATFORM_SQL = f"""
SELECT platform, CAST(sum(transactions) AS BIGINT) AS total_transactions FROM {_CLEAN} GROUP BY 1
"""

PLATFORM_MONTHLY_SHARE_SQL = f"""
SELECT calendar_year, month_number,
       {pct_sql("sum(sales) FILTER (WHERE platform = 'Retail')", "sum(sales)")} AS retail_percentage,
       {pct_sql("sum(sales) FILTER (WHERE platform = 'Shopify')", "sum(sales)")} AS shopify_percentage
FROM {_CLEAN} WHERE week_date IS NOT NULL GROUP BY 1, 2
"""

DEMOGRAPHIC_YEARLY_SHARE_SQL = f"""
SELECT calendar_year,
       {pct_sql("sum(sales) FILTER (WHERE demographic = 'unknown')", "sum(sales)")} AS unknown_percentage,
       {pct_sql("sum(sales) FILTER (WHERE demographic = 'Families')", "sum(sales)")} AS families_percentage,
       {pct_sql("sum(sales) FILTER (WHERE demographic = 'Couples')", "sum(sales)")} AS couples_percentage
FROM {_CLEAN} WHERE calendar_year IS NOT NULL GROUP BY 1
"""

RETAIL_SEGMENT_CONTRIBUTION_SQL = f"""
WITH r AS (SELECT * FROM {_CLEAN} WHERE platform = 'Retail')
SELECT age_band, demographic, CAST(sum(sales) AS BIGINT) AS sales,
       100.0 * sum(sales) / (SELECT sum(sales) FROM r) AS percentage
FROM r GROUP BY 1, 2
"""

BEFORE_AFTER_SPLIT_SQL = f"""
SELECT *, CASE WHEN week_date < DATE '{ANCHOR}' THEN 'before' ELSE 'after' END AS period
FROM {_CLEAN} WHERE week_date IS NOT NULL
"""


def _change_sql(anchor: str, n: int, where: str = "TRUE") -> str:
    before = f"sum(sales) FILTER (WHERE week_date >= {anchor} - INTERVAL {7 * n} DAY AND week_date < {anchor})"
    after = f"sum(sales) FILTER (WHERE week_date >= {anchor} AND week_date <= {anchor} + INTERVAL {7 * n} DAY)"
    return (
        f"SELECT {n} AS weeks, CAST({before} AS BIGINT) AS before_changes_sales, "
        f"CAST({after} AS BIGINT) AS after_changes_sales, CAST({after} - {before} AS BIGINT) AS variance, "
        f"{pct_sql(f'({after} - {before})', before)} AS percentage"
    )


SALES_CHANGE_AROUND_ANCHOR_SQL = " UNION ALL ".join(
    f"{_change_sql(f'DATE {chr(39)}{ANCHOR}{chr(39)}', n)} FROM {_CLEAN}" for n in WINDOW_WEEKS
)

SALES_CHANGE_BY_YEAR_SQL = " UNION ALL ".join(
    f"""SELECT y.calendar_year, s.* FROM (SELECT DISTINCT calendar_year FROM {_CLEAN} WHERE week_date IS NOT NULL) y,
    LATERAL ({_change_sql("make_date(y.calendar_year, 6, 15)", n)} FROM {_CLEAN} c WHERE c.week_date IS NOT NULL) s"""
    for n in WINDOW_WEEKS
)

WEIGHTED_TRANSACTION_SIZE_SQL = f"""
SELECT calendar_year, platform, avg(avg_transaction) AS avg_row_transaction,
       CASE WHEN sum(transactions) = 0 THEN NULL ELSE CAST(sum(sales) AS DOUBLE) / sum(transactions) END
         AS avg_weighted_transaction
FROM {_CLEAN} GROUP BY 1, 2
"""
