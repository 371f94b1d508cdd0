"""Subscription analytics over a plan change log: trials, upgrades, churn.

The input ``subscriptions`` holds one row per plan start (customer_id,
plan_id, start_date) with plans 0 trial, 1 basic monthly, 2 pro monthly,
3 pro annual and 4 churn. The log may hold exact copies of a row.

Most jobs first reduce the log to one row per customer (flags, first
dates, sums), which Spark pre-aggregates on the map side before the
shuffle on customer_id, then finish with a global aggregate of those
small per-customer rows. No job pairs rows of a customer with each other:
averages over pairs are computed from per-customer counts and sums.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import exact_pct, ratio_pct, trunc_div
from casebook.plans.duck import pct_sql, trunc_div_sql
from casebook.sources import read_table, write_table

TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4

# Plan names by plan_id.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}


def plan_name(plan_id: Column) -> Column:
    """The name of ``plan_id``; NULL for an unknown id."""
    names = F.create_map(*[F.lit(x) for pair in PLAN_NAMES.items() for x in pair])
    return names[plan_id]


def _plan(plan_id: int) -> Column:
    return F.col("plan_id") == plan_id


def _day_number(col: str) -> Column:
    """Days since 1970-01-01, for exact sums of dates."""
    return F.unix_date(F.col(col)).cast("long")


# ---------------------------------------------------------------- customers and plans


def subscription_customer_count(subs: DataFrame) -> DataFrame:
    """Distinct customers in the log."""
    return subs.agg(F.count_distinct("customer_id").alias("total_customers"))


def trial_starts_by_month(subs: DataFrame) -> DataFrame:
    """Distinct customers starting a trial per month number, years merged."""
    return (
        subs.filter(_plan(TRIAL))
        .groupBy(F.month("start_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("no_customers"))
    )


def plan_starts_after_year(subs: DataFrame, year: int = 2020) -> DataFrame:
    """Distinct plan start rows dated after ``year``, per known plan name."""
    return (
        subs.filter(F.col("start_date") > F.make_date(F.lit(year), F.lit(12), F.lit(31)))
        .distinct()
        .select(plan_name(F.col("plan_id")).alias("plan"))
        .filter(F.col("plan").isNotNull())
        .groupBy("plan")
        .agg(F.count(F.lit(1)).alias("no_events"))
    )


def _customer_flags(subs: DataFrame, plans: list[int]) -> DataFrame:
    """One row per customer with a flag per plan in ``plans``: did it ever hold it."""
    return subs.groupBy("customer_id").agg(
        *[F.bool_or(_plan(p)).alias(f"has_{p}") for p in plans]
    )


def churn_rate(subs: DataFrame) -> DataFrame:
    """Churned customers and their share of all customers, 2 dp."""
    flags = _customer_flags(subs, [CHURN])
    churned = F.count_if(f"has_{CHURN}")
    return flags.agg(
        churned.alias("total_customers"),
        exact_pct(churned, F.count(F.lit(1))).alias("percen"),
    )


def churn_straight_after_trial(subs: DataFrame) -> DataFrame:
    """Customers whose first start date holds a trial and whose second holds a churn.

    Dates are ranked per customer without gaps, so several rows on one date
    share a rank; a churn on the trial's own date is rank 1 and does not
    count. The share is of all customers and is not rounded.
    """
    per_date = subs.groupBy("customer_id", "start_date").agg(
        F.bool_or(_plan(TRIAL)).alias("trial"),
        F.bool_or(_plan(CHURN)).alias("churn"),
    )
    ranked = per_date.withColumn(
        "date_rank",
        F.row_number().over(Window.partitionBy("customer_id").orderBy("start_date")),
    )
    per_customer = ranked.groupBy("customer_id").agg(
        (
            F.bool_or((F.col("date_rank") == 1) & F.col("trial"))
            & F.bool_or((F.col("date_rank") == 2) & F.col("churn"))
        ).alias("straight")
    )
    total = F.count_if("straight")
    return per_customer.agg(
        total.alias("total"),
        ratio_pct(total, F.count(F.lit(1))).alias("percen"),
    )


def plan_mix_ever(subs: DataFrame) -> DataFrame:
    """Per paid plan and churn, customers who ever held it and their share, 2 dp.

    A customer counts under every plan it held.
    """
    plans = [BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN]
    totals = _customer_flags(subs, plans).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(f"has_{p}").alias(f"n_{p}") for p in plans],
    )
    rows = F.array(
        *[
            F.struct(F.lit(PLAN_NAMES[p]).alias("plan_name"), F.col(f"n_{p}").alias("customer_count"))
            for p in plans
        ]
    )
    return (
        totals.select("customers", F.inline(rows))
        .filter(F.col("customer_count") > 0)
        .select(
            "plan_name",
            "customer_count",
            exact_pct(F.col("customer_count"), F.col("customers")).alias("percen"),
        )
    )


def annual_upgrades_in_year(subs: DataFrame, year: int = 2020) -> DataFrame:
    """Distinct customers starting the pro annual plan in ``year``."""
    return (
        subs.filter(_plan(PRO_ANNUAL) & F.col("start_date").between(date(year, 1, 1), date(year, 12, 31)))
        .agg(F.count_distinct("customer_id").alias("total_customers"))
    )


def days_to_annual_plan(subs: DataFrame) -> DataFrame:
    """Mean days from trial start to pro annual start over all (trial, annual) row pairs
    of a customer, truncated toward zero.

    For a customer with trial dates t_1..t_m and annual dates a_1..a_n the
    pair sum is m * sum(a) - n * sum(t) and the pair count m * n, so the
    pairs themselves are never built.
    """
    day = _day_number("start_date")
    per_customer = (
        subs.filter(_plan(TRIAL) | _plan(PRO_ANNUAL))
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.count_if(_plan(TRIAL)).cast("long").alias("m"),
            F.sum(F.when(_plan(TRIAL), day)).alias("sum_t"),
            F.count_if(_plan(PRO_ANNUAL)).cast("long").alias("n"),
            F.sum(F.when(_plan(PRO_ANNUAL), day)).alias("sum_a"),
        )
        .filter((F.col("m") > 0) & (F.col("n") > 0))
    )
    return per_customer.agg(
        trunc_div(
            F.sum(F.col("m") * F.col("sum_a") - F.col("n") * F.col("sum_t")),
            F.sum(F.col("m") * F.col("n")),
        )
        .cast("double")
        .alias("avg_conversion_days")
    )


def plan_mix_on_date(subs: DataFrame, as_of: str = "2020-12-31") -> DataFrame:
    """Customers per plan as of ``as_of``, from each customer's latest change up to then.

    Among rows on a customer's latest date the highest plan_id wins. The
    share is of customers with any row up to ``as_of``, 1 dp.
    """
    latest = (
        subs.filter(F.col("start_date") <= F.to_date(F.lit(as_of)))
        .groupBy("customer_id")
        .agg(F.max(F.struct("start_date", "plan_id")).alias("latest"))
        .select(F.col("latest.plan_id").alias("plan_id"))
    )
    per_plan = latest.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customer_count"))
    total = per_plan.agg(F.sum("customer_count").alias("customers"))
    return per_plan.crossJoin(F.broadcast(total)).select(
        "plan_id",
        plan_name(F.col("plan_id")).alias("plan_name"),
        "customer_count",
        exact_pct(F.col("customer_count"), F.col("customers"), scale=1).alias("percentage"),
    )


def days_to_annual_bands(subs: DataFrame, width: int = 30) -> DataFrame:
    """Customers per ``width``-day band of days from first trial to first pro annual start."""
    per_customer = (
        subs.filter(_plan(TRIAL) | _plan(PRO_ANNUAL))
        .groupBy("customer_id")
        .agg(
            F.min(F.when(_plan(TRIAL), F.col("start_date"))).alias("trial"),
            F.min(F.when(_plan(PRO_ANNUAL), F.col("start_date"))).alias("annual"),
        )
        .filter(F.col("trial").isNotNull() & F.col("annual").isNotNull())
    )
    band = F.floor(F.datediff("annual", "trial") / F.lit(width)).cast("int")
    per_band = per_customer.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("customers"))
    start = F.col("band") * F.lit(width)
    return per_band.select(
        start.alias("band_start"),
        F.concat(start.cast("string"), F.lit("-"), (start + F.lit(width)).cast("string"), F.lit(" days")).alias(
            "band_label"
        ),
        "customers",
    )


def pro_to_basic_downgrades(subs: DataFrame, year: int = 2020) -> DataFrame:
    """Distinct customers with a basic monthly start in ``year`` straight after pro monthly.

    Rows of a customer are ordered by start date, then plan_id.
    """
    order = Window.partitionBy("customer_id").orderBy("start_date", "plan_id")
    with_prev = subs.distinct().withColumn("prev_plan", F.lag("plan_id").over(order))
    return (
        with_prev.filter(
            _plan(BASIC_MONTHLY)
            & (F.col("prev_plan") == PRO_MONTHLY)
            & F.col("start_date").between(date(year, 1, 1), date(year, 12, 31))
        )
        .agg(F.count_distinct("customer_id").alias("downgraded_customers"))
    )


# ---------------------------------------------------------------- retention and payments


def subscription_cohort_retention(subs: DataFrame) -> DataFrame:
    """Customers of each joining month who still hold a plan at the end of each later month.

    A customer is kept while the latest plan is not a churn; trials count, and
    one who returns counts again. A customer gives one row per month with a
    change, and only the changes are summed per cohort; months without any are
    filled in from the small table of sums.
    """
    month = F.trunc("start_date", "month")
    by_month = (
        subs.groupBy("customer_id", month.alias("month"))
        .agg(F.max(F.struct("start_date", "plan_id")).alias("latest"))
        .withColumn("kept", (F.col("latest.plan_id") != CHURN).cast("int"))
    )
    of_customer = Window.partitionBy("customer_id").orderBy("month")
    since = F.months_between("month", "cohort_month").cast("int")
    changes = (
        by_month.withColumn("cohort_month", F.first("month").over(of_customer))
        .withColumn("change", F.col("kept") - F.lag("kept", 1, 0).over(of_customer))
        .groupBy("cohort_month", since.alias("since"))
        .agg(F.sum("change").alias("change"), F.count(F.lit(1)).alias("customers"))
    )
    # From here on there is at most one row per pair of months.
    of_cohort = Window.partitionBy("cohort_month").orderBy("since")
    last_month = F.max(F.add_months("cohort_month", F.col("since"))).over(Window.partitionBy())
    months_left = F.months_between("last_month", "cohort_month").cast("int")
    until = F.coalesce(F.lead("since").over(of_cohort) - 1, months_left)
    return (
        changes.withColumn("last_month", last_month)
        .withColumn("until", until)
        .withColumn("customers", F.first("customers").over(of_cohort))
        .withColumn("retained", F.sum("change").over(of_cohort))
        .select("cohort_month", F.explode(F.sequence("since", "until")).alias("months_since"), "customers", "retained")
        .withColumn("retention", ratio_pct(F.col("retained"), F.col("customers")))
    )


# Monthly value of each paid plan in twelfths of a cent, so that sums are exact.
MONTHLY_VALUE = {BASIC_MONTHLY: 990 * 12, PRO_MONTHLY: 1990 * 12, PRO_ANNUAL: 19900}


def recurring_revenue_changes(subs: DataFrame) -> DataFrame:
    """How monthly recurring revenue moved in each month, from new to leaving subscribers.

    A customer's value at a month's end follows from their latest plan by then.
    Only months in which a customer changed plans are compared with the state
    before, so the work grows with the changes and not with the months. Their
    sums per month then add up to the running revenue.
    """
    plan = F.max(F.struct("start_date", "plan_id"))["plan_id"]
    values = F.create_map(*[F.lit(x) for pair in MONTHLY_VALUE.items() for x in pair])
    dated = subs.filter(F.col("start_date").isNotNull())
    ends = dated.groupBy("customer_id", F.trunc("start_date", "month").alias("month")).agg(plan.alias("plan_id"))
    ends = ends.withColumn("value", F.coalesce(values[F.col("plan_id")], F.lit(0)).cast("long"))
    own = Window.partitionBy("customer_id").orderBy("month")
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    moves = ends.select(
        "month",
        "value",
        F.coalesce(F.lag("value").over(own), F.lit(0)).alias("old"),
        (F.coalesce(F.max("value").over(earlier), F.lit(0)) > 0).alias("paid_before"),
    )
    rise, value, old = F.col("value") - F.col("old"), F.col("value"), F.col("old")
    total = lambda condition, amount, name: F.sum(F.when(condition, amount).otherwise(0)).alias(name)
    by_month = moves.groupBy("month").agg(
        total((old == 0) & ~F.col("paid_before"), rise, "new_revenue"),
        total((old == 0) & F.col("paid_before"), rise, "returned"),
        total((old > 0) & (rise > 0), rise, "expansion"),
        total((value > 0) & (rise < 0), -rise, "contraction"),
        total((old > 0) & (value == 0), old, "churned"),
        F.sum((value > 0).cast("long") - (old > 0).cast("long")).alias("joined"),
    )
    span = dated.agg(F.min("start_date").alias("first"), F.max("start_date").alias("last")).filter("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(trunc(first, 'month'), trunc(last, 'month'), interval 1 month)")).alias("month"))
    # One row per month: few enough for one window.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.col("new_revenue") + F.col("returned") + F.col("expansion") - F.col("contraction") - F.col("churned")
    running = months.join(by_month, "month", "left").fillna(0).withColumns(
        {"growth": growth, "closing": F.sum(growth).over(so_far), "paying_customers": F.sum("joined").over(so_far)}
    )
    money = lambda amount, name: (amount / 1200).alias(name)
    return running.select(
        "month",
        money(F.col("closing") - F.col("growth"), "opening"),
        *[money(F.col(c), c) for c in ("new_revenue", "returned", "expansion", "contraction", "churned", "closing")],
        "paying_customers",
    )


# Price of each charge and months between charges, by plan_id.
PLAN_CHARGES = {BASIC_MONTHLY: ("9.90", 1), PRO_MONTHLY: ("19.90", 1), PRO_ANNUAL: ("199.00", 12)}


def subscription_payments(subs: DataFrame) -> DataFrame:
    """Every payment owed, numbered by date within the customer.

    Of several plans started on one date the highest id counts. A plan runs
    until the day before the next one starts, the last one through the latest
    start date of the whole log. It is charged on its start date and then every
    month or year on the same day of the month, or on the month's last day
    where that day does not exist.
    """
    of_customer = Window.partitionBy("customer_id")
    plans = subs.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    latest = subs.agg(F.max("start_date").alias("__latest"))  # one row
    next_start = F.lead("start_date").over(of_customer.orderBy("start_date"))
    price, months = F.lit(None).cast("decimal(5,2)"), F.lit(None).cast("int")
    for plan, (amount, step) in PLAN_CHARGES.items():
        price = F.when(_plan(plan), F.lit(amount).cast("decimal(5,2)")).otherwise(price)
        months = F.when(_plan(plan), F.lit(step)).otherwise(months)
    month_number = lambda day: F.year(day) * 12 + F.month(day)
    offsets = F.sequence(F.lit(0), month_number("last_day") - month_number("start_date"), months)
    dates = F.transform(offsets, lambda m: F.add_months("start_date", m))
    return (
        plans.withColumn("next_start", next_start)
        .filter(F.col("plan_id").isin(*PLAN_CHARGES))
        .crossJoin(F.broadcast(latest))
        .withColumn("last_day", F.coalesce(F.date_sub("next_start", 1), "__latest"))
        .select("customer_id", "plan_id", "last_day", price.alias("amount"), F.explode(dates).alias("payment_date"))
        .filter(F.col("payment_date") <= F.col("last_day"))
        .select(
            "customer_id",
            F.row_number().over(of_customer.orderBy("payment_date")).cast("long").alias("payment_number"),
            "payment_date",
            "plan_id",
            plan_name(F.col("plan_id")).alias("plan_name"),
            "amount",
        )
    )


# ---------------------------------------------------------------- runners


def _subs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscriptions")


def run_subscription_customer_count(spark: SparkSession, root: str) -> DataFrame:
    return subscription_customer_count(_subs(spark, root))


def run_trial_starts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return trial_starts_by_month(_subs(spark, root))


def run_plan_starts_after_year(spark: SparkSession, root: str) -> DataFrame:
    return plan_starts_after_year(_subs(spark, root))


def run_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    return churn_rate(_subs(spark, root))


def run_churn_straight_after_trial(spark: SparkSession, root: str) -> DataFrame:
    return churn_straight_after_trial(_subs(spark, root))


def run_plan_mix_ever(spark: SparkSession, root: str) -> DataFrame:
    return plan_mix_ever(_subs(spark, root))


def run_annual_upgrades_in_year(spark: SparkSession, root: str) -> DataFrame:
    return annual_upgrades_in_year(_subs(spark, root))


def run_days_to_annual_plan(spark: SparkSession, root: str) -> DataFrame:
    return days_to_annual_plan(_subs(spark, root))


def run_plan_mix_on_date(spark: SparkSession, root: str) -> DataFrame:
    return plan_mix_on_date(_subs(spark, root))


def run_days_to_annual_bands(spark: SparkSession, root: str) -> DataFrame:
    return days_to_annual_bands(_subs(spark, root))


def run_pro_to_basic_downgrades(spark: SparkSession, root: str) -> DataFrame:
    return pro_to_basic_downgrades(_subs(spark, root))


def run_subscription_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return subscription_cohort_retention(_subs(spark, root))


def run_recurring_revenue_changes(spark: SparkSession, root: str) -> DataFrame:
    return recurring_revenue_changes(read_table(spark, root, "subscriptions"))


def run_subscription_payments(spark: SparkSession, root: str) -> DataFrame:
    """Build the payments and store them as a table; returns the stored table."""
    return write_table(subscription_payments(_subs(spark, root)), "subscription_payments")


# ---------------------------------------------------------------- check SQL (DuckDB)

_PLANS_SQL = "(VALUES " + ", ".join(f"({k}, '{v}')" for k, v in PLAN_NAMES.items()) + ") AS p(plan_id, plan_name)"

SUBSCRIPTION_CUSTOMER_COUNT_SQL = """
SELECT count(DISTINCT customer_id) AS total_customers FROM subscriptions
"""

TRIAL_STARTS_BY_MONTH_SQL = """
SELECT CAST(month(start_date) AS INTEGER) AS month, count(DISTINCT customer_id) AS no_customers
FROM subscriptions WHERE plan_id = 0 GROUP BY 1
"""

PLAN_STARTS_AFTER_YEAR_SQL = f"""
SELECT p.plan_name AS plan, count(*) AS no_events
FROM (SELECT DISTINCT * FROM subscriptions) s JOIN {_PLANS_SQL} USING (plan_id)
WHERE s.start_date > DATE '2020-12-31'
GROUP BY 1
"""

CHURN_RATE_SQL = f"""
SELECT count(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END) AS total_customers,
       {pct_sql("count(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END)", "count(DISTINCT customer_id)")} AS percen
FROM subscriptions
"""

CHURN_STRAIGHT_AFTER_TRIAL_SQL = """
WITH r AS (
  SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY start_date) AS rk FROM subscriptions
),
c AS (
  SELECT customer_id FROM r
  WHERE (plan_id = 0 AND rk = 1) OR (plan_id = 4 AND rk = 2)
  GROUP BY customer_id HAVING count(DISTINCT plan_id) = 2
)
SELECT count(*) AS total,
       100.0 * count(*) / (SELECT count(DISTINCT customer_id) FROM subscriptions) AS percen
FROM c
"""

PLAN_MIX_EVER_SQL = f"""
SELECT p.plan_name, count(DISTINCT s.customer_id) AS customer_count,
       {pct_sql("count(DISTINCT s.customer_id)", "(SELECT count(DISTINCT customer_id) FROM subscriptions)")} AS percen
FROM subscriptions s JOIN {_PLANS_SQL} USING (plan_id)
WHERE s.plan_id IN (1, 2, 3, 4)
GROUP BY 1
"""

ANNUAL_UPGRADES_IN_YEAR_SQL = """
SELECT count(DISTINCT customer_id) AS total_customers FROM subscriptions
WHERE plan_id = 3 AND year(start_date) = 2020
"""

DAYS_TO_ANNUAL_PLAN_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM subscriptions),
pairs AS (
  SELECT date_diff('day', t.start_date, a.start_date) AS days
  FROM s t JOIN s a ON t.customer_id = a.customer_id AND t.plan_id = 0 AND a.plan_id = 3
)
SELECT CAST({trunc_div_sql("sum(days)", "count(*)")} AS DOUBLE) AS avg_conversion_days FROM pairs
"""

PLAN_MIX_ON_DATE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
  FROM subscriptions WHERE start_date <= DATE '2020-12-31'
),
l AS (SELECT plan_id FROM r WHERE rn = 1)
SELECT l.plan_id, p.plan_name, count(*) AS customer_count,
       {pct_sql("count(*)", "(SELECT count(*) FROM l)", 1)} AS percentage
FROM l LEFT JOIN {_PLANS_SQL} ON l.plan_id = p.plan_id
GROUP BY 1, 2
"""

DAYS_TO_ANNUAL_BANDS_SQL = """
WITH c AS (
  SELECT customer_id,
         min(CASE WHEN plan_id = 0 THEN start_date END) AS t,
         min(CASE WHEN plan_id = 3 THEN start_date END) AS a
  FROM subscriptions GROUP BY customer_id
),
b AS (SELECT CAST(floor(date_diff('day', t, a) / 30) AS INTEGER) AS band FROM c WHERE t IS NOT NULL AND a IS NOT NULL)
SELECT band * 30 AS band_start, CAST(band * 30 AS VARCHAR) || '-' || CAST(band * 30 + 30 AS VARCHAR) || ' days' AS band_label,
       count(*) AS customers
FROM b GROUP BY band
"""

PRO_TO_BASIC_DOWNGRADES_SQL = """
WITH s AS (
  SELECT *, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev
  FROM (SELECT DISTINCT * FROM subscriptions)
)
SELECT count(DISTINCT customer_id) AS downgraded_customers FROM s
WHERE plan_id = 1 AND prev = 2 AND year(start_date) = 2020
"""

SUBSCRIPTION_COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, date_trunc('month', min(start_date))::DATE AS cohort_month FROM subscriptions GROUP BY 1),
m AS (SELECT unnest(generate_series((SELECT min(cohort_month) FROM c), (SELECT max(start_date) FROM subscriptions),
                                    INTERVAL 1 MONTH))::DATE AS month),
p AS (
  SELECT c.customer_id, c.cohort_month, m.month, arg_max(s.plan_id, (s.start_date, s.plan_id)) AS plan_id
  FROM c JOIN m ON m.month >= c.cohort_month
  JOIN subscriptions s ON s.customer_id = c.customer_id AND s.start_date <= last_day(m.month)
  GROUP BY 1, 2, 3
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS customers,
       count(*) FILTER (WHERE plan_id <> 4) AS retained,
       100.0::DOUBLE * count(*) FILTER (WHERE plan_id <> 4) / count(*) AS retention
FROM p GROUP BY 1, 2
"""

SUBSCRIPTION_PAYMENTS_SQL = """
WITH s AS (SELECT customer_id, start_date, max(plan_id) AS plan_id FROM subscriptions GROUP BY 1, 2),
r AS (
  SELECT *, coalesce(lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - 1,
                     (SELECT max(start_date) FROM subscriptions)) AS last_day
  FROM s
),
price(plan_id, plan_name, amount, step) AS (
  VALUES (1, 'basic monthly', 9.90, 1), (2, 'pro monthly', 19.90, 1), (3, 'pro annual', 199.00, 12)
),
d AS (
  SELECT r.*, plan_name, amount, (start_date + to_months(CAST(k * step AS INTEGER)))::DATE AS payment_date
  FROM r JOIN price USING (plan_id), range(0, 600) AS k(k)
  WHERE start_date + to_months(CAST(k * step AS INTEGER)) <= last_day
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY payment_date) AS payment_number, payment_date,
       plan_id, plan_name, CAST(amount AS DECIMAL(5,2)) AS amount
FROM d
"""

RECURRING_REVENUE_CHANGES_SQL = """
WITH price(plan_id, value) AS (VALUES (1, 11880), (2, 23880), (3, 19900)),
m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM subscriptions),
                                    (SELECT max(start_date) FROM subscriptions), INTERVAL 1 MONTH))::DATE AS month),
held AS (
  SELECT month, customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id
  FROM m JOIN subscriptions ON start_date <= last_day(month) GROUP BY 1, 2
),
v AS (
  SELECT month, customer_id, coalesce(value, 0) AS value,
         coalesce(lag(coalesce(value, 0)) OVER w, 0) AS old,
         coalesce(max(coalesce(value, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
  FROM held LEFT JOIN price USING (plan_id) WINDOW w AS (PARTITION BY customer_id ORDER BY month)
)
SELECT month, sum(old) / 1200.0::DOUBLE AS opening,
       coalesce(sum(value) FILTER (WHERE old = 0 AND most = 0), 0) / 1200.0::DOUBLE AS new_revenue,
       coalesce(sum(value) FILTER (WHERE old = 0 AND most > 0), 0) / 1200.0::DOUBLE AS returned,
       coalesce(sum(value - old) FILTER (WHERE old > 0 AND value > old), 0) / 1200.0::DOUBLE AS expansion,
       coalesce(sum(old - value) FILTER (WHERE value > 0 AND value < old), 0) / 1200.0::DOUBLE AS contraction,
       coalesce(sum(old) FILTER (WHERE old > 0 AND value = 0), 0) / 1200.0::DOUBLE AS churned,
       sum(value) / 1200.0::DOUBLE AS closing, count(*) FILTER (WHERE value > 0) AS paying_customers
FROM v GROUP BY month
"""
