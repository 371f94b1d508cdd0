"""Banking analytics: node allocations and customer account activity.

Inputs are ``customer_nodes`` (a customer's successive allocations to data
nodes within a fixed region; the current allocation ends 9999-12-31) and
``customer_transactions`` (deposits, purchases and withdrawals). Both may
hold exact copies of a row; each job states whether copies count.

Per-customer work is keyed on customer_id, so it spreads evenly over the
cluster however many customers there are; global answers are taken from
small per-customer or per-month aggregates, never from raw rows on one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import exact_pct, trunc_mean
from casebook.operators import exact_percentiles
from casebook.plans.duck import pct_sql, trunc_div_sql
from casebook.sources import read_table

OPEN_END = "9999-12-31"

DEPOSIT, PURCHASE, WITHDRAWAL = "deposit", "purchase", "withdrawal"


# ---------------------------------------------------------------- node allocations


def distinct_node_count(nodes: DataFrame) -> DataFrame:
    """Distinct node ids, whatever their region."""
    return nodes.agg(F.count_distinct("node_id").alias("nodes"))


def allocations_by_region(nodes: DataFrame) -> DataFrame:
    """Allocation rows per region: rows with a node and rows with a customer, copies included."""
    return nodes.groupBy("region_id").agg(
        F.count("node_id").alias("nodes"),
        F.count("customer_id").alias("customers"),
    )


def node_stay_days(nodes: DataFrame, open_end: str = OPEN_END) -> DataFrame:
    """Days spent per (customer, node) over closed allocations, with the customer's region.

    Open allocations are dropped and exact copies collapsed; separate stays
    on one node add up.
    """
    closed = nodes.filter(F.col("end_date") != F.to_date(F.lit(open_end))).distinct()
    return closed.groupBy("customer_id", "node_id", "region_id").agg(
        F.sum(F.datediff("end_date", "start_date")).cast("long").alias("days")
    )


def avg_reallocation_days(nodes: DataFrame, open_end: str = OPEN_END) -> DataFrame:
    """Mean days per (customer, node) before reallocation, truncated toward zero."""
    stays = node_stay_days(nodes, open_end)
    return stays.agg(trunc_mean(F.col("days")).alias("avg_reallocation_days"))


def reallocation_days_percentiles(nodes: DataFrame, open_end: str = OPEN_END) -> DataFrame:
    """Exact median, 80th and 95th percentile of per-(customer, node) days per region."""
    stays = node_stay_days(nodes, open_end)
    return exact_percentiles(
        stays, ["region_id"], "days", {"median_days": 0.5, "p80_days": 0.8, "p95_days": 0.95}
    )


def node_peak_load(nodes: DataFrame, open_end: str = OPEN_END) -> DataFrame:
    """Most allocations in force on one day per region and node, the first such day, and the open allocations.

    An allocation is in force from its first to its last day. Each one adds 1 on
    its first day and takes 1 away on the day after its last; these changes are
    summed per node and day, so the running total passes over days, not over
    allocations. Allocations that end before they start are left out.
    """
    is_open = F.col("end_date") == F.to_date(F.lit(open_end))
    used = nodes.dropDuplicates(["customer_id", "start_date"]).filter(F.col("end_date") >= F.col("start_date"))
    begins = F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change"), is_open.cast("int").alias("open"))
    ends = F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("open"))
    changes = used.select("region_id", "node_id", F.inline(F.when(is_open, F.array(begins)).otherwise(F.array(begins, ends))))
    per_day = changes.groupBy("region_id", "node_id", "day").agg(F.sum("change").alias("change"), F.sum("open").alias("open"))
    so_far = Window.partitionBy("region_id", "node_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.struct("load", (-F.unix_date("day")).alias("earlier")))
    return (
        per_day.withColumn("load", F.sum("change").over(so_far))
        .groupBy("region_id", "node_id")
        .agg(best.alias("best"), F.sum("open").alias("open_allocations"))
        .select(
            "region_id",
            "node_id",
            F.col("best.load").alias("peak_allocations"),
            F.date_from_unix_date(-F.col("best.earlier")).alias("peak_date"),
            "open_allocations",
        )
    )


# ---------------------------------------------------------------- transactions


def _type(name: str) -> Column:
    return F.col("txn_type") == name


def signed_amount(txn_type: Column, amount: Column) -> Column:
    """A deposit adds, a purchase or withdrawal subtracts, anything else adds 0."""
    return (
        F.when(txn_type == DEPOSIT, amount)
        .when(txn_type.isin(PURCHASE, WITHDRAWAL), -amount)
        .otherwise(F.lit(0))
    )


def txn_type_counts(txns: DataFrame) -> DataFrame:
    """Rows and summed amount per exact transaction type, copies included."""
    return txns.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.sum("txn_amount").cast("long").alias("total_amount"),
    )


def avg_deposits(txns: DataFrame) -> DataFrame:
    """Mean deposit count and mean of per-customer mean deposit amounts, over depositors.

    Every mean truncates toward zero.
    """
    per_customer = (
        txns.filter(_type(DEPOSIT))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("deposits"),
            trunc_mean(F.col("txn_amount")).alias("mean_amount"),
        )
    )
    return per_customer.agg(
        trunc_mean(F.col("deposits")).alias("avg_deposits"),
        trunc_mean(F.col("mean_amount")).alias("avg_amounts"),
    )


def active_customers_by_month(txns: DataFrame) -> DataFrame:
    """Customers per month number (years merged) meeting the activity rule.

    Per customer and month: a = rows not deposits, b = rows not purchases,
    w = withdrawals (a NULL type counts in a and b). The customer qualifies
    when a >= 2 and (b > 1 or w > 1).
    """
    not_type = lambda name: F.coalesce(F.col("txn_type") != name, F.lit(True))
    per_month = txns.groupBy("customer_id", F.month("txn_date").alias("month_")).agg(
        F.count_if(not_type(DEPOSIT)).alias("a"),
        F.count_if(not_type(PURCHASE)).alias("b"),
        F.count_if(_type(WITHDRAWAL)).alias("w"),
    )
    return (
        per_month.filter((F.col("a") >= 2) & ((F.col("b") > 1) | (F.col("w") > 1)))
        .groupBy("month_")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def monthly_closing_balance(txns: DataFrame) -> DataFrame:
    """Each customer's balance at every month end from its first active month to the
    last month of the data; quiet months repeat the previous balance.

    Plan: net amounts are summed per (customer, month), a running sum per
    customer gives the balance after each active month, and each active
    month is then expanded over the quiet months up to the next active
    month (or the last month of the data). Only the small per-month
    aggregate is sorted, and the expansion happens row by row with no
    further shuffle.
    """
    month = F.trunc("txn_date", "month")
    net = txns.groupBy("customer_id", month.alias("month")).agg(
        F.coalesce(F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount"))), F.lit(0))
        .cast("long")
        .alias("net")
    )
    # Taken from the monthly aggregate, whose shuffle Spark reuses, instead of a second scan.
    last = net.agg(F.max("month").alias("last_month"))
    order = Window.partitionBy("customer_id").orderBy("month")
    running = net.select(
        "customer_id",
        "month",
        F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("balance"),
        F.lead("month").over(order).alias("next_month"),
    )
    until = F.coalesce(F.add_months("next_month", -1), F.col("last_month"))
    spread = running.crossJoin(F.broadcast(last)).select(
        "customer_id",
        F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "balance",
    )
    return spread.select(
        "customer_id",
        F.last_day("month").alias("month_end"),
        F.col("balance").alias("closing_balance"),
    )


def balance_growth_share(txns: DataFrame, growth_pct: int = 5) -> DataFrame:
    """Share of customers whose closing balance grew by more than ``growth_pct`` percent
    from the end of their first active month to the end of the data.

    Only customers with a positive first closing balance can qualify; the
    share is of all customers, 2 dp. The first closing balance is the net of
    the first active month and the last one the net of everything, so no
    month series is needed.
    """
    month = F.trunc("txn_date", "month")
    per_month = txns.groupBy("customer_id", month.alias("month")).agg(
        F.coalesce(F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount"))), F.lit(0))
        .cast("long")
        .alias("net")
    )
    per_customer = per_month.groupBy("customer_id").agg(
        F.min_by("net", "month").alias("opening"),
        F.sum("net").alias("closing"),
    )
    grew = (F.col("opening") > 0) & (
        F.col("closing").cast("decimal(38,0)") * 100
        > F.col("opening").cast("decimal(38,0)") * (100 + growth_pct)
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(grew).alias("growing_customers"),
        exact_pct(F.count_if(grew), F.count(F.lit(1))).alias("percentage"),
    )


def approx_transaction_amount_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amounts per transaction type.

    Each task keeps a fixed-size quantile sketch per type and only the
    sketches are shuffled, so a type with billions of rows costs no more
    than a small one. The rank error is at most about n / ``accuracy``.
    """
    quantiles = F.percentile_approx("txn_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        txns.filter(F.col("txn_amount").isNotNull())
        .groupBy("txn_type")
        .agg(quantiles.alias("q"))
        .select(
            "txn_type",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


# ---------------------------------------------------------------- runners


def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_nodes")


def _txns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_transactions")


def run_distinct_node_count(spark: SparkSession, root: str) -> DataFrame:
    return distinct_node_count(_nodes(spark, root))


def run_allocations_by_region(spark: SparkSession, root: str) -> DataFrame:
    return allocations_by_region(_nodes(spark, root))


def run_avg_reallocation_days(spark: SparkSession, root: str) -> DataFrame:
    return avg_reallocation_days(_nodes(spark, root))


def run_reallocation_days_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return reallocation_days_percentiles(_nodes(spark, root))


def run_txn_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return txn_type_counts(_txns(spark, root))


def run_avg_deposits(spark: SparkSession, root: str) -> DataFrame:
    return avg_deposits(_txns(spark, root))


def run_active_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return active_customers_by_month(_txns(spark, root))


def run_monthly_closing_balance(spark: SparkSession, root: str) -> DataFrame:
    return monthly_closing_balance(_txns(spark, root))


def run_balance_growth_share(spark: SparkSession, root: str) -> DataFrame:
    return balance_growth_share(_txns(spark, root))


def run_approx_transaction_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_transaction_amount_quantiles(_txns(spark, root))


def run_node_peak_load(spark: SparkSession, root: str) -> DataFrame:
    return node_peak_load(_nodes(spark, root))


# ---------------------------------------------------------------- check SQL (DuckDB)

DISTINCT_NODE_COUNT_SQL = "SELECT count(DISTINCT node_id) AS nodes FROM customer_nodes"

ALLOCATIONS_BY_REGION_SQL = """
SELECT region_id, count(node_id) AS nodes, count(customer_id) AS customers
FROM customer_nodes GROUP BY region_id
"""

_STAYS_SQL = """
SELECT customer_id, node_id, region_id, sum(date_diff('day', start_date, end_date)) AS days
FROM (SELECT DISTINCT * FROM customer_nodes WHERE end_date <> DATE '9999-12-31')
GROUP BY 1, 2, 3
"""

AVG_REALLOCATION_DAYS_SQL = f"""
SELECT {trunc_div_sql("sum(days)", "count(days)")} AS avg_reallocation_days FROM ({_STAYS_SQL})
"""

REALLOCATION_DAYS_PERCENTILES_SQL = f"""
SELECT region_id,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days,
       CAST(quantile_cont(days, 0.8) AS DOUBLE) AS p80_days,
       CAST(quantile_cont(days, 0.95) AS DOUBLE) AS p95_days
FROM ({_STAYS_SQL}) GROUP BY region_id
"""

TXN_TYPE_COUNTS_SQL = """
SELECT txn_type, count(*) AS total_count, CAST(sum(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY txn_type
"""

AVG_DEPOSITS_SQL = f"""
WITH c AS (
  SELECT customer_id, count(*) AS n, {trunc_div_sql("sum(txn_amount)", "count(txn_amount)")} AS m
  FROM customer_transactions WHERE txn_type = 'deposit' GROUP BY customer_id
)
SELECT {trunc_div_sql("sum(n)", "count(n)")} AS avg_deposits,
       {trunc_div_sql("sum(m)", "count(m)")} AS avg_amounts
FROM c
"""

ACTIVE_CUSTOMERS_BY_MONTH_SQL = """
WITH m AS (
  SELECT customer_id, CAST(month(txn_date) AS INTEGER) AS month_,
         count(*) FILTER (WHERE txn_type IS NULL OR txn_type <> 'deposit') AS a,
         count(*) FILTER (WHERE txn_type IS NULL OR txn_type <> 'purchase') AS b,
         count(*) FILTER (WHERE txn_type = 'withdrawal') AS w
  FROM customer_transactions GROUP BY 1, 2
)
SELECT month_, count(DISTINCT customer_id) AS customer_count
FROM m WHERE a >= 2 AND (b > 1 OR w > 1) GROUP BY month_
"""

MONTHLY_CLOSING_BALANCE_SQL = """
WITH t AS (
  SELECT customer_id, date_trunc('month', txn_date) AS month,
         CASE WHEN txn_type = 'deposit' THEN txn_amount
              WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE 0 END AS amt
  FROM customer_transactions
),
span AS (
  SELECT customer_id, min(month) AS first_month, (SELECT max(month) FROM t) AS last_month
  FROM t GROUP BY customer_id
),
months AS (
  SELECT customer_id, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM span
)
SELECT m.customer_id, CAST(last_day(m.month) AS DATE) AS month_end,
       CAST(coalesce(sum(t.amt), 0) AS BIGINT) AS closing_balance
FROM months m LEFT JOIN t ON t.customer_id = m.customer_id AND t.month <= m.month
GROUP BY 1, 2
"""

BALANCE_GROWTH_SHARE_SQL = f"""
WITH m AS (
  SELECT customer_id, date_trunc('month', txn_date) AS month,
         coalesce(sum(CASE WHEN txn_type = 'deposit' THEN txn_amount
                           WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE 0 END), 0) AS net
  FROM customer_transactions GROUP BY 1, 2
),
c AS (SELECT customer_id, arg_min(net, month) AS opening, sum(net) AS closing FROM m GROUP BY 1),
g AS (SELECT count(*) AS customers, count(*) FILTER (WHERE opening > 0 AND closing * 100 > opening * 105) AS grew FROM c)
SELECT customers, grew AS growing_customers, {pct_sql("grew", "customers")} AS percentage FROM g
"""

NODE_PEAK_LOAD_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes WHERE end_date >= start_date
),
days AS (SELECT DISTINCT region_id, node_id, start_date AS day FROM a),
load AS (
  SELECT d.region_id, d.node_id, d.day, count(*) AS n
  FROM days d JOIN a ON a.region_id = d.region_id AND a.node_id = d.node_id AND d.day BETWEEN a.start_date AND a.end_date
  GROUP BY 1, 2, 3
),
best AS (SELECT *, row_number() OVER (PARTITION BY region_id, node_id ORDER BY n DESC, day) AS rk FROM load)
SELECT region_id, node_id, n AS peak_allocations, day AS peak_date,
       (SELECT count(*) FROM a WHERE a.region_id = best.region_id AND a.node_id = best.node_id
        AND end_date = DATE '9999-12-31') AS open_allocations
FROM best WHERE rk = 1
"""
