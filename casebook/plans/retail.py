"""Retail basket analytics: product totals, basket sizes, discounts and members.

Inputs are the ``sales`` lines of a clothing retailer, one row per product
in a transaction: (txn_id, prod_id, qty, price, discount, member), where
discount is a whole percentage and member says whether the buyer belongs
to the loyalty club; and ``product_details`` (product_id, product_name).
Repeated lines are real and all count.

Money is integral: a line's revenue is qty x price and its discount
qty x price x discount / 100 truncated toward zero. A NULL factor makes
the line's term NULL, which sums ignore. Every job aggregates per
transaction first (map-side combined), then over those per-transaction
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions import ratio_pct, trunc_div, trunc_mean
from casebook.operators import exact_percentiles, partition_by_rows


def line_revenue() -> Column:
    return F.col("qty").cast("long") * F.col("price").cast("long")


def line_discount() -> Column:
    """qty x price x discount / 100, truncated toward zero per line."""
    return trunc_div(line_revenue() * F.col("discount").cast("long"), F.lit(100))


def product_sales_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, gross revenue and discounts per product name (ids sharing a name merged)."""
    names = products.select(F.col("product_id").alias("prod_id"), "product_name")
    per_product = sales.groupBy("prod_id").agg(
        F.sum(F.col("qty").cast("long")).alias("quantity"),
        F.sum(line_revenue()).alias("revenue"),
        F.sum(line_discount()).alias("total_discounts"),
    )
    return (
        per_product.join(names, "prod_id")
        .groupBy("product_name")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
            F.sum("total_discounts").alias("total_discounts"),
        )
    )


def per_transaction(sales: DataFrame) -> DataFrame:
    """One row per transaction: distinct products, gross revenue and discounts."""
    return partition_by_rows(sales, "txn_id").groupBy("txn_id").agg(
        F.count_distinct("prod_id").alias("products"),
        F.sum(line_revenue()).alias("revenue"),
        F.sum(line_discount()).alias("discounts"),
    )


def transaction_basket_summary(sales: DataFrame) -> DataFrame:
    """Distinct transactions, mean distinct products and mean discount per transaction
    (means truncated toward zero)."""
    return per_transaction(sales).agg(
        F.count(F.lit(1)).alias("unique_transactions"),
        trunc_mean(F.col("products")).alias("avg_unique_products_per_transaction"),
        trunc_mean(F.col("discounts")).alias("avg_discounts_per_transaction"),
    )


def member_transaction_split(sales: DataFrame) -> DataFrame:
    """Share of all distinct transactions having lines of each member value, unrounded.

    A transaction with lines of both values counts under both.
    """
    per_txn = sales.groupBy("txn_id").agg(F.collect_set(F.struct("member")).alias("kinds"))
    # Each transaction counts once for each of its member values and once for the total.
    kinds = F.transform("kinds", lambda k: F.struct(k["member"].alias("member"), F.lit(False).alias("total")))
    everyone = F.array(F.struct(F.lit(None).cast(sales.schema["member"].dataType).alias("member"), F.lit(True).alias("total")))
    counts = (
        per_txn.select("txn_id", F.inline(F.concat(kinds, everyone)))
        .groupBy("member", "total")
        .agg(F.count(F.lit(1)).alias("__n"), F.count("txn_id").alias("__ids"))
    )
    # One row per member value, so one window partition is fine.
    total = F.max(F.when(F.col("total"), F.col("__ids"))).over(Window.partitionBy())
    return counts.withColumn("__total", total).filter(~F.col("total")).select(
        "member", ratio_pct(F.col("__n"), F.col("__total")).alias("transactions")
    )


def member_avg_transaction_value(sales: DataFrame) -> DataFrame:
    """Mean gross value of transactions per member value, truncated toward zero."""
    per_txn = sales.groupBy("member", "txn_id").agg(F.sum(line_revenue()).alias("gross"))
    return per_txn.groupBy("member").agg(trunc_mean(F.col("gross")).alias("avg_price_per_transaction"))


def transaction_revenue_percentiles(sales: DataFrame) -> DataFrame:
    """Exact 25th, 50th and 75th percentile of gross revenue per transaction."""
    revenue = sales.groupBy("txn_id").agg(F.sum(line_revenue()).alias("revenue"))
    return exact_percentiles(revenue, [], "revenue", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
