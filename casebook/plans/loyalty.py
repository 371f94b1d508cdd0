"""Restaurant loyalty analytics: spend, visits, favourite items and points.

Inputs are three tables of a restaurant's loyalty programme:

- ``sales``: one row per item sold, (customer_id, order_date, product_id);
  repeated rows are real (the same item bought twice).
- ``menu``: (product_id, product_name, price), a small lookup.
- ``members``: (customer_id, join_date) of customers who joined the
  programme.

Sales match the menu on product_id; sales without a menu item are left
out of every job that needs an item name or price. Jobs that look at the
items of a customer's first or last date first count rows per
(customer, date, item), so the shuffle carries one row per distinct item
and day instead of every sale, however many sales one customer makes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators import join_null_safe, keep_top_ties

RATE = 10
BONUS_PRODUCT = "sushi"
MULTIPLIER = 2
PROMO_DAYS = 7


def matched_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales joined to their menu item; the menu is broadcast when its size allows."""
    return sales.join(menu, "product_id")


def member_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' matched sales with their join date."""
    return matched_sales(sales, menu).join(members, "customer_id")


def customer_total_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total price of each customer's matched sales."""
    return (
        matched_sales(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("long").alias("total_money_paid"))
    )


def customer_visit_days(sales: DataFrame) -> DataFrame:
    """Distinct days on which each customer bought anything."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visits"))


def _items_on_chosen_date(rows: DataFrame, keys: list[str], pick, keep_repeats: bool) -> DataFrame:
    """Per ``keys``, the item rows on the earliest (``F.min``) or latest (``F.max``) order date.

    Rows are first counted per (keys, date, item, other columns); with
    ``keep_repeats`` each counted row is expanded back to its copies.
    """
    columns = [c for c in rows.columns if c not in keys]
    counted = rows.groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("__n"))
    chosen = counted.groupBy(*keys).agg(pick("order_date").alias("__date"))
    picked = join_null_safe(counted, chosen, keys).filter(F.col("order_date") == F.col("__date"))
    if keep_repeats:
        picked = picked.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__n").cast("int"))))
    return picked.select(*keys, *columns)


def first_day_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct items each customer bought on its first purchase date."""
    rows = matched_sales(sales, menu).select("customer_id", "order_date", "product_name")
    return _items_on_chosen_date(rows, ["customer_id"], F.min, keep_repeats=False).select(
        "customer_id", "product_name"
    ).distinct()


def most_purchased_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The item(s) sold most often overall, with the count; ties kept."""
    counts = (
        matched_sales(sales, menu)
        .groupBy(F.col("product_name").alias("most_purchased_item"))
        .agg(F.count(F.lit(1)).alias("counts"))
    )
    return keep_top_ties(counts, [], "counts")


def customer_favourite_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most often bought item(s), with the count; ties kept."""
    counts = (
        matched_sales(sales, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("counts"))
    )
    return keep_top_ties(counts, ["customer_id"], "counts")


def first_item_after_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Sale rows of each member's first purchase date on or after joining, copies kept."""
    rows = member_sales(sales, menu, members).filter(F.col("order_date") >= F.col("join_date"))
    rows = rows.select("customer_id", "product_name", "order_date", "join_date")
    return _items_on_chosen_date(rows, ["customer_id"], F.min, keep_repeats=True)


def last_item_before_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Sale rows of each member's last purchase date before joining, copies kept."""
    rows = member_sales(sales, menu, members).filter(F.col("order_date") < F.col("join_date"))
    rows = rows.select("customer_id", "product_name", "order_date", "join_date")
    return _items_on_chosen_date(rows, ["customer_id"], F.max, keep_repeats=True)


def pre_member_spend(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member before joining."""
    return (
        member_sales(sales, menu, members)
        .filter(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("product_counts"),
            F.sum("price").cast("long").alias("total_sales"),
        )
    )


def _points(price: Column, doubled: Column, rate: int, multiplier: int) -> Column:
    base = price.cast("long") * F.lit(rate)
    return F.when(doubled, base * F.lit(multiplier)).otherwise(base)


def loyalty_points(
    sales: DataFrame,
    menu: DataFrame,
    rate: int = RATE,
    bonus_product: str = BONUS_PRODUCT,
    multiplier: int = MULTIPLIER,
) -> DataFrame:
    """Points per customer: ``rate`` per currency unit, times ``multiplier`` for the bonus product."""
    earned = _points(F.col("price"), F.col("product_name") == bonus_product, rate, multiplier)
    return (
        matched_sales(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum(earned).alias("total_points"))
    )


def promo_week_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    cutoff: str,
    rate: int = RATE,
    bonus_product: str = BONUS_PRODUCT,
    multiplier: int = MULTIPLIER,
    promo_days: int = PROMO_DAYS,
) -> DataFrame:
    """Members' points on sales up to the end of ``cutoff``'s month.

    Every item earns ``multiplier`` times during the ``promo_days`` days
    starting on the join date, and the bonus product always does; the two
    bonuses do not stack. Purchases before joining earn normal points.
    """
    join = F.col("join_date")
    in_promo = (F.col("order_date") >= join) & (F.col("order_date") <= F.date_add(join, promo_days - 1))
    doubled = (F.col("product_name") == bonus_product) | in_promo
    return (
        member_sales(sales, menu, members)
        .filter(F.col("order_date") <= F.last_day(F.to_date(F.lit(cutoff))))
        .groupBy("customer_id")
        .agg(F.sum(_points(F.col("price"), doubled, rate, multiplier)).alias("total_points"))
    )
