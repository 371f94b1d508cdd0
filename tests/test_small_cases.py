"""Hand-made tables with answers worked out by hand, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casebook.plans import banking, delivery, loyalty, retail, subscriptions

D = dt.date


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _loyalty_tables(spark):
    # Made up for the test: customer 1 buys twice on its join day and twice
    # the same item on one day; customer 3 is not a member.
    sales = spark.createDataFrame(
        [
            (1, D(2021, 1, 1), 1), (1, D(2021, 1, 1), 2), (1, D(2021, 1, 7), 2),
            (1, D(2021, 1, 7), 2), (1, D(2021, 1, 8), 3), (1, D(2021, 2, 1), 1),
            (2, D(2021, 1, 3), 3), (2, D(2021, 1, 9), 1), (3, D(2021, 1, 5), 3),
            (3, D(2021, 1, 5), 9),
        ],
        "customer_id long, order_date date, product_id long",
    )
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)], "product_id long, product_name string, price int")
    members = spark.createDataFrame([(1, D(2021, 1, 1)), (2, D(2021, 1, 9))], "customer_id long, join_date date")
    return sales, menu, members


def test_loyalty_membership_timing(spark):
    sales, menu, members = _loyalty_tables(spark)
    after = loyalty.first_item_after_joining(sales, menu, members)
    assert _rows(after, "customer_id", "product_name", "order_date") == [
        (1, "curry", D(2021, 1, 1)), (1, "sushi", D(2021, 1, 1)), (2, "sushi", D(2021, 1, 9)),
    ]
    before = loyalty.last_item_before_joining(sales, menu, members)
    assert _rows(before, "customer_id", "product_name") == [(2, "ramen")]
    spend = loyalty.pre_member_spend(sales, menu, members)
    assert _rows(spend, "customer_id", "product_counts", "total_sales") == [(2, 1, 12)]


def test_loyalty_favourites_keep_ties(spark):
    sales, menu, _ = _loyalty_tables(spark)
    fav = loyalty.customer_favourite_items(sales, menu)
    assert _rows(fav, "customer_id", "product_name", "counts") == [
        (1, "curry", 3), (2, "ramen", 1), (2, "sushi", 1), (3, "ramen", 1),
    ]
    top = loyalty.most_purchased_item(sales, menu)
    assert _rows(top, "most_purchased_item", "counts") == [("curry", 3), ("ramen", 3), ("sushi", 3)]
    # Product 9 has no menu item: customer 3 spends only on ramen.
    assert dict(_rows(loyalty.customer_total_spend(sales, menu), "customer_id", "total_money_paid"))[3] == 12


def test_loyalty_points(spark):
    sales, menu, members = _loyalty_tables(spark)
    points = dict(_rows(loyalty.loyalty_points(sales, menu), "customer_id", "total_points"))
    # Customer 1: sushi 10*20 twice, curry 15*10 three times, ramen 12*10.
    assert points[1] == 200 + 200 + 450 + 120
    promo = dict(_rows(loyalty.promo_week_points(sales, menu, members, cutoff="2021-01-31"), "customer_id", "total_points"))
    # Customer 1 joined 1 Jan: 1-7 Jan doubled, 8 Jan ramen normal, 1 Feb after the cutoff.
    assert promo[1] == 200 + 300 + 300 + 300 + 120
    # Customer 2 joined 9 Jan: ramen on 3 Jan before joining is normal, sushi on 9 Jan doubled.
    assert promo[2] == 120 + 200
    assert 3 not in promo


def test_churn_and_pairs(spark):
    subs = spark.createDataFrame(
        [
            (1, 0, D(2020, 1, 1)), (1, 4, D(2020, 1, 8)),  # churn straight after trial
            (2, 0, D(2020, 1, 1)), (2, 4, D(2020, 1, 1)),  # churn on the trial's own date
            (3, 0, D(2020, 1, 1)), (3, 2, D(2020, 1, 8)), (3, 1, D(2020, 3, 1)), (3, 3, D(2020, 5, 1)),
            (3, 3, D(2020, 5, 1)),  # an exact copy
            (4, 0, D(2020, 2, 1)), (4, 0, D(2020, 2, 3)), (4, 3, D(2020, 3, 2)),
        ],
        "customer_id long, plan_id int, start_date date",
    )
    row = subscriptions.churn_straight_after_trial(subs).collect()[0]
    assert row["total"] == 1 and row["percen"] == 25.0
    # Pairs: customer 3 (121 days), customer 4 (30 and 28 days): (121 + 30 + 28) / 3 = 59.67, truncated.
    assert subscriptions.days_to_annual_plan(subs).collect()[0][0] == 59.0
    assert subscriptions.pro_to_basic_downgrades(subs).collect()[0][0] == 1
    bands = _rows(subscriptions.days_to_annual_bands(subs), "band_start", "band_label", "customers")
    assert bands == [(30, "30-60 days", 1), (120, "120-150 days", 1)]


def test_closing_balance_repeats_quiet_months(spark):
    txns = spark.createDataFrame(
        [
            (1, D(2020, 1, 5), "deposit", 100), (1, D(2020, 1, 20), "purchase", 30),
            (1, D(2020, 3, 2), "withdrawal", 50), (1, D(2020, 3, 3), "deposit", None),
            (2, D(2020, 2, 1), "deposit", 10), (2, D(2020, 4, 30), "other", 99),
        ],
        "customer_id long, txn_date date, txn_type string, txn_amount int",
    )
    got = _rows(banking.monthly_closing_balance(txns), "customer_id", "month_end", "closing_balance")
    assert got == [
        (1, D(2020, 1, 31), 70), (1, D(2020, 2, 29), 70), (1, D(2020, 3, 31), 20), (1, D(2020, 4, 30), 20),
        (2, D(2020, 2, 29), 10), (2, D(2020, 3, 31), 10), (2, D(2020, 4, 30), 10),
    ]


def test_retail_discount_truncates_per_line(spark):
    sales = spark.createDataFrame(
        [(1, 10, 3, 7, 15, True), (1, 10, 3, 7, 15, True), (2, 11, 1, 9, 10, False), (3, 11, None, 9, 10, None)],
        "txn_id long, prod_id long, qty long, price int, discount long, member boolean",
    )
    products = spark.createDataFrame([(10, "Shirt"), (11, "Shirt")], "product_id long, product_name string")
    # Lines: 3*7*15/100 = 3.15 -> 3 (twice), 1*9*10/100 = 0.9 -> 0; a NULL qty adds nothing.
    assert _rows(retail.product_sales_totals(sales, products), "product_name", "quantity", "revenue", "total_discounts") == [
        ("Shirt", 7, 51, 6)
    ]
    split = {r["member"]: r["transactions"] for r in retail.member_transaction_split(sales).collect()}
    assert abs(split[True] - 100 / 3) < 1e-9 and split[None] == 100 / 3


def test_final_ingredients_and_labels(spark):
    # Made up for the test: recipe 1 repeats topping 4; the order excludes 4 and adds 2 twice.
    orders = delivery.clean_customer_orders(
        spark.createDataFrame(
            [(1, 7, 1, "4", "2, 2", dt.datetime(2021, 1, 1, 12)), (2, 7, 1, "null", "", dt.datetime(2021, 1, 1, 13))],
            "order_id long, customer_id long, pizza_id int, exclusions string, extras string, order_time timestamp_ntz",
        )
    )
    recipes = spark.createDataFrame([(1, "Meatlovers", "1, 4,4,3", 12)], "pizza_id int, pizza_name string, toppings string, price int")
    toppings = spark.createDataFrame([(1, "bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese")], "topping_id int, topping_name string")
    ingredients = delivery.final_pizza_ingredients(orders, recipes)
    assert _rows(ingredients, "order_id", "final_ingredients") == [(1, [1, 3, 2, 2]), (2, [1, 4, 4, 3])]
    labels = dict(_rows(delivery.pizza_ingredient_labels(ingredients, recipes, toppings), "order_id", "ingredients_list"))
    assert labels[1] == "Meatlovers: 2xBBQ Sauce, bacon, Beef"
    assert labels[2] == "Meatlovers: 2xCheese, bacon, Beef"
    usage = dict(_rows(delivery.topping_usage(ingredients, toppings), "topping_name", "counts"))
    assert usage == {"bacon": 2, "BBQ Sauce": 2, "Beef": 2, "Cheese": 2}
