"""NULL customers, session settings and large lookups leave answers whole."""

import datetime

import pytest

from casebook.plans import delivery, loyalty

DAY = datetime.date(2021, 1, 1)


def test_customers_without_id_keep_their_items(spark):
    sales = spark.createDataFrame([(None, DAY, 1), (None, DAY, 1), (7, DAY, 2)], "customer_id long, order_date date, product_id long")
    menu = spark.createDataFrame([(1, "soup", 5), (2, "rice", 4)], "product_id long, product_name string, price int")
    first = {tuple(r) for r in loyalty.first_day_items(sales, menu).collect()}
    assert first == {(None, "soup"), (7, "rice")}
    favourite = {tuple(r) for r in loyalty.customer_favourite_items(sales, menu).collect()}
    assert favourite == {(None, "soup", 2), (7, "rice", 1)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_runs_and_revenue_ignore_session_settings(spark, ansi):
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, 1, "2021-03-14 02:30:00", "20km", "9", None), (2, 1, "soon", "20d", "9", None), (3, 1, None, "NaN", "9", None)]
        raw = spark.createDataFrame(rows, "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string")
        runs = delivery.clean_runner_orders(raw)
        found = {r.order_id: (r.pickup_time, r.distance) for r in runs.collect()}
        assert found == {1: (datetime.datetime(2021, 3, 14, 2, 30), 20.0), 2: (None, None), 3: (None, None)}
        orders = spark.createDataFrame([(1, 1, 1, None, None), (1, 1, 1, None, [4, 5])], "order_id long, customer_id long, pizza_id int, exclusions array<int>, extras array<int>")
        recipes = spark.createDataFrame([(1, 10)], "pizza_id int, price int")
        assert tuple(delivery.delivery_revenue(orders, runs, recipes).first()) == (20, 22)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_labels_with_a_large_topping_table(spark):
    toppings = spark.range(1, 100_002).selectExpr("CAST(id AS INT) AS topping_id", "concat('t', id) AS topping_name")
    recipes = spark.createDataFrame([(1, "Plain", "2, 100001", 10)], "pizza_id int, pizza_name string, toppings string, price int")
    assert delivery.standard_pizza_ingredients(recipes, toppings).first().ingredients == "t2, t100001"
