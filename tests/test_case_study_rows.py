"""The case studies' own published seed rows, with their answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from casebook.plans import delivery, loyalty

D = dt.date


@pytest.fixture(scope="module")
def restaurant(spark):
    # The restaurant case study's published seed rows.
    sales = spark.createDataFrame(
        [
            ("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 7), 2), ("A", D(2021, 1, 10), 3),
            ("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 11), 3), ("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 2),
            ("B", D(2021, 1, 4), 1), ("B", D(2021, 1, 11), 1), ("B", D(2021, 1, 16), 3), ("B", D(2021, 2, 1), 3),
            ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 7), 3),
        ],
        "customer_id string, order_date date, product_id int",
    )
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)], "product_id int, product_name string, price int")
    members = spark.createDataFrame([("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))], "customer_id string, join_date date")
    return sales, menu, members


def _pairs(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_restaurant_answers(restaurant):
    sales, menu, members = restaurant
    assert _pairs(loyalty.customer_total_spend(sales, menu), "customer_id", "total_money_paid") == [("A", 76), ("B", 74), ("C", 36)]
    assert _pairs(loyalty.customer_visit_days(sales), "customer_id", "visits") == [("A", 4), ("B", 6), ("C", 2)]
    assert _pairs(loyalty.first_day_items(sales, menu), "customer_id", "product_name") == [
        ("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen")
    ]
    assert _pairs(loyalty.most_purchased_item(sales, menu), "most_purchased_item", "counts") == [("ramen", 8)]
    assert _pairs(loyalty.customer_favourite_items(sales, menu), "customer_id", "product_name", "counts") == [
        ("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2), ("C", "ramen", 3)
    ]
    assert _pairs(loyalty.first_item_after_joining(sales, menu, members), "customer_id", "product_name", "order_date") == [
        ("A", "curry", D(2021, 1, 7)), ("B", "sushi", D(2021, 1, 11))
    ]
    assert _pairs(loyalty.last_item_before_joining(sales, menu, members), "customer_id", "product_name", "order_date") == [
        ("A", "curry", D(2021, 1, 1)), ("A", "sushi", D(2021, 1, 1)), ("B", "sushi", D(2021, 1, 4))
    ]
    assert _pairs(loyalty.pre_member_spend(sales, menu, members), "customer_id", "product_counts", "total_sales") == [
        ("A", 2, 25), ("B", 3, 40)
    ]
    assert _pairs(loyalty.loyalty_points(sales, menu), "customer_id", "total_points") == [("A", 860), ("B", 940), ("C", 360)]
    promo = loyalty.promo_week_points(sales, menu, members, cutoff="2021-01-31")
    assert _pairs(promo, "customer_id", "total_points") == [("A", 1370), ("B", 820)]


@pytest.fixture(scope="module")
def pizzeria(spark):
    # The delivery case study's published seed rows; names and prices merged into the recipes.
    t = dt.datetime
    orders = spark.createDataFrame(
        [
            (1, 101, 1, "", "", t(2020, 1, 1, 18, 5, 2)), (2, 101, 1, "", "", t(2020, 1, 1, 19, 0, 52)),
            (3, 102, 1, "", "", t(2020, 1, 2, 23, 51, 23)), (3, 102, 2, "", None, t(2020, 1, 2, 23, 51, 23)),
            (4, 103, 1, "4", "", t(2020, 1, 4, 13, 23, 46)), (4, 103, 1, "4", "", t(2020, 1, 4, 13, 23, 46)),
            (4, 103, 2, "4", "", t(2020, 1, 4, 13, 23, 46)), (5, 104, 1, "null", "1", t(2020, 1, 8, 21, 0, 29)),
            (6, 101, 2, "null", "null", t(2020, 1, 8, 21, 3, 13)), (7, 105, 2, "null", "1", t(2020, 1, 8, 21, 20, 29)),
            (8, 102, 1, "null", "null", t(2020, 1, 9, 23, 54, 33)), (9, 103, 1, "4", "1, 5", t(2020, 1, 10, 11, 22, 59)),
            (10, 104, 1, "null", "null", t(2020, 1, 11, 18, 34, 49)), (10, 104, 1, "2, 6", "1, 4", t(2020, 1, 11, 18, 34, 49)),
        ],
        "order_id long, customer_id long, pizza_id int, exclusions string, extras string, order_time timestamp_ntz",
    )
    runs = spark.createDataFrame(
        [
            (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""), (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
            (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None), (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
            (5, 3, "2020-01-08 21:10:57", "10", "15", None), (6, 3, "null", "null", "null", "Restaurant Cancellation"),
            (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"), (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
            (9, 2, "null", "null", "null", "Customer Cancellation"), (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
        ],
        "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string",
    )
    recipes = spark.createDataFrame(
        [(1, "Meatlovers", "1, 2, 3, 4, 5, 6, 8, 10", 12), (2, "Vegetarian", "4, 6, 7, 9, 11, 12", 10)],
        "pizza_id int, pizza_name string, toppings string, price int",
    )
    names = ["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms", "Onions", "Pepperoni", "Peppers", "Salami",
             "Tomatoes", "Tomato Sauce"]
    toppings = spark.createDataFrame(list(enumerate(names, start=1)), "topping_id int, topping_name string")
    return delivery.clean_customer_orders(orders), delivery.clean_runner_orders(runs), recipes, toppings


def test_pizzeria_answers(pizzeria):
    orders, runs, recipes, toppings = pizzeria
    assert _pairs(delivery.delivered_orders_by_runner(runs), "runner_id", "successful_orders") == [(1, 4), (2, 3), (3, 1)]
    assert _pairs(delivery.delivered_pizzas_by_type(orders, runs), "pizza_id", "total") == [(1, 9), (2, 3)]
    assert delivery.largest_delivered_order(orders, runs).collect()[0][0] == 3
    assert _pairs(delivery.modified_pizzas_by_customer(orders, runs), "customer_id", "no_changes", "with_changes") == [
        (101, 0, 0), (102, 0, 0), (103, 0, 3), (104, 1, 2), (105, 0, 1)
    ]
    assert _pairs(delivery.runner_avg_pickup_minutes(orders, runs), "runner_id", "avg_pickup_time") == [(1, 14), (2, 20), (3, 10)]
    assert _pairs(delivery.prep_minutes_by_order_size(orders, runs), "no_of_pizzas", "avg_time_prepare") == [(1, 12), (2, 18), (3, 30)]
    assert delivery.pickup_minutes_spread(orders, runs).collect()[0][0] == 20
    assert _pairs(delivery.runner_success_rate(runs), "runner_id", "successful_delivery_perc") == [(1, 100.0), (2, 75.0), (3, 50.0)]
    distance = dict(_pairs(delivery.customer_avg_distance(orders, runs), "customer_id", "avg_distance"))
    assert distance[102] == pytest.approx(18.4) and distance[101] == pytest.approx(40 / 3)
    top = _pairs(delivery.top_extra_and_exclusion(delivery.order_modifier_pairs(orders), toppings), "modifier", "topping_name", "counts")
    assert top == [("exclusion", "Cheese", 5), ("extra", "Bacon", 5)]
    ingredients = delivery.final_pizza_ingredients(orders, recipes)
    labels = dict(_pairs(delivery.pizza_ingredient_labels(ingredients, recipes, toppings), "order_id", "ingredients_list"))
    assert labels[9] == "Meatlovers: 2xBacon, 2xChicken, BBQ Sauce, Beef, Mushrooms, Pepperoni, Salami"
    usage = dict(_pairs(delivery.topping_usage(ingredients, toppings), "topping_name", "counts"))
    assert usage["Bacon"] == 14 and usage["Mushrooms"] == 13 and usage["BBQ Sauce"] == 9 and usage["Onions"] == 4
    assert delivery.order_item_labels(orders, recipes, toppings).count() == 13
    assert tuple(delivery.delivery_revenue(orders, runs, recipes).collect()[0]) == (138, 142)
