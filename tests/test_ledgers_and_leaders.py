"""Ledgers, retention, peak load, baskets and leaders on made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from casebook.plans import banking, clickstream, delivery, interests, subscriptions

D, T = dt.date, dt.datetime


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def plans(spark):
    log = [
        (1, 0, D(2021, 1, 24)),
        (1, 1, D(2021, 1, 31)),  # charged on 31 January, 28 February and 31 March
        (1, 1, D(2021, 1, 31)),  # sent twice
        (1, 4, D(2021, 4, 2)),
        (2, 0, D(2021, 1, 5)),
        (2, 4, D(2021, 1, 12)),
        (2, 3, D(2021, 3, 1)),  # back after leaving
        (3, 1, D(2021, 2, 10)),
        (3, 2, D(2021, 2, 10)),  # two plans on one date: the higher one counts
        (3, 4, D(2021, 3, 10)),  # the next charge would fall on this day
    ]
    return spark.createDataFrame(log, "customer_id long, plan_id int, start_date date")


def test_payments(plans):
    basic, pro = ("basic monthly", Decimal("9.90")), ("pro monthly", Decimal("19.90"))
    assert rows(subscriptions.subscription_payments(plans)) == [
        (1, 1, D(2021, 1, 31), 1, *basic),
        (1, 2, D(2021, 2, 28), 1, *basic),
        (1, 3, D(2021, 3, 31), 1, *basic),
        (2, 1, D(2021, 3, 1), 3, "pro annual", Decimal("199.00")),
        (3, 1, D(2021, 2, 10), 2, *pro),
    ]


def test_retention(plans):
    january, february = D(2021, 1, 1), D(2021, 2, 1)
    assert rows(subscriptions.subscription_cohort_retention(plans)) == [
        (january, 0, 2, 1, 50.0),
        (january, 1, 2, 1, 50.0),
        (january, 2, 2, 2, 100.0),
        (january, 3, 2, 1, 50.0),
        (february, 0, 1, 1, 100.0),
        (february, 1, 1, 0, 0.0),
        (february, 2, 1, 0, 0.0),
    ]


def test_peak_load(spark):
    nodes = spark.createDataFrame(
        [
            (1, 1, 1, D(2020, 1, 1), D(2020, 1, 5)),
            (1, 1, 1, D(2020, 1, 1), D(2020, 1, 5)),  # sent twice
            (2, 1, 1, D(2020, 1, 5), D(9999, 12, 31)),  # starts on the other's last day
            (3, 1, 1, D(2020, 1, 6), D(2020, 1, 9)),  # as many again, but later
            (4, 1, 2, D(2020, 2, 1), D(2020, 2, 3)),
            (5, 1, 2, D(2020, 2, 4), D(2020, 2, 4)),  # starts the day after
            (6, 1, 3, D(2020, 2, 4), D(2020, 2, 3)),  # ends before it starts
        ],
        "customer_id long, region_id int, node_id int, start_date date, end_date date",
    )
    assert rows(banking.node_peak_load(nodes)) == [(1, 1, 2, D(2020, 1, 5), 1), (1, 2, 1, D(2020, 2, 1), 0)]


def test_order_ledger(spark):
    orders = spark.createDataFrame(
        [(1, 7, 1, T(2021, 1, 1, 10)), (1, 7, 1, T(2021, 1, 1, 10)), (1, 7, 9, T(2021, 1, 1, 11)), (2, 8, 1, None), (3, 8, 1, None)],
        "order_id long, customer_id long, pizza_id int, order_time timestamp_ntz",
    )
    runs = spark.createDataFrame(
        [(1, 5, None, 2.5, 10, None), (2, 5, None, None, None, "Customer Cancellation"), (4, 6, None, 1.0, 5, None)],
        "order_id long, runner_id long, pickup_time timestamp_ntz, distance double, duration int, cancellation string",
    )
    recipes = spark.createDataFrame([(1, 12)], "pizza_id int, price int")
    ledger = delivery.delivery_order_ledger(orders, runs, recipes)
    assert rows(ledger) == [
        (1, "delivered", 7, 5, 3, T(2021, 1, 1, 11), None, 2.5, 10, 24),  # pizza 9 has no price
        (2, "cancelled", 8, 5, 1, None, None, None, None, 0),
        (3, "unassigned", 8, None, 1, None, None, None, None, 0),
        (4, "no order", None, 6, 0, None, None, 1.0, 5, 0),
    ]
    assert [r["order_id"] for r in delivery.ledger_exceptions(ledger).orderBy("order_id").collect()] == [3, 4]


def test_baskets(spark):
    pages = spark.createDataFrame(
        [(1, "Home", None), (3, "Salmon", 1), (4, "Tuna", 2), (5, "Tuna", 3), (6, "Crab", 4)],
        "page_id int, page_name string, product_id int",
    )
    added = {"a": [3, 4, 5], "b": [3, 4, 1], "c": [3], "d": [6, 3], "e": [1]}
    events = [(v, p, 2) for v, ids in added.items() for p in ids]
    events += [(v, 13, 3) for v in "abce"]  # visit d never buys; e adds no product
    found = clickstream.products_bought_together(
        spark.createDataFrame(events, "visit_id string, page_id int, event_type int"), pages
    )
    assert rows(found) == [
        ("Salmon", "Tuna", 2, pytest.approx(2 / 3), pytest.approx(2 / 3), pytest.approx(1.0)),
        ("Tuna", "Salmon", 2, pytest.approx(2 / 3), 1.0, pytest.approx(1.0)),
    ]


def test_purchase_uplift(spark):
    visits = spark.createDataFrame(
        [("x", 1, 1, 1), ("x", 0, 1, 0), ("x", 0, 0, 1), ("x", 0, 0, 0), (None, 1, 0, 0)],
        "campaign_name string, click long, impression long, purchases long",
    )
    assert rows(clickstream.campaign_purchase_uplift(visits)) == [
        ("x", "click", 1, 1, 100.0, 50.0),
        ("x", "impression", 1, 0, 0.0, -50.0),
        ("x", "none", 2, 1, 50.0, 0.0),
        (None, "click", 1, 0, 0.0, None),
    ]


def test_interest_leaders(spark):
    metrics = spark.createDataFrame(
        [
            ("12-2018", 1, 6.0, 2.0),
            ("12-2018", 1, 4.0, 2.0),  # the higher average of a month counts
            ("02-2019", 1, 5.0, 1.0),  # January is missing from the trend
            ("02-2019", 2, 5.0, 1.0),  # a tie
            ("02-2019", 3, 4.0, 1.0),
            ("02-2019", 4, 9.0, 0.0),
            ("13-2019", 4, 9.0, 1.0),
            (None, 4, 9.0, 1.0),
            ("02-2019", None, 9.0, 1.0),
        ],
        "month_year string, interest_id long, composition double, index_value double",
    )
    names = spark.createDataFrame([(1, "Tea")], "id long, interest_name string")
    assert rows(interests.interest_leaders_by_month(metrics, names, places=2)) == [
        (D(2018, 12, 1), 1, 1, "Tea", 3.0, 3.0),
        (D(2019, 2, 1), 1, 1, "Tea", 5.0, 4.0),
        (D(2019, 2, 1), 1, 2, None, 5.0, 5.0),
    ]
