"""Subscription and banking jobs on made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from casebook.plans import banking, subscriptions

D = dt.date


def rows_of(table) -> list[tuple]:
    return sorted(map(tuple, table.collect()))


@pytest.fixture(scope="module")
def subs(spark):
    rows = [
        (1, 0, D(2020, 1, 1)), (1, 0, D(2020, 1, 1)), (1, 4, D(2020, 1, 8)),  # the first row is repeated
        (2, 0, D(2020, 2, 3)), (2, 2, D(2020, 2, 10)), (2, 3, D(2021, 1, 5)),
        (3, 0, D(2021, 1, 2)), (3, 1, D(2021, 1, 9)), (3, 1, D(2021, 1, 9)),
    ]
    return spark.createDataFrame(rows, "customer_id long, plan_id int, start_date date")


def test_customers_and_plan_starts(subs):
    assert rows_of(subscriptions.subscription_customer_count(subs)) == [(3,)]
    assert rows_of(subscriptions.trial_starts_by_month(subs)) == [(1, 2), (2, 1)]
    assert rows_of(subscriptions.plan_starts_after_year(subs)) == [("basic monthly", 1), ("pro annual", 1), ("trial", 1)]
    assert rows_of(subscriptions.annual_upgrades_in_year(subs, 2021)) == [(1,)]
    assert rows_of(subscriptions.annual_upgrades_in_year(subs, 2020)) == [(0,)]


def test_plan_shares(subs):
    assert rows_of(subscriptions.churn_rate(subs)) == [(1, 33.33)]
    plans = ["basic monthly", "churn", "pro annual", "pro monthly"]
    assert rows_of(subscriptions.plan_mix_ever(subs)) == [(plan, 1, 33.33) for plan in plans]
    # The third customer joins after the date and counts in neither the plans nor the total.
    assert rows_of(subscriptions.plan_mix_on_date(subs)) == [(2, "pro monthly", 1, 50.0), (4, "churn", 1, 50.0)]


def test_transactions(spark):
    rows = [
        (1, D(2020, 1, 1), "deposit", 100), (1, D(2020, 1, 2), "deposit", 101),
        (1, D(2020, 1, 3), "purchase", 50), (1, D(2021, 1, 4), "withdrawal", None),
        (2, D(2020, 1, 5), "deposit", 10), (2, D(2020, 2, 1), "withdrawal", 20), (2, D(2020, 2, 2), "withdrawal", 5),
        (3, D(2020, 3, 1), "purchase", 7), (3, D(2020, 3, 1), "purchase", 7),
    ]
    txns = spark.createDataFrame(rows, "customer_id long, txn_date date, txn_type string, txn_amount long")
    assert rows_of(banking.txn_type_counts(txns)) == [("deposit", 3, 211), ("purchase", 3, 64), ("withdrawal", 3, 25)]
    # Counts 2 and 1; means 100.5, cut to 100, and 10.
    assert rows_of(banking.avg_deposits(txns)) == [(1, 55)]
    # January takes the withdrawal of a later year; purchases alone are no activity.
    assert rows_of(banking.active_customers_by_month(txns)) == [(1, 1), (2, 1)]


def test_reallocation_days(spark):
    rows = [
        (1, 1, 1, D(2020, 1, 1), D(2020, 1, 11)), (1, 1, 1, D(2020, 1, 1), D(2020, 1, 11)),  # repeated
        (1, 1, 1, D(2020, 2, 1), D(2020, 2, 6)), (1, 1, 2, D(2020, 1, 11), D(2020, 1, 14)),
        (2, 1, 1, D(2020, 1, 1), D(2020, 1, 2)), (2, 1, 3, D(2020, 1, 2), D(9999, 12, 31)),
    ]
    nodes = spark.createDataFrame(rows, "customer_id long, region_id int, node_id int, start_date date, end_date date")
    # Stays of 15, 3 and 1 days; the last one has not ended.
    assert rows_of(banking.avg_reallocation_days(nodes)) == [(6,)]
