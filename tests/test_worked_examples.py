"""Clickstream, weekly sales and interest jobs on made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from casebook.plans import clickstream, interests, retail, weekly_sales

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "Home", None, None), (3, "Salmon", "Fish", 1), (4, "Tuna", "Fish", 2), (13, "Thanks", None, None)]
    return spark.createDataFrame(rows, "page_id int, page_name string, product_category string, product_id int")


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        ("a", "x", 1, 1, 1, T(2021, 1, 4, 23)),
        ("a", "x", 3, 1, 2, T(2021, 1, 5)),  # at the boundary of two campaigns
        ("a", "x", 3, 1, 2, T(2021, 1, 5)),  # sent twice
        ("a", "x", 3, 2, 3, T(2021, 1, 5, 1)),
        ("a", "x", 4, 2, 4, T(2021, 1, 5, 2)),
        ("a", "x", 4, 2, 5, T(2021, 1, 5, 3)),  # two cart adds of one product
        ("a", "x", 13, 3, 6, T(2021, 1, 11)),
        ("b", "x", 3, 1, 1, T(2021, 1, 20)),
        ("b", "x", 3, 2, 2, T(2021, 1, 20, 1)),
        ("c", "unknown", 4, 1, 1, T(2021, 1, 2)),
    ]
    return spark.createDataFrame(
        rows, "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"
    )


def test_product_funnel(events, pages):
    funnel = clickstream.product_funnel(events, pages)
    assert sorted(map(tuple, funnel.collect())) == [("Salmon", "Fish", 2, 2, 1, 1), ("Tuna", "Fish", 1, 2, 0, 0)]
    assert [tuple(r) for r in clickstream.category_funnel(funnel).collect()] == [("Fish", 3, 4, 1, 1)]
    scans = funnel._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression")
    assert scans == 1


def test_pages(events, pages):
    assert [tuple(r) for r in clickstream.top_purchased_pages(events, pages).collect()] == [(4, "Tuna", 2), (3, "Salmon", 1)]
    assert [tuple(r) for r in clickstream.top_viewed_pages(events, pages, 2).collect()] == [(3, "Salmon", 2), (1, "Home", 1)]
    assert [tuple(r) for r in clickstream.category_views_and_cart_adds(events, pages).collect()] == [("Fish", 3, 4)]


def test_visits_split_at_campaign_boundaries(spark, events, pages):
    users = spark.createDataFrame([(7, "x", T(2020, 1, 1))], "user_id long, cookie_id string, start_date timestamp_ntz")
    campaigns = spark.createDataFrame(
        [(1, "1", "first", T(2021, 1, 1), T(2021, 1, 5)), (2, "2", "second", T(2021, 1, 5), T(2021, 1, 10))],
        "campaign_id int, products string, campaign_name string, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    found = clickstream.campaign_visit_summary(events, users, campaigns, pages).collect()
    assert {tuple(r) for r in found} == {
        (7, "a", "first", T(2021, 1, 4, 23), 2, 0, 0, 0, 0, None),
        (7, "a", "second", T(2021, 1, 5), 1, 3, 0, 0, 0, "Salmon,Tuna,Tuna"),
        (7, "a", None, T(2021, 1, 11), 0, 0, 1, 0, 0, None),
        (7, "b", None, T(2021, 1, 20), 1, 1, 0, 0, 0, "Salmon"),
    }


def test_sales_before_and_after(spark):
    weeks = [
        ("17/5/20", 1000), ("18/5/20", 7), ("8/6/20", 50), ("8/6/20", 50), ("15/6/20", 100),
        ("13/7/20", 5), ("14/7/20", 1000), ("10/6/19", 4), ("17/6/19", 6), ("soon", 9),
    ]
    raw = spark.createDataFrame(
        [(1, week, "ASIA", "Retail", "C1", "New", 2, sales) for week, sales in weeks],
        "store_id long, week_date string, region string, platform string, segment string, customer_type string, transactions int, sales int",
    )
    clean = weekly_sales.clean_weekly_sales(raw)
    assert clean.count() == 9  # the repeated row goes, the undated one stays
    plain = lambda rows: sorted(tuple(float(v) for v in r) for r in rows.collect())
    assert plain(weekly_sales.sales_change_around_anchor(clean, "2020-06-15", (4,))) == [(4, 57, 105, 48, 84.21)]
    assert plain(weekly_sales.sales_change_by_year(clean, weeks=(4,))) == [(2019, 4, 4, 6, 2, 50), (2020, 4, 57, 105, 48, 84.21)]


def test_interest_months(spark):
    jan, feb, mar = D(2019, 1, 1), D(2019, 2, 1), D(2019, 3, 1)
    months = {1: [jan, feb, mar], 2: [jan, feb], 3: [mar], 4: [jan, feb, mar], 5: [None]}
    metrics = spark.createDataFrame([(i, m) for i, ms in months.items() for m in ms], "interest_id long, month_year date")
    names = spark.createDataFrame([(1, "Zebras"), (2, "Boats"), (4, "apples")], "id long, interest_name string")
    assert [tuple(r) for r in interests.interest_records_by_month(metrics).collect()] == [(None, 1), (mar, 3), (feb, 3), (jan, 3)]
    assert [r[0] for r in interests.interests_in_every_month(metrics, names).collect()] == ["apples", "Zebras"]
    coverage = interests.interest_month_coverage(metrics).collect()
    assert sorted((r[0], r[1], float(r[2])) for r in coverage) == [(1, 1, 100), (2, 1, 75), (3, 2, 50)]
    assert [tuple(r) for r in interests.interest_pruning_impact(metrics, 75).collect()] == [(2, 1, 1)]


def test_member_split_counts_mixed_transactions_twice(spark):
    sales = spark.createDataFrame([("t1", True), ("t1", False), ("t2", True), ("t2", True), ("t3", None), ("t4", True)], "txn_id string, member boolean")
    found = {r.member: float(r.transactions) for r in retail.member_transaction_split(sales).collect()}
    assert found == {True: 75, False: 25, None: 25}
