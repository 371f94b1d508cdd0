"""Shuffles before large groupings follow the number of rows."""

import pytest

from casebook.operators import partition_by_rows
from casebook.plans import clickstream, delivery, retail


def test_partitions_follow_the_rows(spark):
    ids = spark.range(1000)
    assert partition_by_rows(ids, "id", rows_per_task=100).rdd.getNumPartitions() == 11
    assert partition_by_rows(ids, "id", rows_per_task=100, counted=ids.limit(500)).rdd.getNumPartitions() == 6
    assert partition_by_rows(ids, "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def _events(spark):
    rows = [("v", "c", 1, 1, 1), ("v", "c", 1, 1, 1), ("v", "c", 1, 2, 2)]
    return spark.createDataFrame(rows, "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int")


def _labels(spark):
    orders = spark.createDataFrame([(1, 1, 1, [2], [])] * 2, "order_id long, customer_id long, pizza_id int, extras array<int>, exclusions array<int>")
    recipes = spark.createDataFrame([(1, "Plain")], "pizza_id int, pizza_name string")
    toppings = spark.createDataFrame([(2, "Olives")], "topping_id int, topping_name string")
    return delivery.order_item_labels(orders, recipes, toppings)


def _transactions(spark):
    return retail.per_transaction(spark.createDataFrame([(1, 1, 1, 1, 0)] * 2, "txn_id long, prod_id long, qty long, price int, discount long"))


@pytest.mark.parametrize(
    "job, rows",
    [
        (lambda spark: clickstream.visit_page_counts(_events(spark)), 1),
        (lambda spark: clickstream.distinct_events(_events(spark)), 2),
        (_labels, 1),
        (_transactions, 1),
    ],
    ids=["visits", "events", "labels", "transactions"],
)
def test_groupings_spread_their_rows_by_number(spark, capsys, job, rows):
    found = job(spark)
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert found.count() == rows
