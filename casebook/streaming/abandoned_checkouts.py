"""Alerts on visits that reached the checkout and then bought nothing, kept current from the event stream.

The stream keeps one row of state per visit and upserts a visit's row whenever
its events change it, as the other clickstream streams do. An event may arrive
arbitrarily late: a late purchase changes its visit's row, which withdraws the
alert. A visit falls due when the events have moved on far enough past its
checkout, so alerts are read from the visits' current rows, whatever their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.session import shared_dir
from casebook.sources import read_table, write_table
from casebook.sources.store import new_folder
from casebook.sources.tables import table_path
from casebook.streaming.page_activity import CART_ADD, PAGE_VIEW, PURCHASE, read_event_stream, stream_to_table

CHECKOUT_PAGE = 12
WAIT_MINUTES = 30


def _minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def checkout_visits(events: DataFrame, wait_minutes: int = WAIT_MINUTES) -> DataFrame:
    """Running row per visit: its latest checkout, whether it then ``bought`` in time, and its last event.

    ``cart_products`` counts the distinct pages added to the cart before the
    checkout. State holds a visit's cart additions and purchases but none of its
    views, so a crawler's long visit stays small. Copies fall together.
    """
    timed = events.filter(F.col("event_time").isNotNull())
    of = lambda condition, *columns: F.when(condition, F.struct(*columns) if len(columns) > 1 else F.col(columns[0]))
    at_checkout = (F.col("event_type") == PAGE_VIEW) & (F.col("page_id") == CHECKOUT_PAGE)
    state = timed.groupBy("visit_id").agg(
        F.max(of(at_checkout, "event_time", "sequence_number", "cookie_id")).alias("checkout"),
        F.collect_set(of(F.col("event_type") == PURCHASE, "event_time")).alias("purchases"),
        F.collect_set(of(F.col("event_type") == CART_ADD, "sequence_number", "page_id")).alias("added"),
        F.max("event_time").alias("last_event_time"),
    )
    checkout = F.col("checkout.event_time")
    earlier = F.filter("added", lambda a: (a["sequence_number"] < F.col("checkout.sequence_number")) & a["page_id"].isNotNull())
    return state.select(
        "visit_id",
        F.col("checkout.cookie_id").alias("cookie_id"),
        checkout.alias("checkout_time"),
        F.size(F.array_distinct(F.transform(earlier, lambda a: a["page_id"]))).cast("long").alias("cart_products"),
        F.exists("purchases", lambda t: t.between(checkout, checkout + _minutes(wait_minutes))).alias("bought"),
        "last_event_time",
    )


def abandoned_checkouts(visits: DataFrame, users: DataFrame, wait_minutes: int = WAIT_MINUTES) -> DataFrame:
    """The alerts that hold now, from the current rows of :func:`checkout_visits`."""
    now = visits.agg(F.max("last_event_time")).scalar()
    due = visits.filter(~F.col("bought") & (F.col("checkout_time") + _minutes(wait_minutes) <= now))
    known = users.select("cookie_id", "user_id").dropDuplicates(["cookie_id"])
    return due.join(known, "cookie_id", "left").select("visit_id", "cookie_id", "user_id", "checkout_time", "cart_products")


def run_abandoned_checkout_alerts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stream all events that have arrived, then store and return the alerts that hold.

    ``state_dir`` resumes an earlier run; without one the stream begins anew in the shared folder.
    """
    base = state_dir or new_folder(shared_dir(spark), "checkout-visits")
    # Braces make the path a glob, which matches a single file as well as a folder.
    folder, file = table_path(root, "page_events").rsplit("/", 1)
    rows = checkout_visits(read_event_stream(spark, f"{folder}/{{{file}}}"))
    visits = stream_to_table(spark, rows, ["visit_id"], f"{base}/table", f"{base}/checkpoint", "checkout_visits")
    return write_table(abandoned_checkouts(visits, read_table(spark, root, "site_users")), "abandoned-checkouts")


ABANDONED_CHECKOUT_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT ON (visit_id, sequence_number) * FROM page_events WHERE event_time IS NOT NULL),
c AS (
  SELECT DISTINCT ON (visit_id) * FROM e WHERE event_type = 1 AND page_id = 12 ORDER BY visit_id, event_time DESC, sequence_number DESC
)
SELECT c.visit_id, c.cookie_id, (SELECT min(user_id) FROM site_users u WHERE u.cookie_id = c.cookie_id) AS user_id,
       c.event_time AS checkout_time,
       (SELECT count(DISTINCT page_id) FROM e WHERE e.visit_id = c.visit_id AND event_type = 2
        AND sequence_number < c.sequence_number) AS cart_products
FROM c
WHERE c.event_time + INTERVAL 30 MINUTE <= (SELECT max(event_time) FROM e)
  AND NOT EXISTS (FROM e WHERE e.visit_id = c.visit_id AND event_type = 3
                  AND event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTE)
"""
