"""Loading the event log, and what users do on their way to a purchase.

Inputs are the tables of the online shop that the clickstream jobs read: the
raw ``page_events`` log, ``site_users`` (cookie to user), the
``page_hierarchy`` lookup and ``campaign_identifier``. Rows of the log that
share visit_id and sequence_number are copies of one event.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.operators import attribute_intervals
from casebook.plans.clickstream import CART_ADD, CHECKOUT_PAGE, CLICK, EVENT_NAMES, IMPRESSION, PAGE_VIEW, PURCHASE, distinct_events
from casebook.sources import read_table, write_table

STEPS = ["view", "cart", "checkout", "purchase"]
STEP_MINUTES = 10
RANGE_DAYS = (1, 7, 28)
# Base-2 logarithm of a daily summary's size; the relative error is about 0.8 percent.
SUMMARY_SIZE = 14


def _is(event_type: int) -> Column:
    return F.col("event_type") == event_type


def _user_of_cookie(users: DataFrame) -> DataFrame:
    return users.select("cookie_id", "user_id").dropDuplicates(["cookie_id"])


# ---------------------------------------------------------------- loading


def with_outcome(events: DataFrame, pages: DataFrame) -> DataFrame:
    """``events`` with ``event_date`` and ``outcome``: 'kept', or the first fault that applies."""
    known = pages.select("page_id", F.lit(True).alias("__known")).distinct()
    fault = (
        F.when(F.col("event_time").isNull(), "no time")
        .when(F.col("__known").isNull(), "no page")
        .when(~F.coalesce(F.col("event_type").isin(list(EVENT_NAMES)), F.lit(False)), "unknown type")
        .otherwise("kept")
    )
    judged = events.join(known, "page_id", "left").withColumns({"event_date": F.to_date("event_time"), "outcome": fault})
    return judged.select(*events.columns, "event_date", "outcome")


def event_log_load(events: DataFrame, users: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the raw log; returns the stored kept events, the stored faulty ones and a report.

    Kept events gain ``event_date``, by which they are partitioned, and the
    ``user_id`` of their cookie. Faulty events keep their ``outcome``. Copies of
    an event are stored once and reported as 'repeated'. The report has one row
    per event_date and outcome, and its ``events`` add up to the rows of the log.

    Copies meet in one shuffle of the kept events. The report compares a plain
    count of the raw rows with counts of what was stored. Files are balanced by
    size, so a day with many events is spread over several.
    """
    judged = with_outcome(events, pages)
    kept = distinct_events(judged.filter("outcome = 'kept'")).drop("outcome").join(_user_of_cookie(users), "cookie_id", "left")
    kept = kept.select(*events.columns, "event_date", "user_id").hint("rebalance", "event_date")
    stored = write_table(kept, "events-kept", partition_by=["event_date"])
    faulty = write_table(distinct_events(judged.filter("outcome <> 'kept'")), "events-faulty")
    raw = judged.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).withColumn("outcome", F.lit("repeated"))
    single = stored.select("event_date", F.lit("kept").alias("outcome")).unionByName(faulty.select("event_date", "outcome"))
    single = single.groupBy("event_date", "outcome").agg(F.count(F.lit(1)).alias("n"))
    repeats = single.select("event_date", F.lit("repeated").alias("outcome"), (-F.col("n")).alias("n"))
    report = raw.unionByName(single).unionByName(repeats).groupBy("event_date", "outcome").agg(F.sum("n").alias("events"))
    return stored, faulty, report.filter("events > 0")


# ---------------------------------------------------------------- steps in order


def visit_step_funnel(events: DataFrame, pages: DataFrame, minutes: int = STEP_MINUTES) -> DataFrame:
    """Visits per product category that reach each step from a product view to a purchase.

    Steps are a view of a product, its addition to the cart, a view of the
    checkout and a purchase. Each must have a higher sequence number than the
    one before and come at most ``minutes`` later; other events may lie between.

    Each step keeps the events that can follow a kept event of the step before,
    found by joining them within the visit. Only visits with such events go on,
    so views, the bulk of the log, are joined only to cart additions of the same
    page. Copies of an event change nothing, so they need no shuffle of their own.
    """
    timed = events.filter(F.col("event_time").isNotNull())
    row = ["visit_id", F.col("sequence_number").alias("seq"), F.col("event_time").alias("time")]
    products = pages.filter(F.col("product_category").isNotNull()).select("page_id", "product_category")
    reached = timed.filter(_is(PAGE_VIEW)).join(products, "page_id").select(*row, "page_id", "product_category")
    later = [
        (["visit_id", "page_id"], timed.filter(_is(CART_ADD)).select(*row, "page_id")),
        (["visit_id"], timed.filter(_is(PAGE_VIEW) & (F.col("page_id") == CHECKOUT_PAGE)).select(*row)),
        (["visit_id"], timed.filter(_is(PURCHASE)).select(*row)),
    ]
    visits = [reached.select("product_category", "visit_id")]
    for keys, following in later:
        following = following.withColumnsRenamed({"seq": "next_seq", "time": "next_time"})
        in_time = F.col("next_time").between(F.col("time"), F.col("time") + F.make_dt_interval(mins=F.lit(minutes)))
        reached = (
            reached.join(following, keys)
            .filter((F.col("next_seq") > F.col("seq")) & in_time)
            .select("product_category", "visit_id", F.col("next_seq").alias("seq"), F.col("next_time").alias("time"))
            .distinct()
        )
        visits.append(reached.select("product_category", "visit_id"))
    counted = [
        v.distinct().groupBy("product_category").agg(F.count(F.lit(1)).alias("visits")).withColumn("step", F.lit(step))
        for step, v in enumerate(visits, 1)
    ]
    found = counted[0]
    for more in counted[1:]:
        found = found.unionByName(more)
    names = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name")) for i, name in enumerate(STEPS, 1)])
    grid = products.select("product_category").distinct().select("product_category", F.inline(names))
    total = grid.join(found, ["product_category", "step"], "left").fillna(0, ["visits"])
    before = F.lag("visits").over(Window.partitionBy("product_category").orderBy("step"))
    return total.select(
        "product_category", "step", "step_name", "visits", F.try_divide(F.lit(100.0) * F.col("visits"), before.cast("double")).alias("conversion")
    )


# ---------------------------------------------------------------- active users


def daily_user_summaries(events: DataFrame, users: DataFrame) -> DataFrame:
    """One row per date with an active user: ``date`` and ``users``, a sketch of its distinct users.

    Sketches have a fixed size and can be merged, so the users of any range of
    dates can be estimated from them without the events.
    """
    seen = events.filter(F.col("event_time").isNotNull()).select("cookie_id", F.to_date("event_time").alias("date")).distinct()
    active = seen.join(_user_of_cookie(users), "cookie_id")
    return active.groupBy("date").agg(F.hll_sketch_agg("user_id", F.lit(SUMMARY_SIZE)).alias("users"))


def active_users_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct users from the date ``first`` to ``last``, both included."""
    some = summaries.filter(F.col("date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    return some.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("active_users"))


def active_users_by_range(summaries: DataFrame, days: tuple[int, ...] = RANGE_DAYS) -> DataFrame:
    """Estimated users active in the ``days`` days that end with each date of ``summaries``.

    Every daily summary is offered to the ranges that hold its date, so the work
    depends on the number of dates alone.
    """
    ranges = F.array(*[F.lit(n) for n in days])
    offered = summaries.withColumn("days", F.explode(ranges)).select(
        "users", "days", F.explode(F.sequence("date", F.date_add("date", F.col("days") - 1))).alias("date")
    )
    own = summaries.select("date")
    return (
        offered.join(own, "date", "left_semi")
        .groupBy("date", "days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))
    )


# ---------------------------------------------------------------- campaigns on the way


def journey_steps(events: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How often users went from one campaign to the next: ``source``, ``target`` and ``journeys``.

    A journey runs over all visits of a user and ends with a purchase or with
    the user's last event. Its touches are the ads that the user saw or clicked,
    each for every campaign running at that time. A NULL source is the start, a
    NULL target is an end without a purchase and -1 one with a purchase.
    """
    kinds = (IMPRESSION, CLICK, PURCHASE)
    marked = distinct_events(events.filter(F.col("event_type").isin(*kinds) & F.col("event_time").isNotNull()))
    known = marked.join(_user_of_cookie(users), "cookie_id").select("user_id", "visit_id", "sequence_number", "event_time", "event_type")
    running = campaigns.select("campaign_id", F.col("start_date").alias("__start"), F.col("end_date").alias("__end"))
    touches = attribute_intervals(known.filter(~_is(PURCHASE)), running, "event_time", "__start", "__end", times=events)
    touches = touches.filter(F.col("campaign_id").isNotNull()).drop("__start", "__end")
    ends = known.filter(_is(PURCHASE)).withColumn("campaign_id", F.lit(-1))
    in_order = Window.partitionBy("user_id").orderBy("event_time", "visit_id", "sequence_number", "campaign_id")
    steps = touches.unionByName(ends).select(
        F.col("campaign_id").alias("target"), F.lag("campaign_id").over(in_order).alias("source"), F.lead("campaign_id").over(in_order).alias("next")
    )
    # A purchase begins a new journey, and one that follows no touch ends none.
    source = F.when(F.col("source") != -1, F.col("source"))
    taken = steps.select(source.alias("source"), "target").filter("target <> -1 OR source IS NOT NULL")
    failed = steps.filter("target <> -1 AND next IS NULL").select(F.col("target").alias("source"), F.lit(None).cast("int").alias("target"))
    return taken.unionByName(failed).groupBy("source", "target").agg(F.count(F.lit(1)).alias("journeys"))


def _removal_effects(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each campaign's share of the chance of a purchase, from the table of steps between campaigns."""
    rows = [tuple(r) for table in tables for r in table.astype("Float64").itertuples(index=False)]
    ids = sorted({int(x) for a, b, _ in rows for x in (a, b) if not pd.isna(x) and x >= 0})
    if not ids:
        return
    place = {campaign: i for i, campaign in enumerate(ids)}
    start, success, steps = np.zeros(len(ids)), np.zeros(len(ids)), np.zeros((len(ids), len(ids)))
    leaving = np.zeros(len(ids))
    for source, target, n in rows:
        if pd.isna(source):
            start[place[int(target)]] += n
            continue
        leaving[place[int(source)]] += n
        if not pd.isna(target) and target >= 0:
            steps[place[int(source)], place[int(target)]] += n
        elif not pd.isna(target):
            success[place[int(source)]] += n
    visits = np.linalg.inv(np.eye(len(ids)) - steps / leaving[:, None])
    chance = visits @ (success / leaving)
    total = start / start.sum() @ chance
    # What is lost with a campaign: the chance of getting there at all, times that of a purchase from there.
    met = start / start.sum() @ visits / np.diag(visits)
    effect = met * chance / total if success.any() else np.full(len(ids), np.nan)
    share = effect / effect.sum()
    found = pd.DataFrame({"campaign_id": ids, "removal_effect": effect, "share": share, "purchases": share * success.sum()})
    yield found.astype(object).where(found.notna(), None)


def campaign_attribution(events: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The purchases owed to each campaign that users met on their way.

    Steps between campaigns form a Markov chain. A campaign's removal effect is
    the share of the chance of a purchase that is lost when every step to it
    fails instead; purchases are shared out in proportion. Without any purchase
    all three numbers are NULL.

    Journeys are counted in parallel per user. Only the counts of steps between
    two campaigns, at most the square of their number, are solved in one task.
    """
    steps = journey_steps(events, users, campaigns)
    effects = steps.repartition(1).mapInPandas(_removal_effects, "campaign_id int, removal_effect double, share double, purchases double")
    return effects.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id").select(
        "campaign_id", "campaign_name", "removal_effect", "share", "purchases"
    )


# ---------------------------------------------------------------- runners


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def run_event_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw log, store its kept and faulty events and return the report."""
    return event_log_load(*_tables(spark, root, "page_events", "site_users", "page_hierarchy"))[2]


def run_visit_step_funnel(spark: SparkSession, root: str) -> DataFrame:
    return visit_step_funnel(*_tables(spark, root, "page_events", "page_hierarchy"))


def run_active_users_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary per date and estimate the active users from them."""
    summaries = daily_user_summaries(*_tables(spark, root, "page_events", "site_users"))
    return active_users_by_range(write_table(summaries, "daily-users"))


def run_campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    return campaign_attribution(*_tables(spark, root, "page_events", "site_users", "campaign_identifier"))


EVENT_LOG_LOAD_SQL = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY visit_id, sequence_number) AS copy FROM page_events
)
SELECT event_time::DATE AS event_date,
       CASE WHEN copy > 1 THEN 'repeated' WHEN event_time IS NULL THEN 'no time'
            WHEN page_id IS NULL OR page_id NOT IN (SELECT page_id FROM page_hierarchy) THEN 'no page'
            WHEN event_type NOT BETWEEN 1 AND 5 THEN 'unknown type' ELSE 'kept' END AS outcome,
       count(*) AS events
FROM e GROUP BY 1, 2
"""

VISIT_STEP_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT visit_id, sequence_number AS s, event_time AS t, event_type, page_id FROM page_events WHERE event_time IS NOT NULL),
a AS (SELECT e.*, product_category AS c FROM e JOIN page_hierarchy USING (page_id) WHERE event_type = 1 AND product_category IS NOT NULL),
b AS (SELECT DISTINCT a.c, e.* FROM a JOIN e ON e.visit_id = a.visit_id AND e.page_id = a.page_id AND e.event_type = 2
      AND e.s > a.s AND e.t BETWEEN a.t AND a.t + INTERVAL 10 MINUTE),
k AS (SELECT DISTINCT b.c, e.* FROM b JOIN e ON e.visit_id = b.visit_id AND e.page_id = 12 AND e.event_type = 1
      AND e.s > b.s AND e.t BETWEEN b.t AND b.t + INTERVAL 10 MINUTE),
p AS (SELECT DISTINCT k.c, e.* FROM k JOIN e ON e.visit_id = k.visit_id AND e.event_type = 3
      AND e.s > k.s AND e.t BETWEEN k.t AND k.t + INTERVAL 10 MINUTE),
n AS (
  SELECT c, 1 AS step, count(DISTINCT visit_id) AS visits FROM a GROUP BY c UNION ALL
  SELECT c, 2, count(DISTINCT visit_id) FROM b GROUP BY c UNION ALL
  SELECT c, 3, count(DISTINCT visit_id) FROM k GROUP BY c UNION ALL
  SELECT c, 4, count(DISTINCT visit_id) FROM p GROUP BY c
),
g AS (
  SELECT c, step, step_name, coalesce(visits, 0) AS visits
  FROM (SELECT DISTINCT product_category AS c FROM page_hierarchy WHERE product_category IS NOT NULL) CROSS JOIN
       (VALUES (1, 'view'), (2, 'cart'), (3, 'checkout'), (4, 'purchase')) steps(step, step_name)
  LEFT JOIN n USING (c, step)
)
SELECT c AS product_category, step, step_name, visits,
       100.0::DOUBLE * visits / nullif(lag(visits) OVER (PARTITION BY c ORDER BY step), 0) AS conversion
FROM g
"""
