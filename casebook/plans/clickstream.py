"""Clickstream analytics for an online shop: visits, funnels and campaigns.

Inputs are the raw ``page_events`` log (one row per event of a visit; event
types 1 page view, 2 cart add, 3 purchase, 4 ad impression, 5 ad click),
``site_users`` (cookie to user), the ``page_hierarchy`` lookup and the
``campaign_identifier`` lookup. The event log may hold exact copies of an
event; copies share (visit_id, sequence_number) and are counted once
wherever a job counts events.

Each job is a function of DataFrames returning a lazy DataFrame. The
``run_*`` functions read the tables from a data folder and run one job;
jobs marked as stored write their result below the session's shared
folder. Each ``*_SQL`` constant states the same result in DuckDB SQL over
tables named like the inputs, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import exact_pct, ratio_pct, trunc_mean
from casebook.operators import attribute_intervals, partition_by_rows, top_k
from casebook.plans.duck import pct_sql
from casebook.sources import read_table, write_table

PAGE_VIEW, CART_ADD, PURCHASE, IMPRESSION, CLICK = 1, 2, 3, 4, 5

# Display names of the event types.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}

CHECKOUT_PAGE = 12


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event: copies share (visit_id, sequence_number)."""
    keys = ["visit_id", "sequence_number"]
    return partition_by_rows(events, *keys).dropDuplicates(keys)


def events_by_visit(events: DataFrame) -> DataFrame:
    """One row per event, hash-partitioned by visit_id.

    Every later grouping or join keyed by visit_id (with or without more
    keys) reuses this one shuffle: removing copies, counting per visit and
    page, flagging purchasing visits and joining the two all run inside the
    partitions. A visit holds few events, so no partition grows with a busy
    cookie, and their number follows that of the events.
    """
    # Rows sharing (visit_id, sequence_number) are exact copies, so removing
    # identical rows removes them; inside the visit partitions this runs as a
    # hash aggregate with no further shuffle.
    return partition_by_rows(events, "visit_id").distinct()


def _is(event_type: int) -> Column:
    return F.col("event_type") == event_type


def visit_page_counts(events: DataFrame) -> DataFrame:
    """Page views and cart adds per visit and page, and whether the visit purchased on any page.

    The events are read once and shuffled once, by visit; copies, counts and
    the flag are settled inside those partitions.
    """
    needed = events.select("visit_id", "sequence_number", "page_id", "event_type")
    counts = (
        events_by_visit(needed)
        .groupBy("visit_id", "page_id")
        .agg(
            F.count_if(_is(PAGE_VIEW)).alias("views"),
            F.count_if(_is(CART_ADD)).alias("cart_adds"),
            F.coalesce(F.bool_or(_is(PURCHASE)), F.lit(False)).alias("purchase"),
        )
    )
    in_visit = F.max("purchase").over(Window.partitionBy("visit_id"))
    return counts.withColumn("purchased", in_visit & F.col("visit_id").isNotNull()).filter("views + cart_adds > 0").drop("purchase")


# ---------------------------------------------------------------- users


def site_user_count(users: DataFrame) -> DataFrame:
    """Distinct site users."""
    return users.agg(F.count_distinct("user_id").alias("unique_users"))


def avg_cookies_per_user(users: DataFrame) -> DataFrame:
    """Mean number of distinct cookies per user, truncated toward zero."""
    per_user = users.groupBy("user_id").agg(F.count_distinct("cookie_id").alias("cookies"))
    return per_user.agg(trunc_mean(F.col("cookies")).alias("avg_cookies"))


# ---------------------------------------------------------------- visits


def visits_by_month(events: DataFrame) -> DataFrame:
    """Distinct visits per month number (years merged); a visit spanning two months counts in both."""
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(F.month("event_time").alias("month"))
        .agg(F.count_distinct("visit_id").alias("unique_visits"))
    )


def approx_visits_by_month(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visits per month number using HyperLogLog++ sketches.

    Each task keeps one fixed-size sketch per month, so memory does not grow
    with the number of visits; ``rsd`` is the target relative error.
    """
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(F.month("event_time").alias("month"))
        .agg(F.approx_count_distinct("visit_id", rsd).alias("approx_unique_visits"))
    )


def event_type_mix(events: DataFrame) -> DataFrame:
    """Events and share of all events per named event type, 2 dp.

    The total counts every event, unknown types included.
    """
    names = F.create_map(*[F.lit(x) for pair in EVENT_NAMES.items() for x in pair])
    per_type = distinct_events(events).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    with_total = per_type.crossJoin(
        F.broadcast(per_type.agg(F.sum("events").alias("total")))
    )
    return with_total.select(
        names[F.col("event_type")].alias("event_name"),
        "events",
        exact_pct(F.col("events"), F.col("total")).alias("percentage"),
    ).filter(F.col("event_name").isNotNull())


def purchase_visit_rate(events: DataFrame) -> DataFrame:
    """Percentage of distinct visits with a purchase event, 2 dp."""
    flags = events.groupBy("visit_id").agg(F.bool_or(_is(PURCHASE)).alias("purchased"))
    return flags.agg(
        exact_pct(F.count_if("purchased"), F.count(F.lit(1))).alias("percentage_purchase")
    )


def checkout_without_purchase_rate(events: DataFrame, checkout_page: int = CHECKOUT_PAGE) -> DataFrame:
    """Share of all visits that viewed the checkout page and never purchased, 2 dp."""
    flags = events.groupBy("visit_id").agg(
        F.bool_or(_is(PAGE_VIEW) & (F.col("page_id") == checkout_page)).alias("checkout"),
        F.bool_or(_is(PURCHASE)).alias("purchased"),
    )
    return flags.agg(
        exact_pct(
            F.count_if(F.col("checkout") & ~F.col("purchased")), F.count(F.lit(1))
        ).alias("percentage_view_checkout")
    )


# ---------------------------------------------------------------- pages


def top_viewed_pages(events: DataFrame, pages: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed pages, ties to the smaller page_id."""
    views = (
        distinct_events(events.filter(_is(PAGE_VIEW)))
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("counts"))
    )
    named = views.join(pages.select("page_id", "page_name"), "page_id")
    return top_k(named, "counts", k, ["page_id"]).select("page_id", "page_name", "counts")


def category_views_and_cart_adds(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Page views and cart adds per product category."""
    product_pages = (
        pages.filter(F.col("product_category").isNotNull()).select("page_id", "product_category")
    )
    return (
        distinct_events(events.filter(F.col("event_type").isin(PAGE_VIEW, CART_ADD)))
        .join(product_pages, "page_id")
        .groupBy("product_category")
        .agg(
            F.count_if(_is(PAGE_VIEW)).alias("views"),
            F.count_if(_is(CART_ADD)).alias("cart_adds"),
        )
    )


def top_purchased_pages(events: DataFrame, pages: DataFrame, k: int = 3) -> DataFrame:
    """Pages with the most cart adds inside visits that purchased, ties to the smaller page_id."""
    adds = (
        visit_page_counts(events)
        .filter(F.col("purchased") & (F.col("cart_adds") > 0))
        .groupBy("page_id")
        .agg(F.sum("cart_adds").alias("purchases"))
    )
    named = adds.join(pages.select("page_id", "page_name"), "page_id")
    return top_k(named, "purchases", k, ["page_id"]).select("page_id", "page_name", "purchases")


# ---------------------------------------------------------------- funnel


def product_funnel(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per product page: views, cart adds, and single cart adds abandoned or purchased.

    Events are counted per (visit, product page). A visit is purchasing when
    it holds any purchase event, wherever it occurs. A pair with exactly one
    cart add counts as purchased in a purchasing visit and as abandoned
    otherwise; a pair with two or more cart adds counts in neither.

    The events are shuffled once, by visit; only their counts, partially
    summed per product, are shuffled again.
    """
    product_pages = (
        pages.filter(F.col("product_category").isNotNull()).select(
            "page_id", F.col("page_name").alias("product_name"), "product_category"
        )
    )
    single = F.col("cart_adds") == 1
    return (
        visit_page_counts(events)
        .join(product_pages, "page_id")
        .groupBy("product_name", "product_category")
        .agg(
            F.sum("views").alias("views"),
            F.sum("cart_adds").alias("cart_adds"),
            F.count_if(single & ~F.col("purchased")).alias("abandoned"),
            F.count_if(single & F.col("purchased")).alias("purchased"),
        )
    )


def category_funnel(funnel: DataFrame) -> DataFrame:
    """The product funnel summed per product category."""
    return funnel.groupBy("product_category").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("views", "cart_adds", "abandoned", "purchased")]
    )


FUNNEL_METRICS = ("views", "cart_adds", "purchased", "abandoned")


def funnel_top_products(funnel: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` products for each funnel metric, ties by product_name.

    Abandonment is ranked by count, not rate. The funnel has one row per
    product, so the ranking runs on a small table.
    """
    tops = [
        top_k(funnel, metric, k, ["product_name"]).select(
            F.lit(metric).alias("metric"),
            "product_name",
            F.col(metric).cast("long").alias("value"),
        )
        for metric in FUNNEL_METRICS
    ]
    result = tops[0]
    for part in tops[1:]:
        result = result.unionByName(part)
    return result


def product_view_to_purchase(funnel: DataFrame) -> DataFrame:
    """100 x purchased / views per product, 2 dp; NULL when a product has no views."""
    return funnel.select(
        "product_name",
        "product_category",
        exact_pct(F.col("purchased"), F.col("views")).alias("purchase_per_view_percentage"),
    )


def avg_funnel_conversion(funnel: DataFrame) -> DataFrame:
    """Unweighted mean over products of view-to-cart and cart-to-purchase percentages, 2 dp.

    Products with a zero denominator are left out of that mean.
    """
    cart_rate = F.try_divide(F.col("cart_adds") * 100.0, F.col("views").cast("double"))
    buy_rate = F.try_divide(F.col("purchased") * 100.0, F.col("cart_adds").cast("double"))
    return funnel.agg(
        F.round(F.avg(F.when(F.col("views") != 0, cart_rate)), 2).alias(
            "avg_view_to_cart_add_conversion"
        ),
        F.round(F.avg(F.when(F.col("cart_adds") != 0, buy_rate)), 2).alias(
            "avg_cart_add_to_purchases_conversion_rate"
        ),
    )


# ---------------------------------------------------------------- campaigns


def campaign_visit_summary(
    events: DataFrame, users: DataFrame, campaigns: DataFrame, pages: DataFrame
) -> DataFrame:
    """One row per (user, visit, campaign) with start time, event counts and cart products.

    Each event is matched to every campaign whose [start_date, end_date]
    contains its time, so a visit crossing a campaign boundary splits and
    overlapping campaigns each get the event; unmatched events get a NULL
    campaign. Events of cookies unknown to ``users`` are dropped.

    Plan: the events are shuffled once, by visit. Campaigns are looked up by
    day, and the per-(visit, campaign) summary is built inside those partitions. Only the summary rows meet the users table, so the
    join on cookie_id moves one row per visit and campaign, and adaptive
    execution splits the partition of a very busy cookie.
    """
    named_pages = (
        pages.select("page_id", "page_name", "product_category")
    )
    matched = events_by_visit(events).join(named_pages, "page_id", "left")
    attributed = attribute_intervals(
        matched,
        campaigns.select(
            "campaign_name",
            F.col("start_date").alias("__start"),
            F.col("end_date").alias("__end"),
        ),
        "event_time",
        "__start",
        "__end",
        times=events,
    )
    cart_item = F.when(
        _is(CART_ADD) & F.col("product_category").isNotNull(),
        F.struct(F.col("sequence_number").alias("seq"), F.col("page_name").alias("name")),
    )
    grouped = attributed.groupBy("visit_id", "cookie_id", "campaign_name").agg(
        F.min("event_time").alias("visit_start_time"),
        F.count_if(_is(PAGE_VIEW)).alias("page_views"),
        F.count_if(_is(CART_ADD)).alias("cart_adds"),
        F.count_if(_is(PURCHASE)).alias("purchases"),
        F.count_if(_is(IMPRESSION)).alias("impression"),
        F.count_if(_is(CLICK)).alias("click"),
        F.array_sort(F.collect_list(cart_item)).alias("__cart"),
    )
    cookies = users.select("cookie_id", "user_id").dropDuplicates(["cookie_id"])
    return grouped.join(cookies, "cookie_id").select(
        "user_id",
        "visit_id",
        "campaign_name",
        "visit_start_time",
        "page_views",
        "cart_adds",
        "purchases",
        "impression",
        "click",
        F.when(
            F.size("__cart") > 0, F.array_join(F.transform("__cart", lambda x: x["name"]), ",")
        ).alias("cart_products"),
    )


def campaign_purchase_uplift(visits: DataFrame) -> DataFrame:
    """Purchase rates per campaign and ad exposure, and how far they lie above visits without an ad.

    ``visits`` are the rows of ``campaign_visit_summary``. A visit that clicked
    an ad counts as 'click', one that only saw an ad as 'impression', any other
    as 'none'. The uplift is NULL for a campaign without 'none' visits.
    """
    exposure = F.when(F.col("click") > 0, "click").when(F.col("impression") > 0, "impression").otherwise("none")
    rates = (
        visits.groupBy("campaign_name", exposure.alias("exposure"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("purchases") > 0).alias("purchasing_visits"))
        .withColumn("purchase_rate", ratio_pct(F.col("purchasing_visits"), F.col("visits")))
    )
    without_ad = F.max(F.when(F.col("exposure") == "none", F.col("purchase_rate")))
    return rates.withColumn(
        "uplift", F.col("purchase_rate") - without_ad.over(Window.partitionBy("campaign_name"))
    )


# ---------------------------------------------------------------- baskets


def products_bought_together(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Ordered pairs of products that share a basket, with support, confidence and lift.

    A basket is the set of product names added to the cart in a visit that
    purchased; products sharing a name are one. Copies of events change nothing.

    Equal baskets are counted before they are taken apart, so the pairs grow
    with the kinds of baskets and not with the visits. A pair of a product with
    itself carries the product's own count along.
    """
    adds_and_buys = events.filter(F.col("event_type").isin(CART_ADD, PURCHASE)).select("visit_id", "page_id", "event_type")
    products = pages.filter(F.col("product_id").isNotNull()).select("page_id", "page_name")
    added = F.when(_is(CART_ADD), F.col("page_name"))
    baskets = (
        adds_and_buys.join(products, "page_id", "left")
        .groupBy("visit_id")
        .agg(F.bool_or(_is(PURCHASE)).alias("purchased"), F.sort_array(F.collect_set(added)).alias("basket"))
        .filter(F.col("purchased") & (F.size("basket") > 0))
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = (
        baskets.select("n", "basket", F.explode("basket").alias("product"))
        .select("n", "product", F.explode("basket").alias("other_product"))
        .groupBy("product", "other_product")
        .agg(F.sum("n").alias("baskets"))
    )
    own = F.max(F.when(F.col("product") == F.col("other_product"), F.col("baskets")))
    share = lambda part, whole: F.col(part).cast("double") / F.col(whole)
    return (
        pairs.withColumn("__with_product", own.over(Window.partitionBy("product")))
        .withColumn("__with_other", own.over(Window.partitionBy("other_product")))
        .filter(F.col("product") != F.col("other_product"))
        .crossJoin(F.broadcast(baskets.agg(F.sum("n").alias("__all"))))  # one row
        .select(
            "product",
            "other_product",
            "baskets",
            share("baskets", "__all").alias("support"),
            share("baskets", "__with_product").alias("confidence"),
            (share("baskets", "__with_product") / share("__with_other", "__all")).alias("lift"),
        )
    )


# ---------------------------------------------------------------- runners


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_events")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_hierarchy")


def run_site_user_count(spark: SparkSession, root: str) -> DataFrame:
    return site_user_count(read_table(spark, root, "site_users"))


def run_avg_cookies_per_user(spark: SparkSession, root: str) -> DataFrame:
    return avg_cookies_per_user(read_table(spark, root, "site_users"))


def run_visits_by_month(spark: SparkSession, root: str) -> DataFrame:
    return visits_by_month(_events(spark, root))


def run_approx_visits_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx_visits_by_month(_events(spark, root))


def run_event_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return event_type_mix(_events(spark, root))


def run_purchase_visit_rate(spark: SparkSession, root: str) -> DataFrame:
    return purchase_visit_rate(_events(spark, root))


def run_checkout_without_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return checkout_without_purchase_rate(_events(spark, root))


def run_top_viewed_pages(spark: SparkSession, root: str) -> DataFrame:
    return top_viewed_pages(_events(spark, root), _pages(spark, root))


def run_category_views_and_cart_adds(spark: SparkSession, root: str) -> DataFrame:
    return category_views_and_cart_adds(_events(spark, root), _pages(spark, root))


def run_top_purchased_pages(spark: SparkSession, root: str) -> DataFrame:
    return top_purchased_pages(_events(spark, root), _pages(spark, root))


def run_product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Build the product funnel and store it as a table; returns the stored table."""
    return write_table(product_funnel(_events(spark, root), _pages(spark, root)), "product_funnel")


def run_category_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Roll the product funnel up to categories and store it; returns the stored table."""
    funnel = product_funnel(_events(spark, root), _pages(spark, root))
    return write_table(category_funnel(funnel), "category_funnel")


def run_funnel_top_products(spark: SparkSession, root: str) -> DataFrame:
    return funnel_top_products(product_funnel(_events(spark, root), _pages(spark, root)))


def run_product_view_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    return product_view_to_purchase(product_funnel(_events(spark, root), _pages(spark, root)))


def run_avg_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return avg_funnel_conversion(product_funnel(_events(spark, root), _pages(spark, root)))


def run_campaign_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    return campaign_visit_summary(
        _events(spark, root),
        read_table(spark, root, "site_users"),
        read_table(spark, root, "campaign_identifier"),
        _pages(spark, root),
    )


def run_campaign_purchase_uplift(spark: SparkSession, root: str) -> DataFrame:
    return campaign_purchase_uplift(run_campaign_visit_summary(spark, root))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(_events(spark, root), _pages(spark, root))


# ---------------------------------------------------------------- check SQL (DuckDB)

_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM page_events)"


SITE_USER_COUNT_SQL = "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users FROM site_users"

AVG_COOKIES_PER_USER_SQL = """
SELECT CAST(trunc(sum(c) / count(c)) AS BIGINT) AS avg_cookies
FROM (SELECT user_id, count(DISTINCT cookie_id) AS c FROM site_users GROUP BY user_id)
"""

VISITS_BY_MONTH_SQL = """
SELECT CAST(month(event_time) AS INTEGER) AS month, CAST(count(DISTINCT visit_id) AS BIGINT) AS unique_visits
FROM page_events WHERE event_time IS NOT NULL GROUP BY 1
"""

EVENT_TYPE_MIX_SQL = f"""
WITH e AS {_DISTINCT_EVENTS},
per_type AS (SELECT event_type, count(*) AS events FROM e GROUP BY event_type),
total AS (SELECT sum(events) AS total FROM per_type)
SELECT CASE event_type WHEN 1 THEN 'Page View' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Purchase'
            WHEN 4 THEN 'Ad Impression' WHEN 5 THEN 'Ad Click' END AS event_name,
       CAST(events AS BIGINT) AS events,
       {pct_sql('events', 'total')} AS percentage
FROM per_type, total WHERE event_type BETWEEN 1 AND 5
"""

PURCHASE_VISIT_RATE_SQL = f"""
SELECT {pct_sql("count(DISTINCT CASE WHEN event_type = 3 THEN visit_id END)", "count(DISTINCT visit_id)")}
       AS percentage_purchase
FROM page_events
"""

CHECKOUT_WITHOUT_PURCHASE_RATE_SQL = f"""
WITH checkout AS (SELECT DISTINCT visit_id FROM page_events WHERE event_type = 1 AND page_id = 12),
buyers AS (SELECT DISTINCT visit_id FROM page_events WHERE event_type = 3),
q AS (SELECT count(*) AS n FROM checkout WHERE visit_id NOT IN (SELECT visit_id FROM buyers)),
t AS (SELECT count(DISTINCT visit_id) AS n FROM page_events)
SELECT {pct_sql('q.n', 't.n')} AS percentage_view_checkout FROM q, t
"""

TOP_VIEWED_PAGES_SQL = f"""
SELECT p.page_id, p.page_name, CAST(count(*) AS BIGINT) AS counts
FROM {_DISTINCT_EVENTS} e JOIN page_hierarchy p ON e.page_id = p.page_id
WHERE e.event_type = 1
GROUP BY p.page_id, p.page_name ORDER BY counts DESC, p.page_id LIMIT 3
"""

CATEGORY_VIEWS_AND_CART_ADDS_SQL = f"""
SELECT p.product_category,
       CAST(count(*) FILTER (WHERE e.event_type = 1) AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE e.event_type = 2) AS BIGINT) AS cart_adds
FROM {_DISTINCT_EVENTS} e JOIN page_hierarchy p ON e.page_id = p.page_id
WHERE p.product_category IS NOT NULL AND e.event_type IN (1, 2)
GROUP BY p.product_category
"""

TOP_PURCHASED_PAGES_SQL = f"""
SELECT p.page_id, p.page_name, CAST(count(*) AS BIGINT) AS purchases
FROM {_DISTINCT_EVENTS} e JOIN page_hierarchy p ON e.page_id = p.page_id
WHERE e.event_type = 2
  AND e.visit_id IN (SELECT visit_id FROM page_events WHERE event_type = 3)
GROUP BY p.page_id, p.page_name ORDER BY purchases DESC, p.page_id LIMIT 3
"""

PRODUCT_FUNNEL_SQL = f"""
WITH pairs AS (
  SELECT e.visit_id, p.page_name AS product_name, p.product_category,
         count(*) FILTER (WHERE e.event_type = 1) AS v,
         count(*) FILTER (WHERE e.event_type = 2) AS c
  FROM {_DISTINCT_EVENTS} e JOIN page_hierarchy p ON e.page_id = p.page_id
  WHERE p.product_category IS NOT NULL
  GROUP BY e.visit_id, p.page_id, p.page_name, p.product_category
),
buyers AS (SELECT DISTINCT visit_id FROM page_events WHERE event_type = 3)
SELECT product_name, product_category,
       CAST(sum(v) AS BIGINT) AS views, CAST(sum(c) AS BIGINT) AS cart_adds,
       CAST(count(*) FILTER (WHERE c = 1 AND b.visit_id IS NULL) AS BIGINT) AS abandoned,
       CAST(count(*) FILTER (WHERE c = 1 AND b.visit_id IS NOT NULL) AS BIGINT) AS purchased
FROM pairs LEFT JOIN buyers b USING (visit_id)
GROUP BY product_name, product_category
"""

CATEGORY_FUNNEL_SQL = f"""
SELECT product_category, CAST(sum(views) AS BIGINT) AS views, CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
       CAST(sum(abandoned) AS BIGINT) AS abandoned, CAST(sum(purchased) AS BIGINT) AS purchased
FROM ({PRODUCT_FUNNEL_SQL}) GROUP BY product_category
"""

FUNNEL_TOP_PRODUCTS_SQL = " UNION ALL ".join(
    f"(SELECT '{m}' AS metric, product_name, CAST({m} AS BIGINT) AS value "
    f"FROM ({PRODUCT_FUNNEL_SQL}) ORDER BY {m} DESC, product_name LIMIT 3)"
    for m in FUNNEL_METRICS
)

PRODUCT_VIEW_TO_PURCHASE_SQL = f"""
SELECT product_name, product_category, {pct_sql('purchased', 'views')} AS purchase_per_view_percentage
FROM ({PRODUCT_FUNNEL_SQL})
"""

AVG_FUNNEL_CONVERSION_SQL = f"""
SELECT round(avg(CASE WHEN views <> 0 THEN 100.0 * cart_adds / views END), 2) AS avg_view_to_cart_add_conversion,
       round(avg(CASE WHEN cart_adds <> 0 THEN 100.0 * purchased / cart_adds END), 2)
         AS avg_cart_add_to_purchases_conversion_rate
FROM ({PRODUCT_FUNNEL_SQL})
"""

CAMPAIGN_VISIT_SUMMARY_SQL = f"""
WITH u AS (SELECT DISTINCT cookie_id, user_id FROM site_users),
e AS (
  SELECT e.*, u.user_id, p.page_name, p.product_category, c.campaign_name
  FROM {_DISTINCT_EVENTS} e
  JOIN u ON e.cookie_id = u.cookie_id
  LEFT JOIN page_hierarchy p ON e.page_id = p.page_id
  LEFT JOIN campaign_identifier c ON e.event_time BETWEEN c.start_date AND c.end_date
)
SELECT user_id, visit_id, campaign_name, min(event_time) AS visit_start_time,
       CAST(count(*) FILTER (WHERE event_type = 1) AS BIGINT) AS page_views,
       CAST(count(*) FILTER (WHERE event_type = 2) AS BIGINT) AS cart_adds,
       CAST(count(*) FILTER (WHERE event_type = 3) AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE event_type = 4) AS BIGINT) AS impression,
       CAST(count(*) FILTER (WHERE event_type = 5) AS BIGINT) AS click,
       string_agg(CASE WHEN event_type = 2 AND product_category IS NOT NULL THEN page_name END, ','
                  ORDER BY sequence_number) AS cart_products
FROM e GROUP BY user_id, visit_id, campaign_name
"""

CAMPAIGN_PURCHASE_UPLIFT_SQL = f"""
WITH s AS ({CAMPAIGN_VISIT_SUMMARY_SQL}),
r AS (
  SELECT campaign_name, CASE WHEN click > 0 THEN 'click' WHEN impression > 0 THEN 'impression' ELSE 'none' END AS exposure,
         count(*) AS visits, count(*) FILTER (WHERE purchases > 0) AS purchasing_visits
  FROM s GROUP BY 1, 2
)
SELECT r.*, 100.0::DOUBLE * r.purchasing_visits / r.visits AS purchase_rate,
       100.0::DOUBLE * r.purchasing_visits / r.visits - 100.0::DOUBLE * n.purchasing_visits / n.visits AS uplift
FROM r LEFT JOIN r n ON n.exposure = 'none' AND n.campaign_name IS NOT DISTINCT FROM r.campaign_name
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT visit_id, page_name FROM page_events JOIN page_hierarchy USING (page_id)
  WHERE event_type = 2 AND product_id IS NOT NULL
    AND visit_id IN (SELECT visit_id FROM page_events WHERE event_type = 3)
),
total AS (SELECT count(DISTINCT visit_id)::DOUBLE AS n FROM b),
single AS (SELECT page_name, count(*)::DOUBLE AS n FROM b GROUP BY 1)
SELECT x.page_name AS product, y.page_name AS other_product, count(*) AS baskets,
       count(*) / any_value(total.n) AS support, count(*) / any_value(s.n) AS confidence,
       count(*) * any_value(total.n) / (any_value(s.n) * any_value(t.n)) AS lift
FROM b x JOIN b y ON x.visit_id = y.visit_id AND x.page_name <> y.page_name
JOIN single s ON s.page_name = x.page_name JOIN single t ON t.page_name = y.page_name, total
GROUP BY 1, 2
"""
