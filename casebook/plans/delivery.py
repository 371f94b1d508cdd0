"""Pizza delivery analytics: cleaning hand-typed orders, runner metrics,
bills of materials and revenue.

Inputs are the raw ``customer_orders`` (one row per pizza; identical rows
are separate pizzas), ``runner_orders`` (one row per order assignment, all
text as typed), and the small ``pizza_recipes`` and ``pizza_toppings``
lookups. An order counts as delivered when its cleaned run has a distance
that is non-NULL and not 0.

Each job is a function of DataFrames returning a lazy DataFrame; ``run_*``
functions read the tables from a data folder. Each ``*_SQL`` constant
states the same result in DuckDB SQL as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions import (
    minutes_crossed,
    missing_to_null,
    parse_id_list,
    ratio_pct,
    strip_suffix,
    trunc_mean,
)
from casebook.operators import partition_by_rows, top_k
from casebook.sources import read_table, write_table

# Units that runners type after a distance (kilometres) or a duration (minutes).
DISTANCE_UNITS = ["km"]
DURATION_UNITS = ["minutes", "minute", "mins"]

PICKUP_FORMAT = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"


# ---------------------------------------------------------------- cleaning


def clean_customer_orders(orders: DataFrame) -> DataFrame:
    """Unify missing-value spellings and parse the two modifier lists into ``array<int>``.

    One row per input row; identical rows stay.
    """
    return orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        parse_id_list(F.col("exclusions")).alias("exclusions"),
        parse_id_list(F.col("extras")).alias("extras"),
        "order_time",
    )


def clean_runner_orders(runs: DataFrame) -> DataFrame:
    """One typed row per order: pickup time, distance (km), duration (min), cancellation.

    Repeated assignment rows are exact copies and collapse to one.
    """
    pickup = missing_to_null(F.col("pickup_time"))
    distance = strip_suffix(missing_to_null(F.col("distance")), DISTANCE_UNITS)
    duration = strip_suffix(missing_to_null(F.col("duration")), DURATION_UNITS)
    return runs.dropDuplicates(["order_id"]).select(
        "order_id",
        "runner_id",
        F.when(pickup.rlike(PICKUP_FORMAT), pickup.try_cast("timestamp_ntz")).alias("pickup_time"),
        F.when(distance.rlike(PLAIN_NUMBER), distance.try_cast("double")).alias("distance"),
        duration.try_cast("int").alias("duration"),
        missing_to_null(F.col("cancellation")).alias("cancellation"),
    )


def is_delivered() -> Column:
    """Delivered: the cleaned distance is non-NULL and not 0."""
    distance = F.col("distance")
    return distance.isNotNull() & (distance != 0)


def delivered_orders(runs: DataFrame) -> DataFrame:
    """Cleaned runs of delivered orders."""
    return runs.filter(is_delivered())


def recipe_toppings(recipes: DataFrame) -> DataFrame:
    """One row per listed topping of each recipe; repeated ids give repeated rows."""
    return recipes.select(
        "pizza_id", F.explode(parse_id_list(F.col("toppings"))).alias("topping_id")
    )


def order_modifier_pairs(orders: DataFrame) -> DataFrame:
    """Every (extra, exclusion) pair of each cleaned pizza row.

    A NULL list acts as a single NULL entry, so a pizza with neither list
    gives one row with both ids NULL.
    """
    return orders.withColumn("extra_id", F.explode_outer("extras")).withColumn(
        "exclusion_id", F.explode_outer("exclusions")
    )


def final_pizza_ingredients(orders: DataFrame, recipes: DataFrame) -> DataFrame:
    """Each pizza's recipe plus extras, minus every occurrence of each exclusion.

    Element order is kept: recipe toppings in listed order, then extras.
    Other repeats stay. Empty lists are NULL. Pizzas without a recipe are
    dropped.
    """
    recipe_ids = (
        recipes.select("pizza_id", parse_id_list(F.col("toppings")).alias("toppings"))
    )
    empty = F.array().cast("array<int>")
    added = F.concat(F.coalesce("toppings", empty), F.coalesce("extras", empty))
    excluded = F.coalesce("exclusions", empty)
    kept = F.filter("add_extras", lambda x: ~F.array_contains(excluded, x))
    return (
        orders.join(recipe_ids, "pizza_id")
        .withColumn("add_extras", F.when(F.size(added) > 0, added))
        .withColumn("final_ingredients", F.when(F.size(kept) > 0, kept))
        .select(
            "order_id", "pizza_id", "exclusions", "extras", "toppings", "add_extras",
            "final_ingredients",
        )
    )


def names_of_lists(rows: DataFrame, ids: str, toppings: DataFrame, names: str) -> DataFrame:
    """``__list`` and ``names``, a map from topping id to name, for each distinct list in ``ids``.

    The ids meet the toppings in an equality join, so the topping table may
    have any size. Lists without a named topping are absent.
    """
    lists = rows.select(F.col(ids).alias("__list")).distinct()
    return (
        lists.select("__list", F.explode(F.array_distinct("__list")).alias("topping_id"))
        .join(toppings.filter(F.col("topping_name").isNotNull()), "topping_id")
        .groupBy("__list")
        .agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name"))).alias(names))
    )


def with_topping_names(rows: DataFrame, ids: str, toppings: DataFrame, names: str) -> DataFrame:
    """Add ``names``, a map from the topping ids in the list ``ids`` to their names.

    Ids without a name are absent; lists without a named topping get a NULL map.
    Most rows share few lists, so only the lists are held in memory and the
    rows pass by unsorted.
    """
    named = names_of_lists(rows, ids, toppings, names).hint("shuffle_hash")
    return rows.join(named, F.col(ids) == F.col("__list"), "left").drop("__list")


def _sort_ignoring_case(names: Column) -> Column:
    """Sort texts ignoring case, ties by code point.

    Each text is paired with its lower-case form and the pairs are sorted
    in their natural order, which avoids a per-comparison lambda.
    """
    keyed = F.transform(names, lambda n: F.struct(F.lower(n).alias("k"), n.alias("v")))
    return F.transform(F.array_sort(keyed), lambda x: x["v"])


# ---------------------------------------------------------------- counts


def pizza_order_counts(orders: DataFrame) -> DataFrame:
    """Pizzas ordered (rows) and distinct orders."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_pizzas_ordered"),
        F.count_distinct("order_id").alias("unique_orders"),
    )


def delivered_orders_by_runner(runs: DataFrame) -> DataFrame:
    """Distinct delivered orders per runner."""
    return (
        delivered_orders(runs)
        .groupBy("runner_id")
        .agg(F.count_distinct("order_id").alias("successful_orders"))
    )


def delivered_pizzas(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Pizza rows whose order was delivered (a semi join: each pizza row once)."""
    return orders.join(delivered_orders(runs).select("order_id"), "order_id", "left_semi")


def delivered_pizzas_by_type(orders: DataFrame, runs: DataFrame) -> DataFrame:
    return (
        delivered_pizzas(orders, runs)
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def ordered_pizzas_by_name(orders: DataFrame, recipes: DataFrame) -> DataFrame:
    """Pizzas ordered per name, cancelled orders included; grouped by pizza only."""
    per_pizza = orders.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pizza.join(recipes.select("pizza_id", "pizza_name"), "pizza_id")
        .groupBy("pizza_name")
        .agg(F.sum("n").cast("long").alias("counts"))
    )


def largest_delivered_order(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Most pizzas in one delivered order; NULL when nothing was delivered."""
    per_order = delivered_pizzas(orders, runs).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(F.max("n").alias("max_pizzas"))


def runner_success_rate(runs: DataFrame) -> DataFrame:
    """Percentage of each runner's assigned orders that were delivered, unrounded."""
    return runs.groupBy("runner_id").agg(
        ratio_pct(F.count_if(is_delivered()), F.count(F.lit(1))).alias("successful_delivery_perc")
    )


def modified_pizzas_by_customer(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with both modifier lists and with at least one.

    ``no_changes`` keeps its historical name although it counts pizzas with
    both an exclusion and an extra.
    """
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    either = F.col("exclusions").isNotNull() | F.col("extras").isNotNull()
    return (
        delivered_pizzas(orders, runs)
        .groupBy("customer_id")
        .agg(F.count_if(both).alias("no_changes"), F.count_if(either).alias("with_changes"))
    )


def pizzas_with_both_changes(orders: DataFrame, runs: DataFrame) -> DataFrame:
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return delivered_pizzas(orders, runs).agg(F.count_if(both).alias("both_changes"))


def pizza_volume_by_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.hour("order_time").alias("hour_of_the_day")).agg(
        F.count(F.lit(1)).alias("total_pizzas_ordered")
    )


def pizza_volume_by_day_of_month(orders: DataFrame) -> DataFrame:
    """Pizzas per day of the month; the column keeps its historical name ``day_of_week``."""
    return orders.groupBy(F.dayofmonth("order_time").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("total_pizzas_ordered")
    )


def runner_signup_weeks(runners: DataFrame, start: str = "2021-01-01") -> DataFrame:
    """Label each runner's registration date with its week after the service start.

    Week 1 holds the first seven days from ``start``; dates before the start
    get no label.
    """
    week = F.floor(F.datediff("registration_date", F.to_date(F.lit(start))) / 7).cast("int") + 1
    return runners.select("runner_id", "registration_date").distinct().select(
        "runner_id",
        "registration_date",
        F.when(week >= 1, week).alias("signup_week"),
        F.when(week >= 1, F.concat(F.lit("Week "), week.cast("string"))).alias("runner_signups"),
    )


# ---------------------------------------------------------------- timings


def delivered_order_minutes(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Per delivered order with a pickup time: runner, pizza count and minutes from order to pickup.

    The order's placed time is the latest order_time of its pizza rows; the
    minutes count minute boundaries crossed up to the pickup time.
    """
    placed = orders.groupBy("order_id").agg(
        F.max("order_time").alias("placed"), F.count(F.lit(1)).alias("no_of_pizzas")
    )
    picked = delivered_orders(runs).filter(F.col("pickup_time").isNotNull())
    return placed.join(picked, "order_id").select(
        "order_id",
        "runner_id",
        "no_of_pizzas",
        minutes_crossed(F.col("placed"), F.col("pickup_time")).alias("minutes"),
    )


def runner_avg_pickup_minutes(orders: DataFrame, runs: DataFrame) -> DataFrame:
    return (
        delivered_order_minutes(orders, runs)
        .groupBy("runner_id")
        .agg(trunc_mean(F.col("minutes")).alias("avg_pickup_time"))
    )


def prep_minutes_by_order_size(orders: DataFrame, runs: DataFrame) -> DataFrame:
    return (
        delivered_order_minutes(orders, runs)
        .groupBy("no_of_pizzas")
        .agg(trunc_mean(F.col("minutes")).alias("avg_time_prepare"))
    )


def pickup_minutes_spread(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Longest minus shortest order-to-pickup minutes over delivered orders above 1 minute."""
    return (
        delivered_order_minutes(orders, runs)
        .filter(F.col("minutes") > 1)
        .agg((F.max("minutes") - F.min("minutes")).alias("diff_longest_shortest_delivery_time"))
    )


def customer_avg_distance(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean distance of each customer's orders, cancelled orders counting 0 km."""
    pairs = orders.select("order_id", "customer_id").distinct()
    return (
        pairs.join(runs.select("order_id", "distance"), "order_id")
        .groupBy("customer_id")
        .agg(F.avg(F.coalesce("distance", F.lit(0.0))).alias("avg_distance"))
    )


def delivery_speeds(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Speed of each delivered order in metres per minute, 2 dp, with runner and pizza count."""
    counts = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("pizza_count"))
    metres = F.col("distance").cast("decimal(30,9)") * 1000
    speed = F.when(
        F.col("duration").isNotNull() & (F.col("duration") != 0),
        F.round(metres / F.col("duration"), 2).cast("double"),
    )
    return delivered_orders(runs).join(counts, "order_id").select(
        "runner_id",
        "order_id",
        "pizza_count",
        metres.cast("double").alias("distance_meter"),
        "duration",
        speed.alias("avg_speed"),
    )


# ---------------------------------------------------------------- ingredients and labels


def standard_pizza_ingredients(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each recipe's named toppings joined by ', ', ordered by topping id."""
    listed = recipes.select("pizza_id", "pizza_name", F.array_sort(parse_id_list(F.col("toppings"))).alias("__ids"))
    named = F.filter(F.transform("__ids", lambda i: F.col("__names")[i]), lambda n: n.isNotNull())
    return (
        with_topping_names(listed, "__ids", toppings, "__names")
        .select("pizza_id", "pizza_name", named.alias("__named"))
        .filter(F.size("__named") > 0)
        .select("pizza_id", "pizza_name", F.array_join("__named", ", ").alias("ingredients"))
    )


def top_extra_and_exclusion(pairs: DataFrame, toppings: DataFrame) -> DataFrame:
    """Most frequent extra and exclusion over the extras-by-exclusions pairs, ties to the smaller id."""
    names = toppings.select("topping_id", "topping_name")
    picks = []
    for modifier, column in (("extra", "extra_id"), ("exclusion", "exclusion_id")):
        counts = (
            pairs.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("topping_id"))
            .agg(F.count(F.lit(1)).alias("counts"))
        )
        picks.append(top_k(counts, "counts", 1, ["topping_id"]).withColumn("modifier", F.lit(modifier)))
    return (
        picks[0]
        .unionByName(picks[1])
        .join(names, "topping_id", "left")
        .select("modifier", "topping_id", "topping_name", "counts")
    )


def order_item_labels(orders: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """'Name - Include a, b - Exclude c' per distinct (order, customer, pizza, extras, exclusions).

    Identical pizzas of an order merge into one row. Names inside each part
    are the distinct known topping names in code-point order.
    """
    pizza_names = recipes.select("pizza_id", "pizza_name")

    def named(ids: str) -> Column:
        return F.array_sort(F.array_distinct(F.map_values(f"__{ids}")))

    def part(prefix: str, ids: str) -> Column:
        texts = named(ids)
        return F.when(F.size(texts) > 0, F.concat(F.lit(prefix), F.array_join(texts, ", "))).otherwise("")

    with_extras = with_topping_names(orders, "extras", toppings, "__extras")
    labelled = (
        with_topping_names(with_extras, "exclusions", toppings, "__exclusions")
        .join(pizza_names, "pizza_id", "left")
        .select(
            "order_id",
            "customer_id",
            "pizza_name",
            "extras",
            "exclusions",
            F.concat(
                F.coalesce("pizza_name", F.lit("")),
                part(" - Include ", "extras"),
                part(" - Exclude ", "exclusions"),
            ).alias("order_item"),
        )
    )
    # The text follows from the other columns, so whole rows are compared.
    by_order = partition_by_rows(labelled, "order_id", counted=orders)
    return by_order.distinct().select("order_id", "customer_id", "order_item")


def pizza_ingredient_labels(ingredients: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """'Name: 2xBacon, BBQ Sauce, …' for every pizza row of the final ingredient lists.

    Each topping id is counted in the list; ids without a name are dropped;
    a count above 1 prefixes 'Nx'. The texts are sorted ignoring case, ties
    by code point. Every pizza row keeps its own row, while the text of each
    distinct list is built once.
    """
    pizza_names = recipes.select("pizza_id", "pizza_name")

    def render(topping: Column) -> Column:
        n = F.size(F.filter("__list", lambda x: x == topping["key"]))
        name = topping["value"]
        return F.when(n > 1, F.concat(n.cast("string"), F.lit("x"), name)).otherwise(name)

    texts = names_of_lists(ingredients, "final_ingredients", toppings, "__names").select(
        "__list",
        F.array_join(_sort_ignoring_case(F.transform(F.map_entries("__names"), render)), ", ").alias("__text"),
    )
    label = F.concat(F.col("pizza_name"), F.lit(": "), F.coalesce("__text", F.lit("")))
    return (
        ingredients.join(texts.hint("shuffle_hash"), F.col("final_ingredients") == F.col("__list"), "left")
        .join(pizza_names, "pizza_id")
        .select("order_id", label.alias("ingredients_list"))
    )


def topping_usage(ingredients: DataFrame, toppings: DataFrame) -> DataFrame:
    """Occurrences of each named topping over all final ingredient lists, cancelled orders included."""
    counts = (
        ingredients.select(F.explode("final_ingredients").alias("topping_id"))
        .groupBy("topping_id")
        .agg(F.count(F.lit(1)).alias("counts"))
    )
    return counts.join(
        toppings.select("topping_id", "topping_name"), "topping_id"
    ).select("topping_id", "topping_name", "counts")


def delivery_revenue(orders: DataFrame, runs: DataFrame, recipes: DataFrame, extra_price: int = 1) -> DataFrame:
    """Revenue of delivered pizzas at list price, and with ``extra_price`` per listed extra."""
    prices = recipes.select("pizza_id", "price")
    priced = delivered_pizzas(orders, runs).join(prices, "pizza_id")
    return priced.agg(
        F.sum("price").cast("long").alias("total_sales"),
        F.sum(F.col("price") + F.lit(extra_price) * F.coalesce(F.array_size("extras"), F.lit(0)))
        .cast("long")
        .alias("total_sales_with_extras"),
    )


def delivery_order_ledger(orders: DataFrame, runs: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row per order of either table: who delivered it, how it ended and what it earned.

    ``orders`` and ``runs`` are cleaned. An order without pizzas is 'no order',
    one without a run 'unassigned', any other 'delivered' or 'cancelled'. Only
    delivered orders earn revenue: the list prices of their pizzas.
    """
    per_order = (
        orders.join(recipes.select("pizza_id", "price"), "pizza_id", "left")
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.max("order_time").alias("order_time"),
            F.count(F.lit(1)).alias("__pizzas"),
            F.sum(F.col("price").cast("long")).alias("__price"),
        )
    )
    assigned = runs.drop("cancellation").withColumn("__assigned", F.lit(True))
    status = (
        F.when(F.col("__pizzas").isNull(), "no order")
        .when(F.col("__assigned").isNull(), "unassigned")
        .when(is_delivered(), "delivered")
        .otherwise("cancelled")
    )
    earned = F.when(is_delivered(), F.col("__price"))
    return per_order.join(assigned, "order_id", "full").select(
        "order_id",
        status.alias("status"),
        "customer_id",
        "runner_id",
        F.coalesce("__pizzas", F.lit(0).cast("long")).alias("pizzas"),
        "order_time",
        "pickup_time",
        "distance",
        "duration",
        F.coalesce(earned, F.lit(0).cast("long")).alias("revenue"),
    )


def ledger_exceptions(ledger: DataFrame) -> DataFrame:
    """Ledger rows found in only one of the two tables."""
    return ledger.filter(F.col("status").isin("no order", "unassigned"))


# ---------------------------------------------------------------- runners


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return clean_customer_orders(read_table(spark, root, "customer_orders"))


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return clean_runner_orders(read_table(spark, root, "runner_orders"))


def _recipes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pizza_recipes")


def _toppings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pizza_toppings")


def run_clean_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw orders and store them; returns the stored table."""
    return write_table(_orders(spark, root), "clean_customer_orders")


def run_clean_runner_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw runner assignments and store them; returns the stored table."""
    return write_table(_runs(spark, root), "clean_runner_orders")


def run_recipe_toppings(spark: SparkSession, root: str) -> DataFrame:
    return recipe_toppings(_recipes(spark, root))


def run_order_modifier_pairs(spark: SparkSession, root: str) -> DataFrame:
    return order_modifier_pairs(_orders(spark, root))


def run_final_pizza_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Build the final ingredient lists and store them; returns the stored table."""
    return write_table(
        final_pizza_ingredients(_orders(spark, root), _recipes(spark, root)), "final_pizza_ingredients"
    )


def run_pizza_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return pizza_order_counts(read_table(spark, root, "customer_orders"))


def run_delivered_orders_by_runner(spark: SparkSession, root: str) -> DataFrame:
    return delivered_orders_by_runner(_runs(spark, root))


def run_delivered_pizzas_by_type(spark: SparkSession, root: str) -> DataFrame:
    return delivered_pizzas_by_type(_orders(spark, root), _runs(spark, root))


def run_ordered_pizzas_by_name(spark: SparkSession, root: str) -> DataFrame:
    return ordered_pizzas_by_name(read_table(spark, root, "customer_orders"), _recipes(spark, root))


def run_largest_delivered_order(spark: SparkSession, root: str) -> DataFrame:
    return largest_delivered_order(_orders(spark, root), _runs(spark, root))


def run_runner_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return runner_success_rate(_runs(spark, root))


def run_standard_pizza_ingredients(spark: SparkSession, root: str) -> DataFrame:
    return standard_pizza_ingredients(_recipes(spark, root), _toppings(spark, root))


def run_top_extra_and_exclusion(spark: SparkSession, root: str) -> DataFrame:
    return top_extra_and_exclusion(order_modifier_pairs(_orders(spark, root)), _toppings(spark, root))


def run_order_item_labels(spark: SparkSession, root: str) -> DataFrame:
    return order_item_labels(_orders(spark, root), _recipes(spark, root), _toppings(spark, root))


def run_pizza_ingredient_labels(spark: SparkSession, root: str) -> DataFrame:
    recipes = _recipes(spark, root)
    ingredients = final_pizza_ingredients(_orders(spark, root), recipes)
    return pizza_ingredient_labels(ingredients, recipes, _toppings(spark, root))


def run_topping_usage(spark: SparkSession, root: str) -> DataFrame:
    ingredients = final_pizza_ingredients(_orders(spark, root), _recipes(spark, root))
    return topping_usage(ingredients, _toppings(spark, root))


def run_delivery_revenue(spark: SparkSession, root: str) -> DataFrame:
    return delivery_revenue(_orders(spark, root), _runs(spark, root), _recipes(spark, root))


def run_modified_pizzas_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return modified_pizzas_by_customer(_orders(spark, root), _runs(spark, root))


def run_pizzas_with_both_changes(spark: SparkSession, root: str) -> DataFrame:
    return pizzas_with_both_changes(_orders(spark, root), _runs(spark, root))


def run_pizza_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return pizza_volume_by_hour(read_table(spark, root, "customer_orders"))


def run_pizza_volume_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    return pizza_volume_by_day_of_month(read_table(spark, root, "customer_orders"))


def run_runner_avg_pickup_minutes(spark: SparkSession, root: str) -> DataFrame:
    return runner_avg_pickup_minutes(_orders(spark, root), _runs(spark, root))


def run_prep_minutes_by_order_size(spark: SparkSession, root: str) -> DataFrame:
    return prep_minutes_by_order_size(_orders(spark, root), _runs(spark, root))


def run_customer_avg_distance(spark: SparkSession, root: str) -> DataFrame:
    return customer_avg_distance(_orders(spark, root), _runs(spark, root))


def run_pickup_minutes_spread(spark: SparkSession, root: str) -> DataFrame:
    return pickup_minutes_spread(_orders(spark, root), _runs(spark, root))


def run_delivery_speeds(spark: SparkSession, root: str) -> DataFrame:
    return delivery_speeds(_orders(spark, root), _runs(spark, root))


def run_delivery_order_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Store the ledger, and its orders that lack a run or an order line as a table of exceptions."""
    ledger = write_table(
        delivery_order_ledger(_orders(spark, root), _runs(spark, root), _recipes(spark, root)), "delivery_order_ledger"
    )
    write_table(ledger_exceptions(ledger), "delivery_order_exceptions")
    return ledger


# ---------------------------------------------------------------- check SQL (DuckDB)


def _missing_sql(col: str) -> str:
    return f"(CASE WHEN trim({col}) = '' OR lower(trim({col})) = 'null' THEN NULL ELSE {col} END)"


def _ids_sql(col: str) -> str:
    parsed = (
        f"list_filter(list_transform(string_split({_missing_sql(col)}, ','), "
        f"lambda e: TRY_CAST(trim(e) AS INTEGER)), lambda e: e IS NOT NULL)"
    )
    return f"(CASE WHEN len({parsed}) > 0 THEN {parsed} END)"


def _strip_sql(col: str, units: list[str]) -> str:
    text = f"trim({_missing_sql(col)})"
    expr = text
    for unit in reversed(units):
        expr = (
            f"(CASE WHEN lower({text}) LIKE '%{unit}' THEN left({text}, length({text}) - {len(unit)}) "
            f"ELSE {expr} END)"
        )
    return f"trim({expr})"


CLEAN_CUSTOMER_ORDERS_SQL = f"""
SELECT order_id, customer_id, pizza_id, {_ids_sql('exclusions')} AS exclusions,
       {_ids_sql('extras')} AS extras, order_time
FROM customer_orders
"""

CLEAN_RUNNER_ORDERS_SQL = f"""
SELECT order_id, runner_id,
       TRY_STRPTIME({_missing_sql('pickup_time')}, '%Y-%m-%d %H:%M:%S') AS pickup_time,
       TRY_CAST({_strip_sql('distance', DISTANCE_UNITS)} AS DOUBLE) AS distance,
       TRY_CAST({_strip_sql('duration', DURATION_UNITS)} AS INTEGER) AS duration,
       {_missing_sql('cancellation')} AS cancellation
FROM (SELECT DISTINCT * FROM runner_orders)
"""

_BASE = f"""
WITH o AS ({CLEAN_CUSTOMER_ORDERS_SQL}),
r AS ({CLEAN_RUNNER_ORDERS_SQL}),
d AS (SELECT * FROM r WHERE distance IS NOT NULL AND distance <> 0),
dp AS (SELECT * FROM o WHERE order_id IN (SELECT order_id FROM d))
"""

RECIPE_TOPPINGS_SQL = f"""
SELECT pizza_id, unnest({_ids_sql('toppings')}) AS topping_id FROM pizza_recipes
"""

ORDER_MODIFIER_PAIRS_SQL = f"""
WITH o AS ({CLEAN_CUSTOMER_ORDERS_SQL})
SELECT o.*, x.extra_id, e.exclusion_id
FROM o,
     LATERAL (SELECT unnest(CASE WHEN o.extras IS NULL THEN [NULL::INTEGER] ELSE o.extras END) AS extra_id) x,
     LATERAL (SELECT unnest(CASE WHEN o.exclusions IS NULL THEN [NULL::INTEGER] ELSE o.exclusions END)
              AS exclusion_id) e
"""

FINAL_PIZZA_INGREDIENTS_SQL = f"""
WITH o AS ({CLEAN_CUSTOMER_ORDERS_SQL}),
j AS (
  SELECT o.order_id, o.pizza_id, o.exclusions, o.extras, {_ids_sql('p.toppings')} AS toppings
  FROM o JOIN pizza_recipes p ON o.pizza_id = p.pizza_id
),
a AS (
  SELECT *, list_concat(coalesce(toppings, []::INTEGER[]), coalesce(extras, []::INTEGER[])) AS added FROM j
)
SELECT order_id, pizza_id, exclusions, extras, toppings,
       CASE WHEN len(added) > 0 THEN added END AS add_extras,
       CASE WHEN len(list_filter(added, lambda x: NOT list_contains(coalesce(exclusions, []::INTEGER[]), x))) > 0
            THEN list_filter(added, lambda x: NOT list_contains(coalesce(exclusions, []::INTEGER[]), x)) END
         AS final_ingredients
FROM a
"""

PIZZA_ORDER_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_pizzas_ordered, CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders
FROM customer_orders
"""

DELIVERED_ORDERS_BY_RUNNER_SQL = f"""
{_BASE}
SELECT runner_id, CAST(count(DISTINCT order_id) AS BIGINT) AS successful_orders FROM d GROUP BY runner_id
"""

DELIVERED_PIZZAS_BY_TYPE_SQL = f"""
{_BASE}
SELECT pizza_id, CAST(count(*) AS BIGINT) AS total FROM dp GROUP BY pizza_id
"""

ORDERED_PIZZAS_BY_NAME_SQL = """
SELECT p.pizza_name, CAST(count(*) AS BIGINT) AS counts
FROM customer_orders o JOIN pizza_recipes p ON o.pizza_id = p.pizza_id GROUP BY p.pizza_name
"""

LARGEST_DELIVERED_ORDER_SQL = f"""
{_BASE}
SELECT CAST(max(n) AS BIGINT) AS max_pizzas FROM (SELECT order_id, count(*) AS n FROM dp GROUP BY order_id)
"""

RUNNER_SUCCESS_RATE_SQL = f"""
{_BASE}
SELECT runner_id,
       100.0 * count(*) FILTER (WHERE distance IS NOT NULL AND distance <> 0) / count(*) AS successful_delivery_perc
FROM r GROUP BY runner_id
"""

STANDARD_PIZZA_INGREDIENTS_SQL = f"""
WITH e AS ({RECIPE_TOPPINGS_SQL})
SELECT e.pizza_id, p.pizza_name, string_agg(t.topping_name, ', ' ORDER BY e.topping_id) AS ingredients
FROM e JOIN pizza_toppings t ON e.topping_id = t.topping_id JOIN pizza_recipes p ON e.pizza_id = p.pizza_id
GROUP BY e.pizza_id, p.pizza_name
"""

TOP_EXTRA_AND_EXCLUSION_SQL = f"""
WITH pairs AS ({ORDER_MODIFIER_PAIRS_SQL}),
x AS (SELECT 'extra' AS modifier, extra_id AS topping_id, count(*) AS counts FROM pairs
      WHERE extra_id IS NOT NULL GROUP BY extra_id ORDER BY counts DESC, topping_id LIMIT 1),
y AS (SELECT 'exclusion' AS modifier, exclusion_id AS topping_id, count(*) AS counts FROM pairs
      WHERE exclusion_id IS NOT NULL GROUP BY exclusion_id ORDER BY counts DESC, topping_id LIMIT 1)
SELECT u.modifier, u.topping_id, t.topping_name, CAST(u.counts AS BIGINT) AS counts
FROM (SELECT * FROM x UNION ALL SELECT * FROM y) u LEFT JOIN pizza_toppings t ON u.topping_id = t.topping_id
"""

ORDER_ITEM_LABELS_SQL = f"""
WITH pairs AS ({ORDER_MODIFIER_PAIRS_SQL}),
j AS (
  SELECT pairs.order_id, pairs.customer_id, p.pizza_name, pairs.extras, pairs.exclusions,
         tx.topping_name AS extra_name, te.topping_name AS exclusion_name
  FROM pairs
  LEFT JOIN pizza_recipes p ON pairs.pizza_id = p.pizza_id
  LEFT JOIN pizza_toppings tx ON pairs.extra_id = tx.topping_id
  LEFT JOIN pizza_toppings te ON pairs.exclusion_id = te.topping_id
),
g AS (
  SELECT order_id, customer_id, pizza_name,
         list_sort(list_distinct(list(extra_name) FILTER (WHERE extra_name IS NOT NULL))) AS xs,
         list_sort(list_distinct(list(exclusion_name) FILTER (WHERE exclusion_name IS NOT NULL))) AS es
  FROM j GROUP BY order_id, customer_id, pizza_name, extras, exclusions
)
SELECT order_id, customer_id,
       coalesce(pizza_name, '')
       || CASE WHEN len(coalesce(xs, [])) > 0 THEN ' - Include ' || array_to_string(xs, ', ') ELSE '' END
       || CASE WHEN len(coalesce(es, [])) > 0 THEN ' - Exclude ' || array_to_string(es, ', ') ELSE '' END
       AS order_item
FROM g
"""

PIZZA_INGREDIENT_LABELS_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS rid, * FROM ({FINAL_PIZZA_INGREDIENTS_SQL})),
e AS (SELECT rid, unnest(final_ingredients) AS topping_id FROM f),
c AS (SELECT rid, topping_id, count(*) AS n FROM e GROUP BY rid, topping_id),
r AS (
  SELECT c.rid, CASE WHEN n > 1 THEN n || 'x' || t.topping_name ELSE t.topping_name END AS item
  FROM c JOIN pizza_toppings t ON c.topping_id = t.topping_id
),
l AS (SELECT rid, string_agg(item, ', ' ORDER BY lower(item), item) AS items FROM r GROUP BY rid)
SELECT f.order_id, p.pizza_name || ': ' || coalesce(l.items, '') AS ingredients_list
FROM f JOIN pizza_recipes p ON f.pizza_id = p.pizza_id LEFT JOIN l ON f.rid = l.rid
"""

TOPPING_USAGE_SQL = f"""
WITH f AS ({FINAL_PIZZA_INGREDIENTS_SQL}),
e AS (SELECT unnest(final_ingredients) AS topping_id FROM f)
SELECT e.topping_id, t.topping_name, CAST(count(*) AS BIGINT) AS counts
FROM e JOIN pizza_toppings t ON e.topping_id = t.topping_id GROUP BY e.topping_id, t.topping_name
"""

DELIVERY_REVENUE_SQL = f"""
{_BASE}
SELECT CAST(sum(p.price) AS BIGINT) AS total_sales,
       CAST(sum(p.price + coalesce(len(dp.extras), 0)) AS BIGINT) AS total_sales_with_extras
FROM dp JOIN pizza_recipes p ON dp.pizza_id = p.pizza_id
"""

MODIFIED_PIZZAS_BY_CUSTOMER_SQL = f"""
{_BASE}
SELECT customer_id,
       CAST(count(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL) AS BIGINT) AS no_changes,
       CAST(count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS BIGINT) AS with_changes
FROM dp GROUP BY customer_id
"""

PIZZAS_WITH_BOTH_CHANGES_SQL = f"""
{_BASE}
SELECT CAST(count(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL) AS BIGINT) AS both_changes FROM dp
"""

PIZZA_VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_the_day, CAST(count(*) AS BIGINT) AS total_pizzas_ordered
FROM customer_orders GROUP BY 1
"""

PIZZA_VOLUME_BY_DAY_OF_MONTH_SQL = """
SELECT CAST(day(order_time) AS INTEGER) AS day_of_week, CAST(count(*) AS BIGINT) AS total_pizzas_ordered
FROM customer_orders GROUP BY 1
"""

_MINUTES = f"""
{_BASE},
m AS (
  SELECT d.order_id, d.runner_id, x.no_of_pizzas,
         CAST(date_diff('minute', date_trunc('minute', x.placed), date_trunc('minute', d.pickup_time)) AS BIGINT)
           AS minutes
  FROM d JOIN (SELECT order_id, max(order_time) AS placed, count(*) AS no_of_pizzas FROM o GROUP BY order_id) x
    ON d.order_id = x.order_id
  WHERE d.pickup_time IS NOT NULL
)
"""

RUNNER_AVG_PICKUP_MINUTES_SQL = f"""
{_MINUTES}
SELECT runner_id, CAST(trunc(sum(minutes) / count(minutes)) AS BIGINT) AS avg_pickup_time FROM m GROUP BY runner_id
"""

PREP_MINUTES_BY_ORDER_SIZE_SQL = f"""
{_MINUTES}
SELECT CAST(no_of_pizzas AS BIGINT) AS no_of_pizzas, CAST(trunc(sum(minutes) / count(minutes)) AS BIGINT)
       AS avg_time_prepare
FROM m GROUP BY no_of_pizzas
"""

PICKUP_MINUTES_SPREAD_SQL = f"""
{_MINUTES}
SELECT CAST(max(minutes) - min(minutes) AS BIGINT) AS diff_longest_shortest_delivery_time FROM m WHERE minutes > 1
"""

CUSTOMER_AVG_DISTANCE_SQL = f"""
{_BASE}
SELECT x.customer_id, avg(coalesce(r.distance, 0)) AS avg_distance
FROM (SELECT DISTINCT order_id, customer_id FROM o) x JOIN r ON x.order_id = r.order_id
GROUP BY x.customer_id
"""

DELIVERY_SPEEDS_SQL = f"""
{_BASE}
SELECT d.runner_id, d.order_id, CAST(c.n AS BIGINT) AS pizza_count,
       CAST(CAST(d.distance AS DECIMAL(30, 9)) * 1000 AS DOUBLE) AS distance_meter, d.duration,
       CASE WHEN d.duration IS NULL OR d.duration = 0 THEN NULL
            ELSE CAST(round(CAST(d.distance AS DECIMAL(30, 9)) * 1000 / d.duration, 2) AS DOUBLE) END AS avg_speed
FROM d JOIN (SELECT order_id, count(*) AS n FROM o GROUP BY order_id) c ON d.order_id = c.order_id
"""

DELIVERY_ORDER_LEDGER_SQL = f"""
{_BASE},
l AS (
  SELECT o.order_id, min(o.customer_id) AS customer_id, max(o.order_time) AS order_time, count(*) AS pizzas,
         sum(p.price) AS price
  FROM o LEFT JOIN pizza_recipes p ON o.pizza_id = p.pizza_id GROUP BY 1
)
SELECT coalesce(l.order_id, r.order_id) AS order_id,
       CASE WHEN l.order_id IS NULL THEN 'no order' WHEN r.order_id IS NULL THEN 'unassigned'
            WHEN r.distance <> 0 THEN 'delivered' ELSE 'cancelled' END AS status,
       l.customer_id, r.runner_id, coalesce(l.pizzas, 0) AS pizzas, l.order_time, r.pickup_time, r.distance, r.duration,
       CAST(CASE WHEN r.distance <> 0 THEN coalesce(l.price, 0) ELSE 0 END AS BIGINT) AS revenue
FROM l FULL JOIN r ON l.order_id = r.order_id
"""
