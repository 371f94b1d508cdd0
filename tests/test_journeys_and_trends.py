"""Journeys, active users, expected sales and level changes against brute-force versions on small made-up rows."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from casebook.plans import journeys, sales_trends
from casebook.sources import read_table
from casebook.streaming import abandoned_checkouts, page_activity
from oracle import duck_rows

EVENTS = "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"
USERS = "user_id long, cookie_id string"
CAMPAIGNS = "campaign_id int, campaign_name string, start_date timestamp_ntz, end_date timestamp_ntz"
DAY = dt.datetime(2021, 2, 1)


def chance_of_purchase(paths, removed=None):
    """Solve the chain of the journeys ``paths`` by repeated steps; steps into ``removed`` fail."""
    steps = defaultdict(lambda: defaultdict(int))
    for path in paths:
        for a, b in zip(path, path[1:]):
            steps[a][b] += 1
    chance = defaultdict(float, {"won": 1.0})
    for _ in range(2000):
        for a, nexts in steps.items():
            chance[a] = sum(n * (0 if b == removed else chance[b]) for b, n in nexts.items()) / sum(nexts.values())
    return chance["start"]


@pytest.mark.parametrize("buys", [True, False])
def test_campaign_attribution(spark, buys):
    pick = random.Random(4)
    campaigns = [(i, f"c{i}", DAY + dt.timedelta(days=a), DAY + dt.timedelta(days=b)) for i, (a, b) in enumerate([(0, 9), (5, 14), (12, 20), (30, 40)])]
    users = [(i // 2, f"k{i}") for i in range(40)]
    rows = []
    for visit in range(160):
        time = DAY + dt.timedelta(hours=pick.randint(0, 24 * 24))
        for seq in range(pick.randint(1, 5)):
            kind = pick.choice([1, 4, 4, 5, 3 if buys else 2])
            rows.append((f"v{visit}", f"k{visit % 44}", 1, kind, seq, time + dt.timedelta(minutes=pick.randint(0, 3))))
    rows += rows[:30] + [("none", "k1", 1, 4, 0, None)]
    user = {cookie: u for u, cookie in users}
    by_user = defaultdict(list)
    for visit, cookie, _, kind, seq, time in set(rows):
        if cookie in user and time and kind in (3, 4, 5):
            by_user[user[cookie]].append((time, visit, seq, kind))
    paths = []
    for events in by_user.values():
        path = ["start"]
        for time, _, _, kind in sorted(events):
            if kind == 3:
                paths += [[*path, "won"]] if len(path) > 1 else []
                path = ["start"]
            else:
                path += [i for i, _, a, b in campaigns if a <= time <= b]
        paths += [[*path, "lost"]] if len(path) > 1 else []
    touched = sorted({x for p in paths for x in p if isinstance(x, int)})
    found = journeys.campaign_attribution(
        spark.createDataFrame(rows, EVENTS), spark.createDataFrame(users, USERS), spark.createDataFrame(campaigns, CAMPAIGNS)
    )
    found = {r.campaign_id: tuple(r)[2:] for r in found.collect()}
    assert sorted(found) == touched == [0, 1, 2]
    if not buys:
        assert set(found.values()) == {(None, None, None)}
        return
    whole = chance_of_purchase(paths)
    effects = {c: 1 - chance_of_purchase(paths, c) / whole for c in touched}
    won = sum(p[-1] == "won" for p in paths)
    for c, effect in effects.items():
        share = effect / sum(effects.values())
        assert found[c] == pytest.approx((effect, share, share * won))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_active_users_within_five_percent(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    exact = duck_rows(
        """WITH a AS (SELECT DISTINCT event_time::DATE AS d, user_id FROM page_events JOIN site_users USING (cookie_id) WHERE event_time IS NOT NULL)
        SELECT x.d, days, count(DISTINCT a.user_id) FROM (SELECT DISTINCT d FROM a) x, (VALUES (1), (7), (28)) r(days), a
        WHERE a.d BETWEEN x.d - (days - 1)::INTEGER AND x.d GROUP BY 1, 2""",
        root,
    )
    found = {(r.date, r.days): r.active_users for r in journeys.run_active_users_by_range(spark, root).collect()}
    assert found.keys() == {(d, n) for d, n, _ in exact}
    assert all(abs(found[d, n] - users) <= 0.05 * users for d, n, users in exact)
    summaries = journeys.daily_user_summaries(read_table(spark, root, "page_events"), read_table(spark, root, "site_users"))
    first, last = min(d for d, _, _ in exact), max(d for d, _, _ in exact)
    all_users = duck_rows("SELECT count(DISTINCT user_id) FROM page_events JOIN site_users USING (cookie_id) WHERE event_time IS NOT NULL", root)
    assert journeys.active_users_between(summaries, str(first), str(last)).first()[0] == pytest.approx(all_users[0][0], rel=0.05)


CLEAN = "store_id long, region string, platform string, week_date date, calendar_year int, week_number int, sales long"


def clean_rows(region, cells):
    for year, week, sales in cells:
        day = dt.date.fromisocalendar(year, week, 1)
        yield (1, region, "Retail", day, year, week, sales - 1)
        yield (2, region, "Retail", day, year, week, 1)


def test_expected_sales(spark):
    year, week = {2018: 1.0, 2019: 1.5, 2020: 2.0}, {w: 1000 + 40 * w for w in range(20, 30)}
    level = lambda y, w: round(year[y] * week[w])
    full = [(y, w, level(y, w)) for y in year for w in week]
    # The week 29 was never seen before the change, and 'new' has no earlier totals at all.
    gap = [(y, w, s) for y, w, s in full if w != 29 or y == 2020]
    new = [(2020, 29, 700), (2020, 28, 0)]
    rows = [r for region, cells in (("full", full), ("gap", gap), ("new", new)) for r in clean_rows(region, cells)]
    found = sales_trends.sales_without_change(spark.createDataFrame(rows, CLEAN), "2020-06-15").collect()
    found = {(r.region, r.week_number): r for r in found}
    late = [w for w in week if dt.date.fromisocalendar(2020, w, 1) >= dt.date(2020, 6, 15)]
    assert set(found) == {(r, w) for r in ("full", "gap") for w in late} | {("new", 29)}
    for (region, w), r in found.items():
        if region == "new" or (region == "gap" and w == 29):
            assert (r.expected_sales, r.difference, r.percentage) == (None, None, None)
        else:
            assert r.expected_sales == pytest.approx(level(2020, w), rel=1e-3)
            assert r.percentage == pytest.approx(100 * (r.actual_sales - r.expected_sales) / r.expected_sales)


def cheapest_cut(totals, shortest):
    n, best = len(totals), None
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), count):
            bounds = [0, *cuts, n]
            if any(b - a < shortest for a, b in zip(bounds, bounds[1:])) and count:
                continue
            cost = sum(((totals[a:b] - totals[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:]))
            cost += 2 * totals.var() * math.log(n) * (count + 1)
            if best is None or cost < best[0] - 1e-6:
                best = cost, [0, *cuts]
    return best[1] if best else [0]


def test_level_periods():
    pick = np.random.default_rng(2)
    cases = [np.repeat(pick.integers(0, 50, 4), 4) + pick.integers(0, 6, 16) for _ in range(15)]
    cases += [np.zeros(9), np.full(12, 7), np.arange(13), np.array([5, 1]), np.array([0, 0, 0, 9, 9, 9, 0, 0, 0, 9, 9, 9]), np.repeat([1, 9, 1], 5)]
    for totals in cases:
        assert sales_trends.level_periods(totals.astype(float), 3) == cheapest_cut(totals.astype(float), 3)


def test_store_sales_shifts(spark):
    sales = [10] * 6 + [30] * 5 + [0] * 7
    cells = [(2019, w, s) for w, s in enumerate(sales, 10)]
    rows = [(1, "x", "Retail", dt.date.fromisocalendar(y, w, 1), y, w, s) for y, w, s in cells] + [(2, "x", "Shopify", dt.date(2020, 1, 6), 2020, 2, 5)]
    found = sales_trends.store_sales_shifts(spark.createDataFrame(rows, CLEAN)).orderBy("store_id", "start_date").collect()
    assert [(r.store_id, r.weeks, r.mean_sales, r.change) for r in found] == [
        (1, 6, 10.0, None), (1, 5, 30.0, pytest.approx(200)), (1, 7, 0.0, -100.0), (2, 1, 5.0, None),
    ]
    assert found[1].start_date == dt.date.fromisocalendar(2019, 16, 1) and found[1].end_date == dt.date.fromisocalendar(2019, 20, 1)


def test_late_purchase_withdraws_alert(spark, tmp_path):
    """The stream stops after each file and resumes with the next one."""
    at = lambda minute: DAY + dt.timedelta(minutes=minute)
    files = [
        [("a", "k1", 12, 1, 3, at(0)), ("a", "k1", 5, 2, 1, at(-5)), ("a", "k1", 5, 2, 2, at(-4)), ("b", "k2", 12, 1, 1, at(10))],
        [("c", "k3", 1, 1, 1, at(40))],
        [("a", "k1", 13, 3, 4, at(30)), ("b", "k2", 13, 3, 2, at(41))],
    ]
    users = spark.createDataFrame([(7, "k1")], USERS)
    alerts = []
    for rows in files:
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/events")
        visits = abandoned_checkouts.checkout_visits(page_activity.read_event_stream(spark, f"{tmp_path}/events"))
        now = page_activity.stream_to_table(spark, visits, ["visit_id"], f"{tmp_path}/table", f"{tmp_path}/checkpoint", "late")
        alerts.append({(r.visit_id, r.user_id, r.cart_products) for r in abandoned_checkouts.abandoned_checkouts(now, users).collect()})
    assert alerts == [set(), {("a", 7, 1), ("b", None, 0)}, {("b", None, 0)}]
