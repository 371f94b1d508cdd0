"""Table operators against brute-force answers on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from casebook.operators import attribute_intervals, exact_percentiles, keep_top_ties, top_k
from casebook.sources import write_table


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(7)
    rows = [(g, rng.randint(0, 40)) for g in range(4) for _ in range(rng.randint(1, 60))]
    rows += [(4, None), (5, 3)]  # a group with no values and a group with one value
    df = spark.createDataFrame(rows, "g int, v int")
    probs = {"p50": 0.5, "p80": 0.8, "p95": 0.95}
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    assert 4 not in got
    for g in {r[0] for r in rows if r[1] is not None}:
        values = np.array([v for k, v in rows if k == g and v is not None], dtype=float)
        for name, p in probs.items():
            assert abs(got[g][name] - np.quantile(values, p)) < 1e-9


def test_exact_percentiles_without_keys(spark):
    values = [5, 1, 1, 9, 3, 3, 3, 10]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    row = exact_percentiles(df, [], "v", {"p25": 0.25, "p75": 0.75}).collect()[0]
    assert row["p25"] == np.quantile(values, 0.25)
    assert row["p75"] == np.quantile(values, 0.75)


def test_keep_top_ties(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 3), (1, "c", 1), (2, "a", 5)], "k int, item string, n int")
    got = sorted(tuple(r) for r in keep_top_ties(df, ["k"], "n").collect())
    assert got == [(1, "a", 3), (1, "b", 3), (2, "a", 5)]
    overall = sorted(tuple(r) for r in keep_top_ties(df, [], "n").collect())
    assert overall == [(2, "a", 5)]


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 9), ("d", 1)], "name string, n int")
    assert [r["name"] for r in top_k(df, "n", 3, ["name"]).collect()] == ["c", "a", "b"]


def test_percentiles_of_many_values_without_shuffle_reuse(spark):
    rows = spark.range(240_000).selectExpr("nullif(id % 2, 0) AS g", "(id * 7919) % 1000003 - 400000 AS v")
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.g: (r.p10, r.p50) for r in exact_percentiles(rows, ["g"], "v", {"p10": 0.1, "p50": 0.5}).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    want = {r.g: tuple(r.p) for r in rows.groupBy("g").agg(F.percentile("v", F.array(F.lit(0.1), F.lit(0.5))).alias("p")).collect()}
    assert set(got) == {None, 1}
    assert all(np.allclose(got[g], want[g]) for g in want)


def test_open_ended_intervals(spark):
    t = dt.datetime
    events = spark.createDataFrame([(1, t(2021, 1, 1)), (2, t(2021, 3, 1))], "e int, ts timestamp_ntz")
    rows = [(10, t(1, 1, 1), t(9999, 12, 31)), (11, t(2021, 2, 1), t(9999, 12, 31)), (12, t(2022, 1, 1), t(9999, 12, 31))]
    intervals = spark.createDataFrame(rows, "i int, s timestamp_ntz, x timestamp_ntz")
    got = attribute_intervals(events, intervals, "ts", "s", "x")
    assert sorted((r.e, r.i) for r in got.collect()) == [(1, 10), (2, 10), (2, 11)]


def test_interval_attribution_equals_brute_force(spark):
    t = dt.datetime
    events = spark.createDataFrame(
        [(1, t(2021, 1, 1, 12)), (2, t(2021, 1, 5, 0)), (3, t(2021, 1, 9, 12)), (4, None), (5, t(2021, 2, 1))],
        "e int, ts timestamp_ntz",
    )
    # Two overlapping intervals, one shared boundary instant, and a gap.
    intervals = spark.createDataFrame(
        [(10, t(2021, 1, 1), t(2021, 1, 5, 0)), (11, t(2021, 1, 5, 0), t(2021, 1, 10)), (12, t(2021, 1, 9), t(2021, 1, 9, 23))],
        "i int, s timestamp_ntz, x timestamp_ntz",
    )
    brute = sorted(
        (e, i)
        for e, ts in [(r.e, r.ts) for r in events.collect()]
        for i in ([r.i for r in intervals.collect() if ts is not None and r.s <= ts <= r.x] or [None])
    )
    got = attribute_intervals(events, intervals, "ts", "s", "x")
    assert sorted((r.e, r.i) for r in got.collect()) == brute
    assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()


def test_stored_tables_keep_names_with_dots(spark):
    stored = write_table(spark.createDataFrame([(1, 2)], "id int, `a.b` int"), "dotted")
    assert stored.columns == ["id", "a.b"] and [tuple(r) for r in stored.collect()] == [(1, 2)]
