"""Column expressions on small hand-made rows, odd spellings included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casebook.functions import (
    exact_pct,
    minutes_crossed,
    missing_to_null,
    parse_id_list,
    parse_short_date,
    round_half_up,
    strip_suffix,
    trunc_div,
)


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_missing_to_null(spark):
    got = _values(spark, [(None,), ("",), ("  ",), ("null",), ("NULL ",), ("x",)], "s string", missing_to_null(F.col("s")))
    assert got == [None, None, None, None, None, "x"]


def test_parse_id_list(spark):
    rows = [(None,), ("",), ("null",), ("4",), ("1, 5",), ("2,6",), (" 3 ",), ("1, 2, 3",), ("7, 7",), ("a, 2",), (",",)]
    got = _values(spark, rows, "s string", parse_id_list(F.col("s")))
    assert got == [None, None, None, [4], [1, 5], [2, 6], [3], [1, 2, 3], [7, 7], [2], None]


def test_strip_suffix(spark):
    rows = [("20km",), ("23.4 km",), ("23.4",), (" 10 KM ",), ("32 minutes",), ("10minutes",), ("15 minute",), ("25mins",)]
    got = _values(spark, rows, "s string", strip_suffix(F.col("s"), ["km", "minutes", "minute", "mins"]))
    assert got == ["20", "23.4", "23.4", "10", "32", "10", "15", "25"]


def test_parse_short_date(spark):
    rows = [("31/8/20",), ("01/09/18",), ("1/9/49",), ("1/9/50",), ("31/2/20",), ("1/9/2020",), ("x",), (None,)]
    got = _values(spark, rows, "s string", parse_short_date(F.col("s")))
    assert got == [dt.date(2020, 8, 31), dt.date(2018, 9, 1), dt.date(2049, 9, 1), dt.date(1950, 9, 1), None, None, None, None]


def test_trunc_div_truncates_toward_zero(spark):
    rows = [(7, 2), (-7, 2), (7, -2), (-7, -2), (5, 0), (None, 3), (900_000_000_000_000_000, 3)]
    got = _values(spark, rows, "n long, d long", trunc_div(F.col("n"), F.col("d")))
    assert got == [3, -3, -3, 3, None, None, 300_000_000_000_000_000]


def test_round_half_up_is_exact(spark):
    # 1/8 = 0.125 rounds to 0.13 and -1/8 to -0.13; 2/3 gives 66.67 as a percentage.
    rows = [(1, 8), (-1, 8), (2, 3), (1, 0), (5, 200)]
    halves = _values(spark, rows, "n long, d long", round_half_up(F.col("n"), F.col("d"), scale=2, factor=1))
    assert halves == [0.13, -0.13, 0.67, None, 0.03]
    pct = _values(spark, rows, "n long, d long", exact_pct(F.col("n"), F.col("d")))
    assert pct == [12.5, -12.5, 66.67, None, 2.5]


def test_minutes_crossed(spark):
    rows = [(dt.datetime(2021, 1, 1, 10, 0, 59), dt.datetime(2021, 1, 1, 10, 1, 1)),
            (dt.datetime(2021, 1, 1, 10, 0, 0), dt.datetime(2021, 1, 1, 10, 0, 59))]
    got = _values(spark, rows, "a timestamp_ntz, b timestamp_ntz", minutes_crossed(F.col("a"), F.col("b")))
    assert got == [1, 0]
