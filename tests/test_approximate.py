"""Approximate jobs: every answer must lie within its stated error bound."""

from __future__ import annotations

import math

import duckdb
import pytest

from casebook.plans import banking, clickstream


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_amount_quantiles_within_rank_bound(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    got = {r["txn_type"]: r for r in banking.run_approx_transaction_amount_quantiles(spark, root).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT txn_type, list(txn_amount ORDER BY txn_amount) FROM read_parquet('{root}/customer_transactions.parquet') "
        "WHERE txn_amount IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {t for t, _ in rows}
    for txn_type, values in rows:
        n = len(values)
        for column, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(q * n)
            reported = got[txn_type][column]
            positions = [i + 1 for i, v in enumerate(values) if v == reported]
            assert positions, f"{reported} is not an amount of {txn_type}"
            assert min(abs(r - target) for r in positions) <= 0.01 * n


def test_approx_visits_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {r["month"]: r["approx_unique_visits"] for r in clickstream.run_approx_visits_by_month(spark, root).collect()}
    exact = {r["month"]: r["unique_visits"] for r in clickstream.run_visits_by_month(spark, root).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= max(3, 0.05 * n)
