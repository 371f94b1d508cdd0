"""Every job that has a ``*_SQL`` statement must give the same rows as DuckDB
running that statement over the same Parquet tables."""

from __future__ import annotations

import pytest

from casebook.plans import banking, clickstream, delivery, interests, journeys, subscriptions, weekly_sales
from casebook.streaming import abandoned_checkouts, page_activity
from oracle import assert_same_rows

MODULES = [clickstream, delivery, subscriptions, banking, weekly_sales, interests, journeys, page_activity, abandoned_checkouts]


def _cases():
    cases = []
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                name = attr[len("run_"):]
                sql = getattr(module, f"{name.upper()}_SQL", None)
                if sql is not None:
                    cases.append(pytest.param(getattr(module, attr), sql, id=f"{module.__name__.split('.')[-1]}.{name}"))
    return cases


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_sql(spark, data_dir, dataset, job, sql):
    root = f"{data_dir}/{dataset}"
    assert_same_rows(job(spark, root), sql, root)
