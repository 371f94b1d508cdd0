"""DuckDB SQL fragments used by the ``*_SQL`` checks of the jobs."""

from __future__ import annotations


def pct_sql(num: str, den: str, scale: int = 2) -> str:
    """DuckDB text for 100*num/den rounded half away from zero, exact for integers."""
    unit = 10**scale
    n = f"(CAST({num} AS HUGEINT) * {100 * unit})"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / {float(unit)} END)"
    )


def trunc_div_sql(num: str, den: str) -> str:
    """DuckDB text for num/den truncated toward zero, NULL when den is 0 or NULL."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * (abs({n}) // abs({d})) AS BIGINT) END)"
