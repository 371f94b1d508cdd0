"""Exact integer arithmetic: truncating division and half-up rounding.

Means of integer measures truncate toward zero, and percentages are rounded
half away from zero on the exact ratio. Both are done in integer or
decimal arithmetic so the answer never depends on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def trunc_div(num: Column, den: Column) -> Column:
    """``num / den`` truncated toward zero, as a long; NULL when ``den`` is 0 or NULL.

    Both sides are taken as 64-bit integers and divided with Spark's
    integral division, which stays in generated code.
    """
    n = num.cast("long")
    d = den.cast("long")
    return F.when(d != 0, F.call_function("div", n, d))


def trunc_mean(col: Column) -> Column:
    """Aggregate: mean of an integer column truncated toward zero (NULLs ignored)."""
    return trunc_div(F.sum(col), F.count(col))


def round_half_up(num: Column, den: Column, scale: int = 2, factor: int = 100, wide: bool = True) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` decimals, as a double.

    ``num`` and ``den`` must be integral. NULL when ``den`` is 0 or NULL.
    With ``wide`` the arithmetic runs on 38-digit decimals, safe for any
    64-bit totals; without it on 64-bit integers, which is several times
    faster and exact while ``2 * factor * 10**scale * num`` fits in 63 bits
    (per-row values of 32-bit columns, for example).
    """
    unit = 10**scale
    kind = _WIDE if wide else "long"
    n = num.cast(kind) * F.lit(factor * unit).cast(kind)
    d = den.cast(kind)
    an = F.abs(n)
    ad = F.abs(d)
    if wide:
        q = (an * 2 + ad - (an * 2 + ad) % (ad * 2)) / (ad * 2)
    else:
        q = F.call_function("div", an * 2 + ad, ad * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(unit)))


def exact_pct(num: Column, den: Column, scale: int = 2) -> Column:
    """Percentage ``100 * num / den`` rounded half away from zero to ``scale`` decimals."""
    return round_half_up(num, den, scale=scale, factor=100)


def ratio_pct(num: Column, den: Column) -> Column:
    """Unrounded percentage ``100 * num / den`` as a double; NULL when ``den`` is 0."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
