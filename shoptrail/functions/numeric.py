"""Exact decimal rounding of ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(numerator: Column | str, denominator: Column | str, places: int, scale: int = 1) -> Column:
    """``scale * a / b`` rounded half up to ``places`` decimals, as DOUBLE; NULL when b is 0 or NULL.

    Rounds the exact quotient with integer arithmetic in DECIMAL(38, 0):
    ``floor((2 * scale * 10^places * a + b) / (2 * b)) / 10^places``. Floating
    point ``round(a / b, p)`` misrounds some exact halves such as 57/800.
    """
    a = F.col(numerator) if isinstance(numerator, str) else numerator
    b = F.col(denominator) if isinstance(denominator, str) else denominator
    factor = scale * 10**places
    da = a.cast("decimal(38,0)")
    db = b.cast("decimal(38,0)")
    twice = F.lit(2 * factor).cast("decimal(38,0)")
    num = da * twice + db
    den = db * F.lit(2).cast("decimal(38,0)")
    # (num - num mod den) / den is an exact integer, so no decimal rounding step
    # can push a quotient just below an integer up to it.
    q = (num - F.pmod(num, den)) / den
    return F.when(b != 0, q.cast("double") / F.lit(float(10**places)))


def half_even_quotient(numerator: Column | str, denominator: Column | str) -> Column:
    """``a / b`` rounded half to even to a whole number, exactly, as BIGINT (b > 0)."""
    a = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("decimal(38,0)")
    b = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("decimal(38,0)")
    r = F.pmod(a, b)
    q = ((a - r) / b).cast("bigint")
    twice_r = r * F.lit(2).cast("decimal(38,0)")
    return (
        F.when(twice_r > b, q + 1)
        .when((twice_r == b) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
