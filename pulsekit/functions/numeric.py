"""Exact rounding of ratios of integers.

Means and shares are rounded from exact integer sums, never from a double
that already carries a binary rounding error, so a tie such as 72.05 rounds
up as written. Arithmetic runs in decimal(38,0), so sums beyond 64 bits do
not overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def floor_div(n: Column, d: Column) -> Column:
    """floor(n / d) for non-negative integral n and positive integral d.

    Decimal division rounds its quotient to a fixed scale, so the floor of
    it can be one too high or too low; the two corrections make it exact.
    """
    n = _dec(n)
    d = _dec(d)
    q = _dec(F.floor(n / d))
    q = F.when(q * d > n, q - 1).otherwise(q)
    return F.when((q + 1) * d <= n, q + 1).otherwise(q)


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half away from zero to `digits` decimals, as double.

    Both inputs are integral. Null when den is 0 or either input is null.
    """
    scale = 10 ** digits
    n = F.abs(_dec(num)) * F.lit(scale)
    d = F.abs(_dec(den))
    magnitude = floor_div(n * 2 + d, d * 2)
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (magnitude * sign).cast("double") / F.lit(float(scale))
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(value)


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double half to even, as banker's rounding of its decimal text."""
    return F.bround(c, digits)


def half_even_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half to even at `digits` decimals, as double; exact for integral num, den > 0."""
    scale = 10 ** digits
    a = F.abs(_dec(num)) * F.lit(scale)
    d = _dec(den)
    q = floor_div(a, d)
    r = a - q * d
    up = (r * 2 > d) | ((r * 2 == d) & (q % 2 == 1))
    q = F.when(up, q + 1).otherwise(q)
    sign = F.when(num < 0, F.lit(-1)).otherwise(F.lit(1))
    return (q * sign).cast("double") / F.lit(float(scale))
