"""Exact rounding of money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What text must match in full to be a number.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even, as ``rint`` does."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def to_cents(col: Column | str) -> Column:
    """A money amount with two decimals as a whole number of cents."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100.0)).cast("bigint")


def cents_mean_rounded(sum_cents: Column | str, n: Column | str) -> Column:
    """``sum_cents / n`` rounded to the nearest cent, halves to even, in units.

    Integer arithmetic only, so ties are recognised exactly; NULL when n = 0.
    """
    s = F.col(sum_cents) if isinstance(sum_cents, str) else sum_cents
    k = F.col(n) if isinstance(n, str) else n
    truncated = F.call_function("div", s, k)
    q = F.when(s - truncated * k < 0, truncated - F.lit(1)).otherwise(truncated)
    r = s - q * k
    twice = r * F.lit(2)
    up = (twice > k) | ((twice == k) & (F.pmod(q, F.lit(2)) == 1))
    cents = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(k > 0, cents.cast("double") / F.lit(100.0))
