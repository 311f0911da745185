"""Guarded ratios and exact rounding.

ANSI mode makes a division by zero an error, so every ratio states its
zero-denominator value.  Percentages are rounded half up in integer arithmetic
from the exact ratio, never from a binary double (23 / 160 * 100 is 14.375, and
a double rounds it down to 14.37).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den as double; 0 when den is 0, NULL when num is NULL otherwise."""
    n, d = to_double(num), to_double(den)
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d)


def half_up_pct(num: Column | str, den: Column | str, decimals: int) -> Column:
    """num / den * 100 rounded half up to ``decimals`` places; NULL when den is 0.

    Computed as ((200 * p * num + den) div (2 * den)) / p with p = 10^decimals in
    whole numbers, which is exact for counts up to 10^15 / p.
    """
    p = 10**decimals
    n, d = _col(num).cast("long"), _col(den).cast("long")
    whole, part = F.lit(200 * p) * n + d, F.lit(2) * d
    scaled = (whole - whole % part).cast("double") / part.cast("double")
    return F.when(d != 0, scaled / F.lit(float(p)))
