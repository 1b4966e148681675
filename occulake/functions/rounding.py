"""Exact rounding, half away from zero.

Reports round means and percentages to a fixed number of decimals. Rounding a
binary double can flip a tie, and averaging doubles depends on summation
order. The helpers here keep the inputs integral (counts, or values scaled to
integer units), sum them exactly and round the exact rational p / q, so the
result does not depend on partitioning or on the engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0, b > 0, exact (the quotient is integral)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def round_ratio(num, den, digits: int = 2, wide: bool = True) -> Column:
    """round(num / den, digits) half away from zero for integral num, den.

    Null when den is null or not positive. ``wide`` does the arithmetic in
    DECIMAL(38, 0) (for sums over many rows); otherwise in BIGINT, which is
    faster per row and exact while |num| * 10**digits stays below 2**52.
    """
    num, den = _c(num), _c(den)
    scale = 10 ** digits
    t = "decimal(38,0)" if wide else "long"
    a = F.abs(num).cast(t) * F.lit(2 * scale).cast(t) + den.cast(t)
    b = den.cast(t) * F.lit(2).cast(t)
    q = _floor_div(a, b)
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))


def units(x, digits: int = 2) -> Column:
    """A value with at most ``digits`` decimals as an exact integer count of units."""
    return F.round(_c(x) * F.lit(10 ** digits)).cast("long")


def round_mean_units(sum_units, count, digits_in: int = 2, digits_out: int = 2) -> Column:
    """round(mean, digits_out) of values given as integer units of 10**-digits_in."""
    return round_ratio(_c(sum_units), _c(count) * F.lit(10 ** digits_in), digits_out)


def round_half_up(x, digits: int) -> Column:
    """Half-away-from-zero rounding of a DOUBLE via its shortest decimal form.

    Used where the value is already a short decimal (a product of rounded
    inputs); exact ratios should use ``round_ratio``.
    """
    return F.round(_c(x).cast("string").cast("decimal(38,12)"), digits).cast("double")
