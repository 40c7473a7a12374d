"""Exact rounding helpers.

Spark's decimal division keeps a bounded number of fractional digits, so rounding a
quotient to two places after the division can round twice. These helpers instead
work on integers: both operands are scaled to whole numbers and the rounded result
comes from one exact integral division, rounding half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _whole(c: Column, scale: int) -> Column:
    """``c * 10**scale`` as an exact ``decimal(38,0)`` (``c`` must have at most ``scale`` decimals)."""
    if scale == 0:
        return c.cast("decimal(38,0)")
    return (c.cast("decimal(38,6)") * F.lit(10**scale)).cast("decimal(38,0)")


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative whole decimals."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, *, factor: int = 1, digits: int = 2, scale: int = 0) -> Column:
    """``round(num * factor / den, digits)`` computed exactly, half away from zero.

    ``num`` and ``den`` are exact numbers (integers, or decimals with at most ``scale``
    fractional digits). Returns ``decimal(38, digits)``; NULL when either side is NULL
    or ``den`` is zero.
    """
    n = _whole(num, scale)
    d = _whole(den, scale)
    an, ad = F.abs(n), F.abs(d)
    mult = factor * 10**digits
    units = _int_div(an * F.lit(2 * mult) + ad, ad * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (units != 0), -units).otherwise(units)
    value = (signed / F.lit(10**digits)).cast(f"decimal(38,{digits})")
    return F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None).cast(f"decimal(38,{digits})")).otherwise(value)


def pct(part: Column, whole: Column, *, scale: int = 0) -> Column:
    """Percentage ``part / whole * 100`` to two places, half away from zero; NULL when ``whole`` is 0."""
    return round_ratio(part, whole, factor=100, digits=2, scale=scale)
