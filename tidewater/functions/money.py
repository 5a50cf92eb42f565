"""Exact money arithmetic.

Amounts are decimals with two places.  Means are derived from the exact sum
and count and rounded once, half away from zero, to the requested scale.
Spark's ``avg`` first rounds an intermediate quotient, which can carry a
result across a half in groups of tens of thousands of rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
MEAN_TYPE = "decimal(22,6)"
WHOLE_TYPE = "decimal(38,0)"
_INT = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    """Quotient of two non-negative integral decimals, rounded down, exactly."""
    return ((a - a % b) / b).cast(_INT)


def mean_half_away(total: Column, count: Column, scale: int, out_type: str) -> Column:
    """``total / count`` rounded to ``scale`` places, half away from zero.

    ``total`` is a decimal with at most two places and ``count`` the number
    of amounts in it; the result is NULL when ``count`` is zero or NULL.
    In units of ``10**-scale`` the rounded mean is
    ``(2 * |cents| * 10**scale + 100 * n) div (200 * n)``, signed like the total.
    """
    cents = (total * F.lit(100)).cast(_INT)
    num = (F.abs(cents) * F.lit(10 ** scale).cast(_INT)).cast(_INT)
    den = (count.cast(_INT) * F.lit(100).cast(_INT)).cast(_INT)
    units = _int_div((num * 2 + den).cast(_INT), (den * 2).cast(_INT))
    signed = F.when(cents < 0, -units).otherwise(units)
    if scale:
        value = signed * F.lit(Decimal(1).scaleb(-scale))
    else:
        value = signed
    return F.when(count > 0, value.cast(out_type))


def whole(value: Column) -> Column:
    """Round a decimal to a whole number, half away from zero."""
    return value.cast(WHOLE_TYPE)
