"""Rounded ratios of counts.

Each ratio is a single division of two exact integers, so the result does not depend on
partitioning and an exact half always rounds away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(dividend: Column | str, divisor: Column | str, digits: int = 1) -> Column:
    """Return the rounded quotient, or null if the divisor is zero."""
    return F.round(F.try_divide(dividend, divisor), digits)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal, or null if ``total`` is zero."""
    return ratio(F.try_multiply(part, F.lit(100).cast("bigint")), total)
