"""Helpers to evaluate an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches, so an
    expensive value used there would otherwise be recomputed for every reference and element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def pushdown_barrier(*columns: Column) -> Column:
    """Project ``columns`` through a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It does not do this for generator output, even from a single-row generator.
    """
    return F.inline(F.array(F.struct(*columns)))
