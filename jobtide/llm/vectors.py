"""Column expressions over embeddings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component.

    The result is null unless the scaled vector is finite and its squared norm fits in 64 bits,
    which ensures that inner products can't overflow.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return F.when(squared_norm < 2.0**63, F.transform(scaled, lambda x: F.floor(x)))
