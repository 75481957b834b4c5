"""Key columns and predicates shared by list and detail fetches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifies a posting's page within a crawl run. URLs must match exactly, including the fragment.
PAGE_KEY = ["run_id", "url"]


def is_successful_fetch() -> Column:
    """Return whether a fetch has HTTP status 200 and non-null HTML."""
    return (
        F.col("http_status").isNotNull()
        & (F.col("http_status") == 200)
        & F.isnotnull("html")
    )
