"""Backfill missing labels on stored postings from their text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.keywords import KeywordClassifier


def backfill_labels(job_posting: DataFrame, classifier: KeywordClassifier) -> DataFrame:
    """Fill null employment types from the title and null cities from the address.

    Existing values are preserved. ``employment_filled`` and ``city_filled`` flag backfilled values.
    """
    address = F.col("location_detail")
    classified = job_posting.withColumns(
        {
            "new_type": F.when(
                F.isnull("employment_type"),
                classifier.label("employment", F.col("position_name")),
            ),
            "new_city": F.when(
                F.isnull("city") & (address != ""), classifier.label("city", address)
            ),
        }
    )
    return classified.withColumns(
        {
            "employment_type": F.coalesce("employment_type", "new_type"),
            "city": F.coalesce("city", "new_city"),
            "employment_filled": F.isnotnull("new_type"),
            "city_filled": F.isnotnull("new_city"),
        }
    ).drop("new_type", "new_city")
