"""Parse ``label: value`` lines from posting text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import trim

OPTIONAL_WHITESPACE = r"\p{IsWhite_Space}*+"
MIN_VALUE_LENGTH = 4
MAX_VALUE_LENGTH = 120


def extract_labelled_value(text: Column | str, labels: Sequence[str]) -> Column:
    """Extract the first valid value, trying ``labels`` (regular expressions) in order.

    Only a label's first occurrence followed by an ASCII or full-width colon is checked. Its value
    is the rest of the line, or the next non-blank line if the line ends at the colon. Values under
    four code points are treated as placeholders (e.g. "협의") and fall through to the next
    label. The result is truncated to 120 code points, or null if no label has a valid value.
    """
    candidates = (
        trim(
            F.regexp_extract(
                text,
                rf"{label}{OPTIONAL_WHITESPACE}[:：]{OPTIONAL_WHITESPACE}([^\n]*)",
                1,
            )
        )
        for label in labels
    )
    return F.coalesce(
        *(
            F.when(
                F.length(value) >= MIN_VALUE_LENGTH,
                F.substring(value, 1, MAX_VALUE_LENGTH),
            )
            for value in candidates
        )
    )
