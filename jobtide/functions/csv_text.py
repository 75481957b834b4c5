"""Strict CSV parsing for potentially malformed files.

Spark's CSV reader assumes one line-ending style per multi-line file and silently closes an open
quote at EOF. Exports mix LF with CRLF and are sometimes truncated, so their records are parsed
here instead. This also preserves the raw text of each malformed record for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_UNQUOTED_TEXT}'


def has_unclosed_quote(record: Column) -> Column:
    """Return whether the record ends inside a quoted field."""
    return record.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def split_fields(record: Column) -> Column:
    """Split a record and unquote its fields. Backslashes and quotes in bare fields are literal."""

    def unquote(field: Column) -> Column:
        pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
        unescaped = F.replace(
            F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_extract(field, pattern, 2)
        return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
            field
        )

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(fields, unquote)
