"""Detect and redact credentials in documents.

The index is partitioned by document, as in code search engines: each task indexes its own slice
of texts, so nothing is shuffled. A rule's pattern runs only on the texts that its trigram query
selects; a rule without required trigrams selects all of them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.tasks import map_text, get_temp_column_name
from jobtide.llm.trigrams import TrigramIndex, build_query


class Rule(NamedTuple):
    """A regex rule that detects one kind of secret.

    The secret is capture group ``group`` of each leftmost, non-overlapping match, and must have at
    least ``min_length`` characters. The reported span covers that group, or the entire match if
    ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


class Span(NamedTuple):
    """A secret's location as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Published token and key formats, and credentials in URLs and headers.
FORMAT_RULES = (
    Rule("github", r"\b(?:gh[pousr]_|github_pat_)\w{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer ([\w.~+/-]{20,}=*)", group=1),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]+-----",
    ),
)

RULES = BASE_RULES + FORMAT_RULES

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._searches = [
            (rule, re.compile(rule.pattern, re.ASCII), build_query(rule.pattern))
            for rule in rules
        ]
        self._trigrams = set().union(
            *(query.trigrams() for _, _, query in self._searches)
        )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        index = TrigramIndex(texts, self._trigrams)
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for rule, pattern, query in self._searches:
            span_group = 0 if rule.whole_match else rule.group
            for row in index.search(query).tolist():
                spans_by_row[row] += [
                    Span(rule.kind, *match.span(span_group))
                    for match in pattern.finditer(texts[row].as_py())
                    if match.end(rule.group) - match.start(rule.group)
                    >= rule.min_length
                ]
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each match in ``text``.

    Spans are ordered by start and then by rule, and spans from different rules may overlap.
    Character classes and case folding are ASCII-only. Null or empty text has no spans. All rows
    are preserved.
    """
    scanner = _Scanner(rules)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), pa.list_(_SPAN_TYPE))

    spans = map_text(
        documents, scan, "array<struct<kind: string, start: int, end: int>>"
    )
    return documents.withColumn("secrets", spans)


def _redact(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start > offset or not parts:
            parts.append(text[offset : span.start])
        offset = max(offset, span.end)
    return placeholder.join([*parts, text[offset:]])


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets in ``text`` with ``placeholder``.

    All rows are preserved, and those without secrets (including null texts) are unchanged. For
    redacted rows, ``length_column`` is set to the new length in code points.
    """
    scanner = _Scanner(rules)

    def redact(texts: pa.Array) -> pa.Array:
        redacted = (
            _redact(text.as_py(), spans, placeholder) if spans else None
            for text, spans in zip(texts, scanner.scan(texts))
        )
        return pa.array(redacted, pa.string())

    temp_column = get_temp_column_name(documents)
    scanned = documents.withColumn(temp_column, map_text(documents, redact, "string"))
    if length_column:
        scanned = scanned.withColumn(
            length_column, F.coalesce(F.length(temp_column), length_column)
        )
    return scanned.withColumn("text", F.coalesce(temp_column, "text")).drop(temp_column)
