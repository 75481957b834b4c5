"""Trigram indexing of texts, and conversion of regular expressions to Boolean trigram queries.

The conversion follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are
taken from UTF-8 bytes with A-Z lowercased, so one index also supports ASCII case-insensitive
patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobtide.llm.arrays import get_string_buffers, sorted_distinct

# Stop concatenating exact-match sets when the result would have more strings than this.
_MAX_STRINGS = 32


class Query(NamedTuple):
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset[bytes | Query]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams in the query and its subqueries."""
        nested = (
            term.trigrams() if isinstance(term, Query) else {term}
            for term in self.terms
        )
        return set().union(*nested)


MATCH_ALL = Query(True, frozenset())


def _all_of(terms: Iterable[bytes | Query]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _as_query(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_element(opcode: object, value: object) -> set[bytes] | Query:
    """Return an element's exact-match set if it is small, or else a query all matches satisfy."""
    match opcode, value:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
        case syntax.IN, members if all(
            member is syntax.LITERAL for member, _ in members
        ):
            return set().union(*(_analyse_element(*member) for member in members))
        case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _analyse(body)
        case syntax.BRANCH, (_, bodies):
            branches = [_analyse(body) for body in bodies]
            if any(isinstance(branch, Query) for branch in branches):
                return _any_of(map(_as_query, branches))
            return set().union(*branches)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_n,
            max_n,
            body,
        ):
            if min_n:
                return _as_query(_analyse(list(body) * min(min_n, 3)))
            if max_n == 1 and isinstance(body_matches := _analyse(body), set):
                return body_matches | {b""}
    return MATCH_ALL


def _analyse(sequence: Iterable[tuple]) -> set[bytes] | Query:
    """Concatenate adjacent exact-match sets while they stay small, or else AND their queries."""
    conjuncts, strings = [], {b""}
    for element in sequence:
        match_info = _analyse_element(*element)
        if isinstance(match_info, Query):
            conjuncts, strings = [*conjuncts, strings, match_info], {b""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            conjuncts, strings = [*conjuncts, strings], match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return _all_of(map(_as_query, [*conjuncts, strings])) if conjuncts else strings


def build_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches ``pattern`` under ``re.ASCII``."""
    return _as_query(_analyse(_parser.parse(pattern, re.ASCII)))


class TrigramIndex:
    """Inverted index from each given trigram to the sorted row indices of texts containing it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        self._all_rows = np.arange(len(texts))
        data, offsets = get_string_buffers(pc.ascii_lower(texts))
        trigrams = sorted(trigrams)
        codes = np.array([int.from_bytes(trigram) for trigram in trigrams], np.int64)

        # Filter on the two-byte prefix to rule out most positions before building full trigrams.
        is_prefix = np.zeros(1 << 16, dtype=bool)
        is_prefix[codes >> 8] = True
        bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        starts = np.flatnonzero(is_prefix[bigrams])
        candidates = bigrams[starts].astype(np.int64) << 8 | data[starts + 2]
        rows = np.searchsorted(offsets, starts, side="right") - 1
        entries = sorted_distinct(
            (candidates << 32 | rows)[starts + 3 <= offsets[rows + 1]]
        )

        bounds = np.searchsorted(entries >> 32, np.column_stack([codes, codes + 1]))
        posting_lists = (entries[start:stop] & 0xFFFFFFFF for start, stop in bounds)
        self._postings = dict(zip(trigrams, posting_lists))

    def search(self, query: bytes | Query) -> np.ndarray:
        """Return the rows that satisfy a query, using intersections and unions of posting lists."""
        if isinstance(query, bytes):
            return self._postings[query]
        if not query.needs_all:
            return reduce(np.union1d, map(self.search, query.terms))
        rows = self._all_rows
        for term in query.terms:
            if len(rows):
                rows = np.intersect1d(rows, self.search(term), assume_unique=True)
        return rows
