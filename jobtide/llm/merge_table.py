"""Byte pair encoding (BPE) of a single word by dynamic programming over its prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. Each prefix of a word therefore has one possible last token: the one that ends
there and is compatible with the last token of the preceding prefix (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Encoding time is linear in the word length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from functools import lru_cache

import ahocorasick

_NO_MERGE = sys.maxsize
_PAIR_CACHE_SIZE = 1 << 17


class MergeTable:
    """BPE merge rules with token ids in creation order: base symbols first, then one per merge.

    Symbol ``n`` is represented by ``chr(n)``. Each merge is a pair of earlier token ids.
    """

    def __init__(self, num_symbols: int, merges: Iterable[tuple[int, int]]):
        self._symbols = num_symbols
        self._parts: list[tuple[int, int]] = [
            (symbol, symbol) for symbol in range(num_symbols)
        ]
        self._merged: dict[tuple[int, int], int] = {}
        vocabulary = {symbol: chr(symbol) for symbol in range(num_symbols)}
        for token, (left, right) in enumerate(merges, num_symbols):
            self._parts.append((left, right))
            # A merge is unreachable if an earlier one always combines its halves differently.
            if (
                left in vocabulary
                and right in vocabulary
                and self._stay_apart(left, right)
            ):
                self._merged[left, right] = token
                vocabulary[token] = vocabulary[left] + vocabulary[right]

        self._automaton = ahocorasick.Automaton()
        for token, token_text in vocabulary.items():
            self._automaton.add_word(token_text, (token, len(token_text)))
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to those same two tokens.

        Their merges are undone in reverse order. The pair at the boundary must never have a merge
        that precedes the one just undone. Ties are resolved in favour of the leftmost merge.
        """
        rank_limit = _NO_MERGE
        while self._merged.get((left, right), _NO_MERGE) >= rank_limit:
            if left < self._symbols and right < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def encode(self, word: str) -> Sequence[int]:
        """Encode a string of base symbols as token ids."""
        is_compatible = self._compatible
        # Each prefix's last token and its length, which is a backpointer to the preceding prefix.
        last_tokens: list[tuple[int, int]] = []
        prefix_end = -1
        for end, match in self._automaton.iter(word):
            if end > prefix_end:
                token, length = match
                if length > end or is_compatible(last_tokens[end - length][0], token):
                    last_tokens.append(match)
                    prefix_end = end

        tokens = []
        while prefix_end >= 0:
            token, length = last_tokens[prefix_end]
            tokens.append(token)
            prefix_end -= length
        return tokens[::-1]
