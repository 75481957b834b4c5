"""Tokenize a batch of texts into words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Dictionary-encoded words in order, each with a ``vocabulary`` index and source row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(tokens).to_numpy()
    )
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Words(encoded.dictionary, codes[is_word], row_indices[is_word])
