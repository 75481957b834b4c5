"""Word shingling, MinHash signatures, and approximate and exact Jaccard similarity checks."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobtide.llm.arrays import (
    sizes_to_offsets,
    get_string_buffers,
    matrix_to_lists,
    splitmix64,
    sorted_distinct,
)
from jobtide.llm.words import split_words

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
)

# Maximum false negative rate of signature verification for a pair at the similarity threshold.
_VERIFICATION_RISK = 1e-7


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and LSH banding parameters for candidate generation.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle set holds a text's distinct
    shingles as 64-bit hashes; a text shorter than one shingle uses its whole word sequence. A pair
    with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``: by
    default 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        # Zero-pad each text so that shingles don't cross into the next one.
        padding = self.shingle_words - 1
        word_counts = np.bincount(words.rows, minlength=len(texts))
        offsets = sizes_to_offsets(word_counts + padding)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        padded[np.arange(len(words.codes)) + words.rows * padding] = hashes[words.codes]
        shingles = padded[: offsets[-1]]
        for shift in range(1, self.shingle_words):
            shingles = splitmix64(shingles) + padded[shift : offsets[-1] + shift]

        sizes = np.where(word_counts, np.maximum(word_counts - padding, 1), 0)
        return [
            sorted_distinct(shingles[start : start + size])
            for start, size in zip(offsets, sizes)
        ]

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of MinHash values per set using multiply-add-shift universal hashing."""
        sizes = np.array([len(shingles) for shingles in sets])
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        keys = splitmix64(np.concatenate(sets)) >> 32
        num_hashes = self.bands * self.band_size
        hash_params = np.random.default_rng(self.seed).integers(
            2**64, size=(num_hashes, 2), dtype=np.uint64
        )
        min_hashes = np.empty((num_hashes, len(starts)), np.uint64)
        hashed = np.empty_like(keys)
        for (factor, addend), row in zip(hash_params, min_hashes):
            np.multiply(keys, factor, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(sets), num_hashes), np.uint64)
        signatures[sizes > 0] = min_hashes.T >> 32
        return signatures

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, set digest, 8-bit MinHash values and LSH band keys."""
        sets = self.shingle_sets(texts)
        signatures = self._minima(sets)
        band_keys = np.arange(self.bands, dtype=np.uint64)
        for offset in range(self.band_size):
            band_keys = splitmix64(band_keys) + signatures[:, offset :: self.band_size]
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in sets]),
            "digest": pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            "signature": pa.array(
                [row.tobytes() for row in signatures.astype(np.uint8)]
            ),
            "bands": matrix_to_lists(band_keys.view(np.int64)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def least_agreement(self) -> int:
        """Return how many MinHash values must match, using the binomial tail at the threshold."""
        num_hashes = self.bands * self.band_size
        match_prob = Fraction(str(self.threshold))
        cdf = accumulate(
            math.comb(num_hashes, k)
            * match_prob**k
            * (1 - match_prob) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        )
        return sum(probability <= _VERIFICATION_RISK for probability in cdf)

    def compare_sets(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks whether exact Jaccard similarity meets the threshold."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        _, codes, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # Only shingles found in two or more texts can be in an intersection. Map the rest to 0.
        bit_positions = (np.cumsum(doc_freqs > 1) * (doc_freqs > 1))[codes]
        num_bits = 64 * math.ceil(bit_positions.max(initial=1) / 64)
        bitsets = np.empty((len(sets), num_bits // 64), np.uint64)
        for row, (start, stop) in zip(bitsets, pairwise(sizes_to_offsets(sizes))):
            mask = np.zeros(num_bits + 1, dtype=bool)
            mask[bit_positions[start:stop]] = True
            row[:] = np.packbits(mask[1:]).view(np.uint64)
        threshold = Fraction(self.threshold).limit_denominator(10**6)

        def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            intersection = np.bitwise_count(bitsets[candidates] & bitsets[index]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[candidates] + sizes[index] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        return is_similar


def compare_signatures(
    signatures: pa.Array, least_agreement: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a predicate that selects pairs with enough matching hashes for an exact comparison."""
    min_hashes = get_string_buffers(signatures)[0].reshape(len(signatures), -1)
    return (
        lambda index, candidates: (min_hashes[candidates] == min_hashes[index]).sum(
            axis=1
        )
        >= least_agreement
    )
