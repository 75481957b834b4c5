"""Prune rows with no matching join key before the shuffle, using a Bloom filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the Bloom filter, which bounds the broadcast size.
_BLOOM_FILTER_WORDS = 1 << 19


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, join_key: str
) -> DataFrame:
    """Return rows of ``probe_df`` whose ``join_key`` is in ``build_df``, plus a few false positives.

    Each key sets two bits in one word of a Bloom filter. Beyond roughly ten million keys the
    filter saturates and the false positive rate rises, leaving the downstream join to drop them.
    """
    key_hash = F.xxhash64(join_key)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS)).alias("_word")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (40, 50)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = build_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined = probe_df.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return joined.filter(F.col("_bits").bitwiseAND(mask) == mask).select(
        *probe_df.columns
    )
