"""A Bloom filter for pre-filtering rows against a large key set without a shuffle.

The filter sets one bit per key hash. It is capped at about a million words, so it can be broadcast
even when the keys cannot. The false positive rate is about 6% with four million bits set, so an
exact check must follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIEVE_WORDS = 1 << 20


def build_bloom_filter(df: DataFrame, key: Column | str) -> DataFrame:
    """Build a Bloom filter containing every key in `df`."""
    word_index, bit_mask = _bit_position(key)
    return df.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))


def apply_bloom_filter(
    df: DataFrame, key: Column | str, bloom_df: DataFrame, passing: bool = True
) -> DataFrame:
    """Return rows whose key may be in the filter, or all other rows if `passing` is false.

    `key` must have the same data type as the key used to build the filter.
    """
    word_index, bit_mask = _bit_position(key)
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(
        F.broadcast(bloom_df), might_contain, "left_semi" if passing else "left_anti"
    )


def _bit_position(key: Column | str) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return F.shiftrightunsigned(key_hash, 6) % SIEVE_WORDS, bit_mask
