"""Bloom filters that avoid shuffling rows with no possible join match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column

# Maximum number of 64-bit words (one per row) in a filter, regardless of id count, so it is safe to broadcast.
FILTER_WORDS = 2**19


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the integer column `key`.

    The false positive rate grows with the number of ids, but there are no false negatives.
    """
    word_index, bitmask = _bloom_position(key)
    return df.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))


def split_by_bloom_filter(
    df: DataFrame, key: str, bloom_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` might be in the Bloom filter and rows whose `key` definitely is not.

    `bloom_df` comes from `build_bloom_filter`. Each output reads `df` separately.
    """
    word_index, bitmask = _bloom_position(key)
    probed = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    return probed.filter(might_match).drop(*bloom_df.columns), probed.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def _bloom_position(key: str) -> tuple[Column, Column]:
    """Return an id's word index and the mask of its two bits. `shiftleft` takes the shift amount modulo 64."""
    id_col = as_column(key).try_cast("bigint")
    one = F.lit(1).cast("bigint")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.hash(id_col, F.lit(seed)))
        for seed in range(2)
    )
    return F.pmod(F.xxhash64(id_col), F.lit(FILTER_WORDS)), first_bit.bitwiseOR(
        second_bit
    )
