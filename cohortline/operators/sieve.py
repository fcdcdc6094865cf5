"""Bloom filtering that drops non-matching rows before a shuffle join, using only built-in functions.

The filter is a blocked Bloom filter stored as a table: each inserted hash sets two bits in one 64-bit word. It has
at most 2 ** 20 rows of two longs, so it can be broadcast regardless of how many hashes it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELL_BITS = 20

# The number of inserted hashes at which the false positive rate reaches about 40%.
CAPACITY = 32 << _CELL_BITS


def apply_bloom_filter(
    df: DataFrame, digest: Column, build_digests: DataFrame
) -> DataFrame:
    """Return rows whose `digest` is null or in the single-column `build_digests`, plus some false positives.

    Digests are longs whose upper 32 bits are a hash. The false positive rate is about 1% at three million digests;
    with many more, the filter saturates and passes every row. It must therefore be followed by an exact join.
    """
    return separate(df, digest, build_digests)[0]


def separate(
    df: DataFrame, digest: Column, build_digests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that pass `apply_bloom_filter` and the rest, which are definite non-matches."""
    bloom_filter = build_digests.groupBy(
        _bloom_word_index(build_digests[0]).alias("sieve_cell")
    ).agg(F.bit_or(_bloom_bit_mask(build_digests[0])).alias("sieve_bits"))
    word_index = bloom_filter["sieve_cell"]
    word_bits = bloom_filter["sieve_bits"]
    might_match = digest.isNull() | (
        _bloom_bit_mask(digest).bitwiseAND(F.bitwise_not(word_bits)) == 0
    )
    probed = df.join(
        F.broadcast(bloom_filter), _bloom_word_index(digest) == word_index, "left"
    )
    return probed.filter(might_match).drop(word_index, word_bits), probed.filter(
        ~might_match.eqNullSafe(True)
    ).drop(word_index, word_bits)


def _bloom_word_index(digest: Column) -> Column:
    return F.shiftrightunsigned(digest, 64 - _CELL_BITS)


def _bloom_bit_mask(digest: Column) -> Column:
    bit_positions = (
        F.shiftright(digest, 64 - _CELL_BITS - offset).bitwiseAND(63).cast("int")
        for offset in (6, 12)
    )
    first_mask, second_mask = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return first_mask.bitwiseOR(second_mask)
