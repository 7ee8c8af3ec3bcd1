"""A fixed-size Bloom filter for pre-filtering a large table before an exact join."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.columns import single_bit_mask

# The filter has at most 2^20 64-bit words, regardless of the number of keys.
WORD_BITS = 20


def apply_bloom_filter(
    rows: DataFrame, hashes: DataFrame, *probes: Column
) -> DataFrame:
    """Keep the ``rows`` where any of the ``probes`` is in ``hashes``, plus some false positives.

    ``hashes`` has one column of 64-bit hashes. Each sets three bits in one word of a Bloom filter,
    and the non-empty words are broadcast. With four million hashes, the false positive rate is
    about 1% per probe. More hashes raise that rate, but there are never false negatives.
    """
    key = F.col("key")
    filter_words = (
        hashes.toDF("key").groupBy(_word_index(key)).agg(F.bit_or(_bits(key)))
    )
    match_conditions, temp_cols = [], []
    for i, probe in enumerate(probes):
        word_col = f"bloom_word_{i}"
        bits_col = f"bloom_bits_{i}"
        probe_mask = _bits(probe)
        rows = rows.join(
            F.broadcast(filter_words.toDF(word_col, bits_col)),
            _word_index(probe) == F.col(word_col),
            "left",
        )
        match_conditions.append(
            F.col(bits_col).bitwiseAND(probe_mask).eqNullSafe(probe_mask)
        )
        temp_cols += [word_col, bits_col]
    return rows.filter(reduce(or_, match_conditions)).drop(*temp_cols)


def _word_index(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 64 - WORD_BITS)


def _bits(hash_value: Column) -> Column:
    first, second, third = (
        single_bit_mask(F.shiftright(hash_value, shift) % 64) for shift in (0, 6, 12)
    )
    return first.bitwiseOR(second).bitwiseOR(third)
