"""Prefilter rows with a Bloom filter before a shuffle.

The filter is a table of 64-bit words, and each key sets a few bits in one word. It is built with an aggregation and
probed with a broadcast join in a single query plan. Only non-zero words are stored, so the table is tiny for small key
sets and never exceeds `WORDS` rows. The false positive rate climbs beyond about ten keys per word.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20

_BITS_PER_KEY = 5


def possibly_among(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], words: int = WORDS
) -> DataFrame:
    """Return all rows whose keys occur in `others` (null-safe), plus a small fraction of false positives."""
    return _probe(rows, others, keys, words, "left_semi")


def certainly_not_among(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], words: int = WORDS
) -> DataFrame:
    """Return the rows rejected by the Bloom filter: the exact complement of `possibly_among`."""
    return _probe(rows, others, keys, words, "left_anti")


def _probe(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], words: int, how: str
) -> DataFrame:
    # Cast keys to the same types on both sides, since equal numbers of different types hash differently.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    word_index = F.shiftrightunsigned(key_hash, 32) % words
    mask = _bit_mask(key_hash)
    bloom_filter = others.groupBy(word_index.alias("_bloom_word")).agg(
        F.bit_or(mask).alias("_bloom_bits")
    )
    might_contain = (word_index == F.col("_bloom_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bloom_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
