"""A blocked Bloom filter stored as a table, so it can be built and probed in parallel at any size.

All bits for a key are in one 64-bit word, so building is a `bit_or` aggregation and probing is an equi-join.
At an average of five keys per word, the false positive rate is under 1% for about 2.5 stored bytes per key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

KEYS_PER_WORD = 5
BITS_PER_KEY = 5
MIN_WORDS = 2048
# Avoid small files, whose overhead would be a significant share of the filter's size.
MIN_WORDS_PER_FILE = 4096


def build_bloom_filter(distinct_keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter with one row per non-zero word: `word`, `bits` and the constant `n_words`."""
    n_words = max(MIN_WORDS, math.ceil(distinct_keys.count() / KEYS_PER_WORD))
    return (
        distinct_keys.groupBy(_word_index(key, n_words).alias("word"))
        .agg(bit_or(_bit_mask(key)).alias("bits"))
        .withColumn("n_words", lit(n_words).cast("bigint"))
        .coalesce(math.ceil(n_words / MIN_WORDS_PER_FILE))
        .sortWithinPartitions("word")
    )


def probe_bloom_filter(
    bloom_filter: DataFrame, distinct_keys: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the boolean `output_col`, which is true for every key in the filter and for rare false positives."""
    first_row = bloom_filter.select("n_words").first()
    n_words = first_row.n_words if first_row else MIN_WORDS
    return (
        distinct_keys.withColumns(
            {"word": _word_index(key, n_words), "wanted": _bit_mask(key)}
        )
        .join(bloom_filter, "word", "left")
        .select(
            *distinct_keys.columns, expr("(bits & wanted) <=> wanted").alias(output_col)
        )
    )


def _word_index(key: str, n_words: int) -> Column:
    return pmod(xxhash64(key), lit(n_words))


def _bit_mask(key: str) -> Column:
    """Build the key's bit mask, using consecutive 6-bit chunks of a second hash as bit positions."""
    bit_positions = [
        f"int(shiftright(xxhash64(`{key}`, 1), {6 * i}) & 63)"
        for i in range(BITS_PER_KEY)
    ]
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
