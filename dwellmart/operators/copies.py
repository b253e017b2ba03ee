"""Deduplication of wide rows that avoids a full shuffle when duplicates are rare."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dwellmart.operators.bloom import (
    KEYS_PER_WORD,
    build_bloom_filter,
    probe_bloom_filter,
)
from dwellmart.operators.joins import MAX_BROADCAST_ROWS
from dwellmart.operators.ranking import top_per_key
from dwellmart.operators.sizing import fits_one_split
from dwellmart.sources.workspace import materialize

# Caps the size of the broadcast Bloom filter, which has one row per word.
MAX_REPEATED_KEYS = KEYS_PER_WORD * MAX_BROADCAST_ROWS
# Above this ratio of duplicate keys to rows, more than half of the rows would be shuffled anyway.
MAX_DUPLICATE_RATIO = 0.25


def transform_and_deduplicate(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame, key: str
) -> DataFrame:
    """Compute `transform(df).distinct()` for a file-backed `df` and a row-wise `transform` that preserves `key`.

    A row with a unique key cannot be a duplicate, so only the key column is scanned for duplicates, and only rows
    matching a Bloom filter of those keys are shuffled and compared. Falls back to a full `distinct()` if the input is
    too small to justify the extra jobs, duplicates are common, or the filter would be too large to broadcast.
    """
    if fits_one_split(df):
        return transform(df).distinct()
    # Key-only rows are narrow, so each task gets a very large number; sorting uses less memory than aggregating.
    duplicate_keys = materialize(
        top_per_key(df.select(key), [key], [key], 2).filter("place = 2").select(key)
    )
    n_duplicate_keys = duplicate_keys.count()
    if (
        n_duplicate_keys > MAX_REPEATED_KEYS
        or n_duplicate_keys > MAX_DUPLICATE_RATIO * df.count()
    ):
        return transform(df).distinct()
    bloom_filter = materialize(build_bloom_filter(duplicate_keys, key))
    probed = probe_bloom_filter(broadcast(bloom_filter), df, key, "_maybe_repeated")
    unique_df = transform(probed.filter("NOT _maybe_repeated").drop("_maybe_repeated"))
    # Materialize the few candidate duplicates so that evaluating the result scans and transforms `df` only once.
    candidates_df = materialize(
        transform(probed.filter("_maybe_repeated").drop("_maybe_repeated"))
    )
    return unique_df.unionByName(candidates_df.distinct())
