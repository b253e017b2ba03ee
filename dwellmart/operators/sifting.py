"""Prefilter wide rows at scan time to avoid shuffling rows that a join would discard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dwellmart.operators.bloom import (
    KEYS_PER_WORD,
    build_bloom_filter,
    probe_bloom_filter,
)
from dwellmart.operators.joins import MAX_BROADCAST_ROWS
from dwellmart.operators.sizing import fits_broadcast, fits_one_split
from dwellmart.sources.workspace import materialize

# Caps the size of the broadcast Bloom filter, which has one row per word.
MAX_WANTED_KEYS = KEYS_PER_WORD * MAX_BROADCAST_ROWS


def bloom_prefilter(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter `df` for a join on `key` with the materialized table `wanted`. False positives may remain.

    A key set too large to broadcast is sent as a much smaller Bloom filter. If the join needs no large
    shuffle, or even the filter would be too large, `df` is returned unchanged.
    """
    keys_df = wanted.select(key)
    if (
        fits_broadcast(keys_df)
        or fits_one_split(df)
        or keys_df.count() > MAX_WANTED_KEYS
    ):
        return df
    bloom_filter_df = materialize(build_bloom_filter(keys_df, key))
    probed_df = probe_bloom_filter(broadcast(bloom_filter_df), df, key, "_maybe_wanted")
    return probed_df.filter("_maybe_wanted").drop("_maybe_wanted")
