"""Salted equi-joins that spread skewed keys across tasks.

Adaptive query execution does not split a skewed join whose other side is an aggregate on the join key, which
is the common case here. These joins use salting instead: rows of a skewed key are assigned to salt buckets by
a content hash, which is deterministic across task retries, and the other side is replicated once per bucket.
Exact duplicates land in the same bucket, so deduplicate or aggregate them first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from dwellmart.operators.sizing import fits_broadcast

LOOKUP_SLICE_ROWS = 5_000
PAIR_SLICE_ROWS = 2_000
MAX_SALT_BUCKETS = 4_096
MAX_BROADCAST_ROWS = 500_000
# Caps the broadcast list of skewed keys. A key left off the list accounts for less than 1/10,000 of the
# rows; it is still joined in full, just without salting.
MAX_SKEWED_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` table that has few rows per key."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    _require_same_key_types(df, lookup, keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    if fits_broadcast(df):
        return df.join(prefilter_by_keys(lookup, df, keys), list(keys), how)
    skewed_keys = _find_skewed_keys(df, keys, LOOKUP_SLICE_ROWS)
    salted = _add_salt(df, keys, skewed_keys, "_slice")
    return salted.join(
        _explode_salts(lookup, keys, skewed_keys, "_slice"), [*keys, "_slice"], how
    ).drop("_slice")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `table` for a join with `batch`, keeping at least the rows whose keys appear in `batch`.

    If `table` is large and the batch keys can be broadcast, a semi-join filters it during the scan, so a daily
    batch does not shuffle the whole table. Otherwise `table` is returned unchanged.
    """
    batch_keys = batch.select(*keys)
    if fits_broadcast(table) or not fits_broadcast(batch_keys):
        return table
    return table.join(broadcast(batch_keys), list(keys), "left_semi")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, splitting their matches across pairs of salt buckets."""
    _require_same_key_types(left, right, keys)
    # The size estimate ignores rows added by `explode`, so confirm a small estimate with a count.
    if fits_broadcast(right) and right.count() <= MAX_BROADCAST_ROWS:
        return left.join(broadcast(right), list(keys))
    skewed_left = _find_skewed_keys(left, keys, PAIR_SLICE_ROWS)
    skewed_right = _find_skewed_keys(right, keys, PAIR_SLICE_ROWS)
    left = _explode_salts(
        _add_salt(left, keys, skewed_left, "_left_slice"),
        keys,
        skewed_right,
        "_right_slice",
    )
    right = _explode_salts(
        _add_salt(right, keys, skewed_right, "_right_slice"),
        keys,
        skewed_left,
        "_left_slice",
    )
    return left.join(right, [*keys, "_left_slice", "_right_slice"]).drop(
        "_left_slice", "_right_slice"
    )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if join key types differ, since equal keys would hash differently and be salted on only one side."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} is {left_types[key]} on one side of the join and {right_types[key]} on the other"
            )


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], bucket_size: int
) -> DataFrame:
    """Return the hash and required salt bucket count of each key with more than `bucket_size` rows."""
    return (
        df.groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(col("count") > bucket_size)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_SKEWED_KEYS)
        .select(
            "_key_hash",
            least(ceil(col("count") / bucket_size), lit(MAX_SALT_BUCKETS)).alias(
                "_slices"
            ),
        )
    )


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    return (
        hashed.join(broadcast(skewed_keys), "_key_hash", "left")
        .drop("_key_hash")
        .fillna({"_slices": 1})
    )


def _add_salt(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame, salt_col: str
) -> DataFrame:
    salt = pmod(xxhash64(*df.columns), "_slices")
    return (
        _with_salt_count(df, keys, skewed_keys)
        .withColumn(salt_col, salt)
        .drop("_slices")
    )


def _explode_salts(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame, salt_col: str
) -> DataFrame:
    all_salts = expr("explode(sequence(0L, _slices - 1))")
    return (
        _with_salt_count(df, keys, skewed_keys)
        .withColumn(salt_col, all_salts)
        .drop("_slices")
    )
