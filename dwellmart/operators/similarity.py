"""Find pairs of sets with high Jaccard similarity without an all-pairs comparison.

MinHash LSH (Broder, 1997) hashes similar sets to the same buckets, and small buckets yield the candidate pairs.
Oversized buckets, such as those of texts that share boilerplate, are never self-joined. Their sets are matched
by exact prefix filtering on their rarest members instead (Xiao et al., 2008), which excludes boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, explode, expr, row_number, size
from pyspark.sql.types import ArrayType, LongType

from dwellmart.operators.arrow import replace_column
from dwellmart.operators.joins import lookup_join, many_to_many_join
from dwellmart.sources.workspace import checkpoint, materialize

# Two sets share a bucket with probability 1 - (1 - s^8)^32: 99.7% at similarity 0.8, 0.2% at 0.3.
BANDS = 32
HASHES_PER_BAND = 8
MIN_THRESHOLD = 0.8
MAX_BUCKET_SIZE = 50
_SIGNATURE_COLUMNS = {
    "members": ArrayType(LongType()),
    "buckets": ArrayType(LongType()),
}


def find_similar_pairs(
    df: DataFrame, threshold: float, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return pairs (`id_a` < `id_b`) whose exact `similarity` is at least `threshold`. A few may be missed.

    `df` must have a unique `id` and `members`, a non-empty array of distinct 64-bit hashes.
    """
    if threshold < MIN_THRESHOLD:
        raise ValueError(
            f"the bands miss too many pairs below a similarity of {MIN_THRESHOLD}"
        )
    df = materialize(
        replace_column(
            df,
            "members",
            lambda members: [members, _compute_lsh_buckets(members)],
            _SIGNATURE_COLUMNS,
        )
    )
    buckets_df = df.select("id", explode("buckets").alias("bucket"))
    bucket_sizes_df = materialize(
        buckets_df.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    collisions_df = checkpoint(lookup_join(buckets_df, bucket_sizes_df, ["bucket"]))
    is_oversized = col("size") > max_bucket_size
    candidates_df = _lsh_candidate_pairs(collisions_df.filter(~is_oversized))
    oversized_ids_df = collisions_df.filter(is_oversized).select("id")
    if not oversized_ids_df.isEmpty():
        candidates_df = candidates_df.union(
            _prefix_filter_candidate_pairs(
                df.join(oversized_ids_df, "id", "left_semi"), threshold
            )
        )
    pairs_df = materialize(candidates_df.distinct())
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df,
            df.selectExpr(f"id AS id_{side}", f"members AS {side}"),
            [f"id_{side}"],
        )
    return (
        pairs_df.withColumn("shared", expr("size(array_intersect(a, b))"))
        .selectExpr(
            "id_a", "id_b", "shared / (size(a) + size(b) - shared) AS similarity"
        )
        .filter(col("similarity") >= threshold)
    )


def _compute_lsh_buckets(sets: pa.ListArray) -> pa.ListArray:
    """Compute one bucket per band for each set. Multiplying by an odd number permutes the 64-bit hash space."""
    members = sets.flatten().to_numpy().view(np.uint64)
    offsets = sets.offsets.to_numpy()
    starts = offsets[:-1] - offsets[0]
    multipliers = np.random.PCG64(0).random_raw((BANDS, HASHES_PER_BAND)) | np.uint64(1)
    buckets = np.zeros((BANDS, len(sets)), np.uint64)
    for band, band_multipliers in enumerate(multipliers):
        for multiplier in band_multipliers:
            buckets[band] += np.minimum.reduceat(members * multiplier, starts)
    return pa.ListArray.from_arrays(
        np.arange(len(sets) + 1) * BANDS, buckets.T.ravel().view(np.int64)
    )


def _lsh_candidate_pairs(buckets_df: DataFrame) -> DataFrame:
    left_df, right_df = (
        buckets_df.selectExpr("bucket", f"id AS id_{side}") for side in ("a", "b")
    )
    return left_df.join(right_df, "bucket").filter("id_a < id_b").select("id_a", "id_b")


def _prefix_filter_candidate_pairs(df: DataFrame, threshold: float) -> DataFrame:
    """Use prefix filtering to return all pairs that could meet the threshold `t`.

    A matching pair overlaps in at least `t` of the larger set and `2t / (1 + t)` of the smaller. With members sorted
    by ascending frequency, the first common member must therefore occur while at least that fraction remains.
    """
    members_df = df.select(
        "id", size("members").alias("size"), explode("members").alias("member")
    )
    frequencies_df = members_df.groupBy("member").agg(count("*").alias("frequency"))
    frequency_window = Window.partitionBy("id").orderBy("frequency", "member")
    prefixes_df = checkpoint(
        lookup_join(members_df, frequencies_df, ["member"])
        .withColumn("place", row_number().over(frequency_window))
        .withColumn("share_left", expr("(size - place + 1) / size + 1e-9"))
        .filter(f"frequency > 1 AND share_left >= {threshold}")
    )
    short_prefixes_df = prefixes_df.filter(
        f"share_left >= {2 * threshold / (1 + threshold)}"
    )
    return (
        many_to_many_join(
            prefixes_df.selectExpr("member", "(size, id) AS larger"),
            short_prefixes_df.selectExpr("member", "(size, id) AS smaller"),
            ["member"],
        )
        .filter(f"smaller < larger AND smaller.size / larger.size >= {threshold}")
        .selectExpr(
            "least(smaller.id, larger.id) AS id_a",
            "greatest(smaller.id, larger.id) AS id_b",
        )
    )
