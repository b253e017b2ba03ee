"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

The join traverses the trie in node pairs, accumulates the Hamming distance between their prefixes, and prunes a
pair as soon as it exceeds the maximum. Near the root, pairs are DataFrame rows and each step is a Spark join. Once
both subtrees of a pair are small enough, the traversal finishes locally in a task. Dense regions of the trie take
more Spark steps, so a task never holds more than two bounded-size subtrees per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    sort_array,
)

from dwellmart.llm.batches import slice_by_size, lengths_to_offsets
from dwellmart.sources.workspace import create_small_dataframe, materialize

SUBTREE_SIZE = 8_192
# Trie depths at which node pairs are represented as DataFrame rows.
DEPTHS = (0, *range(8, 65, 4))
# Number of node pairs a task expands at once. The rest are deferred to bound memory use.
FRONTIER_PAIRS = 1 << 15


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return each pair `a`, `b` within Hamming distance `max_distance` once. Expects distinct `fingerprint` values."""
    pairs = create_small_dataframe(
        fingerprints.sparkSession, [(0, 0, 0)], "a bigint, b bigint, errors int"
    )
    is_small = greatest("size_a", "size_b") <= subtree_size
    subtree_pairs = []
    for parent_depth, depth in zip(DEPTHS, DEPTHS[1:]):
        node_fingerprints = fingerprints.select(
            "fingerprint", shiftrightunsigned("fingerprint", 64 - depth).alias("node")
        )
        pairs = materialize(
            _expand_child_pairs(
                pairs,
                node_fingerprints.groupBy("node").count(),
                depth - parent_depth,
                max_distance,
            )
        )
        subtree_pairs.append(
            _join_subtrees(pairs.filter(is_small), node_fingerprints).withColumn(
                "depth", lit(depth)
            )
        )
        pairs = pairs.filter(~is_small)
        if pairs.isEmpty():
            break
        fingerprints = materialize(_filter_to_paired_nodes(pairs, node_fingerprints))
    match_subtrees = partial(_match_subtree_batches, max_distance=max_distance)
    return reduce(DataFrame.union, subtree_pairs).mapInArrow(
        match_subtrees, "a bigint, b bigint"
    )


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, stride: int, max_distance: int
) -> DataFrame:
    """Expand both nodes of each pair by `stride` bits. A self-pair emits each unordered child pair once."""
    pairs = pairs.selectExpr("a AS parent_a", "b AS parent_b", "errors")
    for side in ("a", "b"):
        children = nodes.selectExpr(
            f"shiftrightunsigned(node, {stride}) AS parent_{side}",
            f"node AS {side}",
            f"count AS size_{side}",
        )
        pairs = pairs.join(children, f"parent_{side}")
    distance = expr(f"errors + bit_count((a ^ b) & {(1 << stride) - 1})")
    return (
        pairs.filter(
            (distance <= max_distance) & expr("parent_a != parent_b OR a <= b")
        )
        .withColumn("errors", distance)
        .drop("parent_a", "parent_b")
    )


def _filter_to_paired_nodes(
    pairs: DataFrame, node_fingerprints: DataFrame
) -> DataFrame:
    return node_fingerprints.join(
        pairs.selectExpr("explode(array(a, b)) AS node"), "node", "left_semi"
    )


def _join_subtrees(pairs: DataFrame, node_fingerprints: DataFrame) -> DataFrame:
    subtrees = (
        _filter_to_paired_nodes(pairs, node_fingerprints)
        .groupBy("node")
        .agg(sort_array(collect_list("fingerprint")))
    )
    joined = pairs.join(subtrees.toDF("a", "leaves_a"), "a").join(
        subtrees.toDF("b", "leaves_b"), "b"
    )
    return joined.select("leaves_a", "leaves_b", "errors")


def _match_subtree_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            batch["leaves_a"].value_lengths().to_numpy()
            + batch["leaves_b"].value_lengths().to_numpy()
        )
        depths = batch["depth"].to_numpy()
        for depth in np.unique(depths).tolist():
            for row_indices in slice_by_size(
                np.flatnonzero(depths == depth), sizes.__getitem__, FRONTIER_PAIRS
            ):
                for a, b in _traverse_subtree_pairs(
                    batch.take(row_indices), depth, max_distance
                ):
                    yield pa.record_batch(
                        {"a": a.view(np.int64), "b": b.view(np.int64)}
                    )


def _traverse_subtree_pairs(
    pairs: pa.RecordBatch, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse subtree pairs and yield matching leaves. A node is a range of sorted leaves with a common prefix."""
    subtrees = pa.concat_arrays([pairs["leaves_a"], pairs["leaves_b"]])
    leaves = subtrees.flatten().to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(subtrees.value_lengths().to_numpy())
    (start_a, start_b), (end_a, end_b) = offsets[:-1].reshape(2, -1), offsets[
        1:
    ].reshape(2, -1)
    stack = [
        (
            depth,
            np.array(
                [start_a, end_a, start_b, end_b, pairs["errors"].to_numpy()], np.int32
            ),
        )
    ]
    bit_prefix_sums = {}
    while stack:
        depth, frontier = stack.pop()
        start_a, end_a, start_b, end_b, _ = frontier
        # When both nodes contain a single leaf, compare the fingerprints directly.
        is_leaf_pair = (end_a - start_a == 1) & (end_b - start_b == 1)
        a = leaves[start_a[is_leaf_pair]]
        b = leaves[start_b[is_leaf_pair]]
        is_match = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
        if is_match.any():
            yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue
        if depth not in bit_prefix_sums:
            bit_prefix_sums[depth] = lengths_to_offsets(
                leaves >> np.uint64(63 - depth) & np.uint64(1)
            ).astype(np.int32)
        children = _step(
            frontier.compress(~is_leaf_pair, axis=1),
            bit_prefix_sums[depth],
            max_distance,
        )
        for chunk_start in range(0, children.shape[1], FRONTIER_PAIRS):
            stack.append(
                (depth + 1, children[:, chunk_start : chunk_start + FRONTIER_PAIRS])
            )


def _step(
    frontier: np.ndarray, bit_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the non-empty child pairs within `max_distance`. Zero distance means a node is paired with itself."""
    start_a, end_a, start_b, end_b, distances = frontier
    split_a = end_a - (bit_prefix_sums[end_a] - bit_prefix_sums[start_a])
    split_b = end_b - (bit_prefix_sums[end_b] - bit_prefix_sums[start_b])
    has_zero_a = start_a < split_a
    has_one_a = split_a < end_a
    has_zero_b = start_b < split_b
    has_one_b = split_b < end_b
    may_differ = distances < max_distance
    candidates = (
        ([start_a, split_a, start_b, split_b, distances], has_zero_a & has_zero_b),
        ([split_a, end_a, split_b, end_b, distances], has_one_a & has_one_b),
        (
            [start_a, split_a, split_b, end_b, distances + 1],
            has_zero_a & has_one_b & may_differ,
        ),
        (
            [split_a, end_a, start_b, split_b, distances + 1],
            has_one_a & has_zero_b & may_differ & (distances > 0),
        ),
    )
    return np.hstack(
        [np.compress(mask, children, axis=1) for children, mask in candidates]
    )
