"""Hamming radius search over fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints that differ in at most `radius` bits differ in at most `radius // 4` bits in one of their four
blocks. Each block has a lookup table that indexes a fingerprint under every block value within that distance, so
a query needs one lookup per block and has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from dwellmart.llm.batches import expand_ranges, lengths_to_offsets

NUM_BLOCKS = 4
BLOCK_VALUES = 1 << 16
# Bounds search memory usage, even when many fingerprints share a block value.
CANDIDATE_BATCH_SIZE = 1 << 18


class HammingIndex:
    """An index of unsigned 64-bit fingerprints, identified by their position in the input array."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // NUM_BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(bucket_keys, minlength=BLOCK_VALUES)
            entries = np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, entry indices) within the radius. A pair may appear once per block."""
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            values = block[hits]
            starts = offsets[values]
            counts = offsets[1:][values] - offsets[values]
            batch_size = CANDIDATE_BATCH_SIZE // counts.max(initial=1) + 1
            for batch_start in range(0, len(hits), batch_size):
                batch = slice(batch_start, batch_start + batch_size)
                query = np.repeat(hits[batch], counts[batch])
                entry = entries[expand_ranges(starts[batch], counts[batch])]
                within_radius = (
                    np.bitwise_count(queries[query] ^ self.fingerprints[entry])
                    <= self.radius
                )
                yield query[within_radius], entry[within_radius]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T
