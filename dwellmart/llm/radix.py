"""Per-task steps of the suffix radix sort: computing leading digits and sorting complete buckets.

A *window* is a prefix of a suffix, with a length in bytes equal to the sort depth. A *run* is a range of consecutive
windows, stored as the bytes they cover, so each additional window costs one byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from dwellmart.llm.batches import (
    changes,
    expand_ranges,
    slice_by_size,
    lengths_to_offsets,
)

WINDOWS_PER_CHUNK = 1 << 16
DIGIT_BYTES = 8
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_BASE = 0x9E3779B97F4A7C15


def cut_into_runs(
    batches: Iterator[pa.RecordBatch],
    window: int,
    anchor_bytes: int,
    with_content: bool,
) -> Iterator[pa.RecordBatch]:
    """Split the `spans` of windows in each row's `content` into runs with the same leading `digit`.

    The digit is the hash of the window's anchor (minimizer): its substring of length `anchor_bytes` with the smallest
    hash. It depends only on the window, so identical windows share a digit, as do most adjacent ones. `n_anchors`
    counts the anchor's positions in the run; a run can only contain identical windows if it has more than one.
    """
    for batch in batches:
        metadata = batch.select(["document", "copies", "start"])
        for chunks in slice_by_size(
            _iter_span_chunks(batch, window),
            lambda chunk: len(chunk[2]),
            WINDOWS_PER_CHUNK,
        ):
            row_indices, chunk_starts, contents = zip(*chunks)
            data, offsets = b"".join(contents), lengths_to_offsets(
                [len(content) for content in contents]
            )
            chunk_idx, start, n_windows, n_anchors, digit = _runs(
                data, offsets, window, anchor_bytes
            )
            run_metadata = metadata.take(np.array(row_indices)[chunk_idx])
            doc_offset = (
                run_metadata["start"].to_numpy()
                + (np.array(chunk_starts) - offsets[:-1])[chunk_idx]
                + start
            )
            runs = {
                "document": run_metadata["document"],
                "copies": run_metadata["copies"],
                "start": doc_offset.astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "n_anchors": n_anchors.astype(np.int32),
                "digit": digit.view(np.int64),
            }
            if with_content:
                bounds = zip(start.tolist(), (start + n_windows + window - 1).tolist())
                runs["content"] = pa.array(
                    [data[run_start:run_end] for run_start, run_end in bounds],
                    pa.binary(),
                )
            yield pa.record_batch(runs)


def find_unique_windows(runs: pa.Table, window: int) -> pa.Table:
    """Sort complete buckets to full depth and return the spans of windows that occur exactly once."""
    runs = runs.sort_by("digit")
    n_windows = runs["n_windows"].to_numpy()
    offsets = lengths_to_offsets(n_windows + window - 1)
    is_bucket_start = np.zeros(n_windows.sum(), bool)
    is_bucket_start[lengths_to_offsets(n_windows)[:-1]] = changes(
        runs["digit"].to_numpy()
    )
    suffixes = expand_ranges(offsets[:-1], n_windows)
    data = b"".join(runs["content"].to_pylist())

    is_unique = np.zeros(len(data), bool)
    is_unique[suffixes] = np.repeat(runs["copies"].to_numpy() == 1, n_windows)
    is_unique[_sort_to_depth(data, suffixes, is_bucket_start, window)] = False
    start, end = (
        np.flatnonzero(np.diff(is_unique, prepend=False, append=False)).reshape(-1, 2).T
    )
    run_idx = np.searchsorted(offsets, start, "right") - 1
    shift = (runs["start"].to_numpy() - offsets[:-1])[run_idx]
    bounds = {
        "start": (start + shift).astype(np.int32),
        "end": (end + shift).astype(np.int32),
    }
    return pa.table({"document": runs["document"].take(run_idx), **bounds})


def _sort_to_depth(
    data: bytes, suffixes: np.ndarray, is_group_start: np.ndarray, window: int
) -> np.ndarray:
    """Run an MSD radix sort on grouped suffixes and return those whose window has a duplicate.

    Each pass sorts and splits the groups that differ in their next digit, then drops singleton groups.
    """
    digit_at = np.ndarray(
        len(data), ">u8", data + bytes(DIGIT_BYTES), strides=(1,)
    ).astype(np.uint64)
    for depth in range(0, window, DIGIT_BYTES):
        digits = digit_at[depth:][suffixes] >> np.uint64(
            8 * max(depth + DIGIT_BYTES - window, 0)
        )
        is_split = changes(digits) & ~is_group_start
        if is_split.any():
            group_ids = np.cumsum(is_group_start)
            unsorted_idx = np.flatnonzero(
                np.isin(group_ids, group_ids[is_split], kind="table")
            )
            sorted_idx = unsorted_idx[
                np.lexsort((digits[unsorted_idx], group_ids[unsorted_idx]))
            ]
            suffixes[unsorted_idx], digits[unsorted_idx] = (
                suffixes[sorted_idx],
                digits[sorted_idx],
            )
            is_group_start |= changes(digits)
        has_shared_prefix = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[has_shared_prefix]
        is_group_start = is_group_start[has_shared_prefix]
    return suffixes


def _iter_span_chunks(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[int, int, memoryview]]:
    """Yield (row index, start offset, bytes) per span chunk. Chunks of a long span share bytes but not windows."""
    for row_idx, (content, spans) in enumerate(
        zip(batch["content"], batch["spans"].to_pylist())
    ):
        data = memoryview(content.as_buffer())
        for span in spans:
            for start in range(span["start"], span["end"], WINDOWS_PER_CHUNK):
                yield row_idx, start, data[
                    start : min(start + WINDOWS_PER_CHUNK, span["end"]) + window - 1
                ]


def _runs(
    data: bytes, offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the chunk index, start offset, window count, anchor count and digit of each run in concatenated chunks."""
    hashes = np.frombuffer(data, np.uint8) * np.uint64(_HASH_BASE)
    for step in _doubling_steps(anchor_bytes):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + hashes[step:]
        )
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    has_new_anchor = changes(minimizers)
    has_new_anchor[offsets[:-1]] = True
    start = np.flatnonzero(has_new_anchor)
    chunk_end = offsets[1:] - window + 1
    chunk_idx = np.searchsorted(offsets, start, "right") - 1
    in_bounds = start < chunk_end[chunk_idx]
    start = start[in_bounds]
    chunk_idx = chunk_idx[in_bounds]
    digit = hashes[minimizers[start] & _POSITION_MASK]
    run_start_idx = np.flatnonzero(changes(digit) | changes(chunk_idx))
    n_anchors = np.diff(run_start_idx, append=len(start))
    start = start[run_start_idx]
    chunk_idx = chunk_idx[run_start_idx]
    end = np.minimum(np.append(start[1:], len(data)), chunk_end[chunk_idx])
    return chunk_idx, start, end - start, n_anchors, digit[run_start_idx]


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from width 1 to `length` by repeated doubling."""
    width = 1
    while width < length:
        yield min(width, length - width)
        width *= 2
