"""Cross-document line deduplication, which removes repeated content such as menus, footers and boilerplate.

Line hashes are shuffled instead of text. They are range-partitioned and sorted by hash, document and position, so
first occurrences are found in a streaming pass with no in-memory lookup table. A map-side deduplication runs first,
so each task emits a line for only one document, however frequent it is. The output is a compressed bitmap per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    asc_nulls_last,
    btrim,
    char_length,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    posexplode,
    sha2,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from dwellmart.llm.batches import changes
from dwellmart.llm.corpus import (
    join_decisions,
    document_key,
    read_corpus,
    text_or_empty,
)
from dwellmart.llm.spans import merge_spans, evaluate_once, settled, span
from dwellmart.sources.workspace import scratch_scope, materialize


def build_keep_bitmaps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return `n_lines`, `n_dropped` and `keep_bitmap` (run-length encoded as spans of kept lines) per `document`.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least `min_chars` code
    points is kept only in the lowest-id document that contains it, where all its occurrences are kept.
    Null or empty text counts as one empty line. Duplicate rows count as one document, null ids sort last, and a
    text hash breaks ties between different texts with the same id. Other columns are ignored.
    """
    with scratch_scope() as keep:
        candidates = materialize(
            _keep_first_occurrences(_hash_lines(documents, min_chars))
        )
        hashed_lines = candidates.filter("hash_high IS NOT NULL").repartitionByRange(
            "hash_high", "hash_low"
        )
        kept_lines = _keep_first_occurrences(hashed_lines).union(
            candidates.filter("hash_high IS NULL")
        )
        line_span = when(
            col("line_no") < col("n_lines"), span(col("line_no"), col("line_no") + 1)
        )
        bitmaps = kept_lines.groupBy("document", "n_lines").agg(
            merge_spans(collect_set(line_span)).alias("keep_bitmap")
        )
        n_dropped = aggregate(
            "keep_bitmap", "n_lines", lambda acc, run: acc - (run["end"] - run["start"])
        )
        return keep(
            bitmaps.select(
                "document", "n_lines", n_dropped.alias("n_dropped"), "keep_bitmap"
            )
        )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's `text` to the lines in its keep bitmap and add the bitmap columns.

    The resulting `text` is never null. A row without a bitmap keeps all its lines.
    """

    def join_kept_lines(lines: Column) -> Column:
        runs = transform(
            "keep_bitmap",
            lambda run: F.slice(lines, run["start"] + 1, run["end"] - run["start"]),
        )
        return array_join(coalesce(flatten(runs), lines), "\n")

    return join_decisions(documents, document_key(), bitmaps).withColumn(
        "text", settled(evaluate_once(_split_lines(), join_kept_lines))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of duplicate lines dropped and SHA-256 of the remaining text."""
    documents = read_corpus(spark, data_dir)
    return apply_keep_bitmaps(documents, build_keep_bitmaps(documents)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Compute a 128-bit hash per line, or null if the line is too short to compare.

    An empty sentinel line is appended so that a document still appears in the output if all its lines are dropped.
    """
    line_arrays = documents.select(
        document_key(), array_append(_split_lines(), "").alias("lines")
    )
    with_counts = line_arrays.withColumn("n_lines", size("lines").cast("bigint") - 1)
    lines = with_counts.select(
        "document", "n_lines", posexplode("lines").alias("line_no", "line")
    )
    normalized = lines.withColumn(
        "line",
        translate(btrim("line", lit(whitespace)), ascii_uppercase, ascii_lowercase),
    )
    meets_min_length = char_length("line") >= min_chars
    hashes = {
        name: when(meets_min_length, xxhash64(lit(name), "line"))
        for name in ("hash_high", "hash_low")
    }
    return normalized.withColumns(hashes).drop("line")


def _keep_first_occurrences(lines: DataFrame) -> DataFrame:
    """Deduplicate rows within each partition, keeping unhashed lines and each hash's lines from its first document."""
    sort_cols = [
        "hash_high",
        "hash_low",
        asc_nulls_last("document.doc_id"),
        "document.variant",
        "line_no",
    ]
    return lines.sortWithinPartitions(*sort_cols).mapInArrow(
        _stream_first_occurrences, lines.schema
    )


def _stream_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted batches, carrying over only the first and last row of the current hash between batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        hash_start = _last_change_indices([batch["hash_high"], batch["hash_low"]])
        document_start = np.maximum(
            hash_start, _last_change_indices(batch["document"].flatten())
        )
        keep_mask = (document_start == hash_start) | batch[
            "hash_high"
        ].is_null().to_numpy(zero_copy_only=False)
        keep_mask &= changes(document_start) | changes(batch["line_no"].to_numpy())
        keep_mask[: len(carryover)] = False
        yield batch.filter(keep_mask)
        carryover = [batch.take([hash_start[-1], len(batch) - 1])]


def _last_change_indices(columns: list[pa.Array]) -> np.ndarray:
    """For each row, return the index of the last row at or before it where any column changed value."""
    changed = np.zeros(len(columns[0]), bool)
    for column in columns:
        changed |= changes(column.fill_null(0).to_numpy()) | changes(
            column.is_null().to_numpy(zero_copy_only=False)
        )
    return np.maximum.accumulate(np.arange(len(changed)) * changed)
