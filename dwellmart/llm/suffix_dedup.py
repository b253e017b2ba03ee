"""Exact substring deduplication for a text corpus (Lee et al., 2022).

Two suffixes with a common prefix of `window` bytes start a duplicate passage, so the suffix array only needs to be
sorted to that depth. It is built with a most-significant-digit (MSD) radix sort that prunes a suffix as soon as it
is the only one in its bucket. The groups remaining at full depth are exactly the duplicate windows.

1. Adjacent suffixes share their leading digit (see `radix.cut_into_runs`), so they are shuffled together as runs.
   The first pass shuffles the digits without the text and identifies most runs as unique.
2. The remaining runs are loaded with their content. Identical runs are collapsed into one row with a count, and
   oversized buckets are split on further digits until each fits in a task.
3. Tasks finish sorting each bucket on the raw bytes, so hash collisions affect run time but not correctness.

Every pass emits the *unique* suffixes. Each has a single position, which avoids joining back to the thousands of
occurrences of a heavily duplicated passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from dwellmart.llm import radix
from dwellmart.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    join_decisions,
    document_key,
    read_corpus,
    text_or_empty,
)
from dwellmart.llm.spans import gaps, merge_spans, settled, span
from dwellmart.operators.joins import lookup_join
from dwellmart.sources.workspace import scratch_scope, materialize

# Maximum number of windows per bucket, and roughly the number a task sorts at once.
BUCKET_WINDOWS = 100_000
# Each additional digit shortens the runs of an oversized bucket by roughly this factor.
FAN_OUT = 12
MAX_WINDOW = 1 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_repeated_spans(
    documents: DataFrame, window: int = 200, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Add `repeated_spans` to every row: the maximal UTF-8 byte ranges covered by duplicate windows.

    A window is a duplicate if the same bytes occur at any other position, in the same document or another. Windows
    never cross document boundaries, so null, empty or short texts have none. Duplicate rows count as one document
    and do not match each other, but identical texts with different ids do. An existing `repeated_spans` column is
    overwritten.
    """
    if not 2 <= window <= MAX_WINDOW:
        raise ValueError(f"a window has 2 to {MAX_WINDOW} bytes")
    texts = documents.select(
        document_key(), text_or_empty().cast("binary").alias("content")
    )
    texts = texts.withColumns({"copies": lit(1).cast("bigint"), "start": lit(0)})
    with scratch_scope() as persist_result, _enable_shuffle_cleanup(
        documents.sparkSession
    ):
        unique_runs = materialize(
            _merge_spans_by_document(_find_unique_runs(texts, window))
        )
        candidates = texts.join(unique_runs, "document", "left")
        candidates = candidates.withColumn(
            "spans", gaps(col("lone"), _n_windows(col("content"), window))
        )
        unique_windows = _find_unique_windows_in_buckets(
            _build_bounded_buckets(candidates, window, bucket_windows),
            window,
            bucket_windows,
        )
        unique_spans = persist_result(
            _merge_spans_by_document(
                unique_runs.select("document", inline("lone")).union(unique_windows)
            )
        )
    annotated = join_decisions(
        documents,
        document_key(),
        unique_spans.withColumnRenamed("lone", "repeated_spans"),
    )
    repeated_windows = gaps(col("repeated_spans"), _n_windows(text_or_empty(), window))
    byte_spans = transform(
        repeated_windows,
        lambda windows: span(windows["start"], windows["end"] + window - 1),
    )
    return annotated.withColumn("repeated_spans", settled(merge_spans(byte_spans)))


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """Add `kept_bytes`, the bytes outside `repeated_spans`, and rebuild `text` from the intact characters."""
    remove_spans_udf = arrow_udf(
        _remove_spans, "struct<kept_bytes: binary, mended_text: string>"
    )
    result = remove_spans_udf.asNondeterministic()(
        text_or_empty().cast("binary"), "repeated_spans"
    )
    kept_bytes = col("kept_bytes.kept_bytes")
    repaired_text = col("kept_bytes.mended_text")
    return documents.withColumn("kept_bytes", result).withColumns(
        {
            "text": coalesce(repaired_text, kept_bytes.cast("string")),
            "kept_bytes": kept_bytes,
        }
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate passages of 200+ bytes, with a SHA-256 of the remainder."""
    annotated = with_repeated_spans(read_corpus(spark, data_dir))
    deduplicated = remove_repeated_spans(
        annotated.withColumn("n_bytes", octet_length(text_or_empty()).cast("bigint"))
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("repeated_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _find_unique_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans of runs whose leading digit is unique in the corpus (the first pass)."""
    runs = _runs(
        _with_all_windows(texts, window),
        window,
        next(_anchor_sizes(window)),
        with_content=False,
    )
    # Primitive columns let Spark use hash aggregation. The position is only used for single-run buckets.
    fields = {
        "doc_id": "document.doc_id",
        "variant": "document.variant",
        "start": "start",
        "n_windows": "n_windows",
    }
    position_aggs = [F.min(column).alias(name) for name, column in fields.items()]
    buckets = runs.groupBy("digit").agg(
        F.sum("n_anchors").alias("n_anchors"), *position_aggs
    )
    return buckets.filter("n_anchors = 1").selectExpr(
        "struct(doc_id, variant) AS document", "start", "start + n_windows AS end"
    )


def _build_bounded_buckets(
    df: DataFrame, window: int, bucket_windows: int
) -> DataFrame:
    """Return the distinct runs in `spans`, bucketed by digit with at most `bucket_windows` windows per bucket.

    The final anchor is the whole window, so its buckets contain identical windows, which collapse into one row.
    """
    bounded_runs = []
    for anchor_bytes in _anchor_sizes(window):
        runs = _runs(df, window, anchor_bytes, with_content=True)
        runs = materialize(
            _count_duplicate_runs(
                _collapse_constant_runs(runs, window)
                if anchor_bytes == window
                else runs
            )
        )
        bucket_sizes = runs.groupBy("digit").agg(F.sum("n_windows").alias("n_windows"))
        oversized_buckets = materialize(
            bucket_sizes.filter(col("n_windows") > bucket_windows).select("digit")
        )
        if anchor_bytes == window or oversized_buckets.isEmpty():
            break
        bounded_runs.append(
            lookup_join(runs, oversized_buckets, ["digit"], "left_anti")
        )
        df = _with_all_windows(
            lookup_join(runs, oversized_buckets, ["digit"], "left_semi"), window
        )
    return reduce(DataFrame.unionByName, bounded_runs, runs)


def _collapse_constant_runs(runs: DataFrame, window: int) -> DataFrame:
    """Collapse each run of a single repeated byte into one window, scaling `copies` by the run's window count."""
    is_constant = expr("startswith(content, substring(content, 2))")
    return runs.withColumns(
        {
            "content": when(is_constant, substring("content", 1, window)).otherwise(
                col("content")
            ),
            "copies": col("copies") * when(is_constant, col("n_windows")).otherwise(1),
            "n_windows": when(is_constant, 1).otherwise(col("n_windows")),
        }
    )


def _count_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate identical runs and count their occurrences in `copies`.

    A duplicated run has no unique windows, so its position need not be preserved. Runs that all share the same
    position come from duplicate input rows and are not counted as copies of each other.
    """
    fields = {
        "doc_id": "document.doc_id",
        "variant": "document.variant",
        "start": "start",
    }
    position_aggs = [F.min(column).alias(name) for name, column in fields.items()]
    position_hash = xxhash64("document", "start")
    copies = when(
        F.min(position_hash) == F.max(position_hash), F.max("copies")
    ).otherwise(F.sum("copies"))
    run_counts = runs.groupBy("digit", "n_windows", "content").agg(
        copies.alias("copies"), *position_aggs
    )
    return run_counts.withColumn("document", struct("doc_id", "variant")).drop(
        "doc_id", "variant"
    )


def _find_unique_windows_in_buckets(
    runs: DataFrame, window: int, bucket_windows: int
) -> DataFrame:
    n_groups = (runs.agg(F.sum("n_windows")).first()[0] or 0) // bucket_windows + 1
    groups = runs.withColumn("lot", pmod(xxhash64("digit"), lit(n_groups))).groupBy(
        "lot"
    )
    schema = f"document {DOCUMENT_KEY_TYPE}, start int, end int"
    return groups.applyInArrow(
        lambda group: radix.find_unique_windows(group, window), schema
    )


def _runs(
    df: DataFrame, window: int, anchor_bytes: int, with_content: bool
) -> DataFrame:
    split_into_runs = partial(
        radix.cut_into_runs,
        window=window,
        anchor_bytes=anchor_bytes,
        with_content=with_content,
    )
    schema = f"document {DOCUMENT_KEY_TYPE}, copies bigint, start int, n_windows int, n_anchors int, digit bigint"
    projected = df.select("document", "copies", "start", "content", "spans")
    return projected.mapInArrow(
        split_into_runs, f"{schema}, content binary" if with_content else schema
    )


def _anchor_sizes(window: int) -> Iterator[int]:
    """Yield anchor sizes from a quarter of the window, where chance matches are rare, up to the full window."""
    slack = window * 3 // 4
    while slack:
        yield window - slack
        slack //= FAN_OUT + 1
    yield window


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("document").agg(
        merge_spans(collect_list(struct("start", "end"))).alias("lone")
    )


def _with_all_windows(df: DataFrame, window: int) -> DataFrame:
    return df.withColumn(
        "spans", array(span(lit(0), _n_windows(col("content"), window)))
    )


def _n_windows(content: Column, window: int) -> Column:
    return greatest(octet_length(content) - window + 1, lit(0))


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the bytes outside the spans and, if any were removed, the decoded text without partial characters."""

    def remove_from_content(
        content: bytes, row_spans: list[dict]
    ) -> tuple[bytes, str | None]:
        bounds = [
            0,
            *(bound for byte_span in row_spans for bound in byte_span.values()),
            len(content),
        ]
        parts = [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        return b"".join(parts), (
            "".join(part.decode(errors="ignore") for part in parts)
            if row_spans
            else None
        )

    results = [
        remove_from_content(content.as_py(), row_spans)
        for content, row_spans in zip(contents, spans.to_pylist())
    ]
    return pa.array(
        results, pa.struct({"kept_bytes": pa.binary(), "mended_text": pa.string()})
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup.

    Every pass is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
