"""Tests for exact substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from dwellmart.llm import suffix_dedup
from dwellmart.llm.corpus import document_key
from dwellmart.llm.suffix_dedup import (
    remove_repeated_spans,
    repeated_passages,
    with_repeated_spans,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    prose,
    supplied,
    with_clashing_columns,
)


def reference_spans(texts: list[str], window: int) -> list[list[tuple[int, int]]]:
    encoded_texts = [text.encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window])
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    spans_per_text = []
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[hash(data[i : i + window])] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans_per_text.append(
            [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        )
    return spans_per_text


def collect_repeated_spans(
    spark, texts: list[str], *args: int
) -> list[list[tuple[int, int]]]:
    spans_df = with_repeated_spans(make_numbered_documents(spark, texts), *args)
    return [
        spans for _, spans in collect_sorted_rows(spans_df, "doc_id", "repeated_spans")
    ]


def test_sample_document_deduplication_matches_brute_force(spark, sample_dir):
    documents, expected = supplied(sample_dir), []
    for row, spans in zip(
        documents, reference_spans([row["text"] for row in documents], 200)
    ):
        kept_bytes = bytearray(data := row["text"].encode())
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        expected.append(
            (
                row["doc_id"],
                len(data),
                len(data) - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(repeated_passages(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize(
    ("window", "letters"),
    [(2, "abcdefghijklmnopqrstuvwxyz0123456789"), (7, "abcé"), (21, "ab")],
)
def test_random_texts_with_oversized_buckets_match_brute_force(
    spark, window: int, letters: str
):
    rng = Random(window)
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 120))) for _ in range(50)]
    expected = reference_spans(texts, window)
    assert collect_repeated_spans(spark, texts, window, 40) == expected and any(
        expected
    )


def test_repeats_require_full_window_and_may_overlap(spark):
    full_window = prose(1, 99, "abcdefgh")[:200]
    partial_window = prose(2, 99, "abcdefgh")[:199]
    texts = [
        f"<{full_window}>",
        f"[[{full_window}]]",
        f"<{partial_window}>",
        f"[{partial_window}]",
        "x" * 200,
        "y" * 201,
        "pq" * 100 + "p",
    ]
    texts += ["uv" * 101, full_window[:100], full_window[100:]]
    assert collect_repeated_spans(spark, texts) == [
        [(1, 201)],
        [(2, 202)],
        [],
        [],
        [],
        [(0, 201)],
        [],
        [(0, 202)],
        [],
        [],
    ]


def test_spans_in_very_long_texts_match_brute_force(spark):
    long_text = prose(1, 60_000)
    texts = [
        long_text + long_text[60_000:62_000],
        "z" * 300_000,
        prose(2, 30) + long_text[-300:],
    ]
    assert collect_repeated_spans(spark, texts) == reference_spans(texts, 200)


def test_bucket_sizes_stay_bounded_when_all_documents_share_a_passage(
    spark, as_if_large
):
    texts = [
        f"{prose(n, 40)} {prose(-1, 60)} {prose(n + 500, 40)} {prose(-2, 15)} {n}"
        for n in range(2, 122)
    ]
    texts += ["=" * length for length in range(200, 260)]
    assert collect_repeated_spans(spark, texts, 200, 500) == reference_spans(texts, 200)
    df = make_numbered_documents(spark, texts).select(
        document_key(), col("text").cast("binary").alias("content")
    )
    df = suffix_dedup._with_all_windows(
        df.selectExpr("*", "1L AS copies", "0 AS start"), 200
    )
    bucket_sizes = (
        suffix_dedup._build_bounded_buckets(df, 200, 500)
        .groupBy("digit")
        .sum("n_windows")
        .collect()
    )
    assert max(size for _, size in bucket_sizes) <= 500


def test_span_removal_handles_edge_case_rows(spark):
    same_id_text = prose(1, 50)
    shared_text = prose(2, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, same_id_text),
        (3, same_id_text),
        (3, "short"),
        (None, shared_text),
        (4, shared_text),
    ]
    result_df = remove_repeated_spans(
        with_repeated_spans(with_clashing_columns(make_documents(spark, rows)))
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        *sorted([(3, same_id_text), (3, same_id_text), (3, "short")]),
        (4, ""),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text") == expected
    assert result_df.first().content == {"mine": 1}


def test_partial_utf8_character_is_kept_in_bytes_but_dropped_from_text(spark):
    result_df = remove_repeated_spans(
        with_repeated_spans(
            make_numbered_documents(spark, ["1abcdé2", "3abcdñ4"]), window=4
        )
    )
    assert collect_sorted_rows(result_df, "text", "kept_bytes") == [
        ("12", b"1\xa92"),
        ("34", b"3\xb14"),
    ]


def test_empty_input_produces_no_rows(spark):
    assert (
        remove_repeated_spans(
            with_repeated_spans(make_numbered_documents(spark, []))
        ).collect()
        == []
    )
