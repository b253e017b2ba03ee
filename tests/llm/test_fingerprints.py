"""Test content-defined chunking against a byte-by-byte reference, and fingerprint containment on edited texts."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dwellmart.llm.fingerprints import (
    GEAR,
    Chunker,
    fingerprint_to_hex,
    containment,
    with_fingerprint,
)
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import make_documents, prose, with_clashing_columns


def reference_chunks(data: bytes, chunker: Chunker) -> list[bytes]:
    chunks = []
    start = 0
    rolling_hash = 0
    base_threshold = 65536 // chunker.normal_size
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 65536
        size = end - start
        threshold = (
            base_threshold >> chunker.normalisation
            if size < chunker.normal_size
            else base_threshold << chunker.normalisation
        )
        if (
            (size >= chunker.min_size and rolling_hash < threshold)
            or size == chunker.max_size
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


@given(
    st.binary(max_size=600),
    st.integers(0, 300),
    st.sampled_from([Chunker(), Chunker(20, 32, 48, 2)]),
)
def test_chunks_match_rolling_hash_reference(
    data: bytes, n_words: int, chunker: Chunker
):
    data += prose(n_words, n_words).encode()
    assert chunker.chunks(data) == reference_chunks(data, chunker)


def test_normalisation_narrows_chunk_size_distribution():
    def get_fraction_near_normal_size(level: int) -> float:
        chunks = Chunker(normalisation=level).chunks(prose(1, 30_000).encode())
        return sum(48 <= len(chunk) <= 128 for chunk in chunks) / len(chunks)

    assert (
        get_fraction_near_normal_size(0) + 0.15
        < get_fraction_near_normal_size(1)
        < get_fraction_near_normal_size(2)
    )


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError, match="must rise"):
        Chunker(min_size=100)


def test_containment_is_shift_resistant_and_byte_weighted(spark):
    text, other_text = prose(1, 2000), prose(2, 2000)
    pairs = {
        "equal": (text, text),
        "shifted": (text, "x" + text),
        "quoted": (text, other_text[:5001] + text + other_text),
        "half": (text, text[: len(text) // 2]),
        "unrelated": (text, other_text),
        "both empty": (None, ""),
        "empty part": ("", text),
        "empty whole": (text, None),
    }
    pairs_df = make_documents(
        spark,
        [(name, *pair) for name, pair in pairs.items()],
        "name string, a string, b string",
    )
    pairs_df = with_fingerprint(with_fingerprint(pairs_df, "a", "a"), "b", "b")
    scores = dict(pairs_df.select("name", containment(col("a"), col("b"))).collect())
    assert scores["shifted"] > 0.98 and scores["quoted"] > 0.97
    chunks_a, chunks_b = (
        set(Chunker().chunks(side.encode())) for side in pairs["half"]
    )
    assert (
        scores["half"]
        == sum(map(len, chunks_a & chunks_b)) / sum(map(len, chunks_a))
        == pytest.approx(0.5, abs=0.02)
    )
    assert [scores[name] for name in ("equal", "both empty")] == [1, 1]
    assert [scores[name] for name in ("unrelated", "empty part", "empty whole")] == [
        0,
        0,
        0,
    ]


def test_fingerprints_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "ab"),
        (3, "ab"),
        (3, "ab"),
        (4, "a" * 3_000_000),
    ]
    result_df = with_fingerprint(with_clashing_columns(make_documents(spark, rows)))
    actual = collect_sorted_rows(
        result_df.select("doc_id", fingerprint_to_hex(col("fingerprint")))
    )
    assert [len(hex_fingerprint) for _, hex_fingerprint in actual] == [
        16,
        0,
        0,
        16,
        16,
        32,
    ]
    assert actual[0][1] == actual[3][1] and actual[0][1].endswith("0002")
    assert result_df.first().score == {"mine": 1}


def test_handles_empty_input_and_avoids_shuffle(spark):
    assert with_fingerprint(make_documents(spark, [])).collect() == []
    assert "Exchange" not in get_physical_plan(
        with_fingerprint(spark.range(3).selectExpr("string(id) AS text"))
    )
