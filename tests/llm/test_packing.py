"""Tests that packing matches a reference best-fit decreasing algorithm and that token ids round-trip to documents."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dwellmart.llm.packing import (
    as_matrices,
    best_fit_decreasing,
    pack_documents,
    packed_sequences,
    write_packed,
)
from dwellmart.llm.tokens import WordEncoder, load_tokenizer
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    prose,
    supplied,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def unpack_documents(sequences: pa.Table, tokenizer, sequence_length: int) -> Counter:
    """Validate sequence boundaries, position ids and padding, and count the decoded (doc_id, text) pairs."""
    chunks_by_doc = defaultdict(dict)
    for row, token_ids, position_ids, bounds in zip(
        sequences.to_pylist(), *as_matrices(sequences, sequence_length)
    ):
        assert bounds[0] == 0 and bounds[-1] == row["n_tokens"] <= sequence_length
        assert (
            token_ids[bounds[-1] :] == tokenizer.eot_token
        ).all() and not position_ids[bounds[-1] :].any()
        segments = zip(
            bounds, bounds[1:], row["doc_ids"], row["copy_nos"], row["piece_nos"]
        )
        for start, end, doc_id, copy_no, piece_no in segments:
            assert position_ids[start:end].tolist() == list(range(end - start))
            chunks_by_doc[doc_id, copy_no][piece_no] = token_ids[start:end].tolist()
    document_counts = Counter()
    for (doc_id, _), chunks in chunks_by_doc.items():
        assert all(
            len(chunks[piece_no]) == sequence_length
            for piece_no in range(len(chunks) - 1)
        )
        *token_ids, last_token = (
            token for piece_no in range(len(chunks)) for token in chunks[piece_no]
        )
        assert last_token == tokenizer.eot_token and last_token not in token_ids
        document_counts[doc_id, tokenizer.decode(token_ids)] += 1
    return document_counts


@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_decreasing_matches_reference(lengths: list[int]):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 32), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    sequences = best_fit_decreasing(lengths, 32)
    assert sorted(
        sum(lengths[index] for index in indices) for indices in sequences
    ) == sorted(loads)
    assert sorted(sum(sequences, [])) == list(range(len(lengths)))


@given(st.text("ab 's1.\n\t\r\x1c\x85\xa0 é語🙂", max_size=40))
def test_word_encoder_matches_full_text_encoding(tokenizer, text: str):
    assert WordEncoder(tokenizer).encode(text).tolist() == [
        *tokenizer.encode_ordinary(text),
        tokenizer.eot_token,
    ]


def test_packed_files_are_readable_using_only_the_manifest(spark, tokenizer, tmp_path):
    write_packed(
        make_numbered_documents(spark, [" a a a", " a"]),
        tokenizer,
        str(tmp_path / "packed"),
        sequence_length=8,
    )
    manifest = json.loads((tmp_path / "packed" / "_manifest.json").read_text())
    [row] = pq.read_table(tmp_path / "packed").to_pylist()
    a = tokenizer.encode_single_token(" a")
    eot = manifest["end_mark"]
    assert np.frombuffer(row["token_ids"], manifest["token_type"]).tolist() == [
        a,
        a,
        a,
        eot,
        a,
        eot,
        eot,
        eot,
    ]
    assert np.frombuffer(row["position_ids"], manifest["position_type"]).tolist() == [
        0,
        1,
        2,
        3,
        0,
        1,
        0,
        0,
    ]
    assert row["cu_seqlens"] == [0, 4, 6] and row["doc_ids"] == [0, 1]


def test_sample_documents_round_trip_with_under_one_percent_padding(
    spark, sample_dir, tokenizer
):
    sequences = packed_sequences(spark, sample_dir).toArrow()
    assert unpack_documents(sequences, tokenizer, 2048) == Counter(
        (row["doc_id"], row["text"]) for row in supplied(sample_dir)
    )
    assert sum(sequences["n_tokens"].to_pylist()) > 0.99 * 2048 * len(sequences)


def test_edge_case_rows_are_packed_losslessly(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a <|endoftext|> b"),
        (5, " a" * 63),
    ]
    rows += [
        (6, " a" * 64),
        (7, prose(1, 20_000)),
        (8, "x" * 40_000 + " " * 40_000 + "🙂" * 9_000),
    ]
    packed_df = pack_documents(
        with_clashing_columns(make_documents(spark, rows)),
        tokenizer,
        64,
        shard_bytes=30_000,
    )
    assert unpack_documents(packed_df.toArrow(), tokenizer, 64) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_packing_is_deterministic_under_ties_and_repartitioning(spark, tokenizer):
    documents_df = make_numbered_documents(
        spark, [" a" * (n % 5) + f" {n % 7}" for n in range(300)]
    )
    single_partition_df, multi_partition_df = (
        pack_documents(documents_df.repartition(n), tokenizer, 16, shard_bytes=500)
        for n in (1, 7)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_duplicate_rows_do_not_skew_shards(spark, tokenizer):
    packed_df = pack_documents(
        make_documents(spark, [(1, "the same")] * 3000), tokenizer, 32, shard_bytes=3000
    )
    shard_sizes = [
        size for _, size in packed_df.groupBy("shard").sum("n_tokens").collect()
    ]
    assert sum(shard_sizes) == 3 * 3000 and max(shard_sizes) < 0.15 * sum(shard_sizes)


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert as_matrices(
        pack_documents(make_numbered_documents(spark, []), tokenizer).toArrow()
    ).token_ids.shape == (0, 2048)
