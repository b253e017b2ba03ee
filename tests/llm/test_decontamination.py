"""Test benchmark item detection at any offset, and check the search steps against brute force."""

from __future__ import annotations

import math
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dwellmart.llm import decontamination
from dwellmart.llm.decontamination import (
    MatchRules,
    benchmark_leaks,
    drop_contaminated,
    with_benchmark_matches,
)
from dwellmart.llm.hamming import HammingIndex
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    prose,
    supplied,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def matches(spark, texts: list, items: list, **options) -> list[list[tuple]]:
    matched_df = with_benchmark_matches(
        make_numbered_documents(spark, texts),
        make_documents(spark, enumerate(items), ITEMS_SCHEMA),
        **options,
    )
    return [
        doc_matches
        for _, doc_matches in collect_sorted_rows(
            matched_df, "doc_id", "benchmark_matches"
        )
    ]


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_search_matches_brute_force(radius: int):
    rng = Random(radius)
    entries = [rng.getrandbits(64) for _ in range(50)] * 2
    queries = [
        entry ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for entry in entries
        for n in range(13)
    ]
    batches = HammingIndex(np.array(entries, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert {pair for batch in batches for pair in zip(*batch)} == {
        (query_idx, entry_idx)
        for query_idx, query in enumerate(queries)
        for entry_idx, entry in enumerate(entries)
        if (query ^ entry).bit_count() <= radius
    }


@pytest.mark.parametrize("size", [1, 6, 255, 256, 700, 2000])
def test_sliding_simhashes_match_per_window_computation(size: int):
    _, hashes = decontamination._hash_words(prose(1, 400) + " same" * 400)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    votes = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(hashes) - size + 1)
    ]
    actual = decontamination._window_simhashes(
        decontamination._cumulative_bit_counts(hashes, size), size
    )
    assert actual.tolist() == [
        sum(1 << bit for bit in np.flatnonzero(vote).tolist()) for vote in votes
    ]


@given(st.text(max_size=30))
def test_word_hashes_are_position_independent(text: str):
    text = f"{text} {text}".casefold()
    bounds, hashes = decontamination._hash_words(text)
    words = [text[start:end] for start, end in bounds]
    assert words == decontamination._split_words(text)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_sample_data_leaks_match_substring_search(spark, sample_dir):
    def normalise_text(row: dict) -> str:
        return " " + " ".join(re.findall(r"\w+", row["text"].casefold())) + " "

    items = {
        item["item_id"]: normalise_text(item)
        for item in supplied(sample_dir, "benchmark")
    }
    texts = {row["doc_id"]: normalise_text(row) for row in supplied(sample_dir)}
    expected = sorted(
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    )
    assert (
        collect_sorted_rows(benchmark_leaks(spark, sample_dir), "doc_id", "item_id")
        == expected
        != []
    )


@pytest.mark.parametrize(
    "options", [{}, {"rules": MatchRules(shingle_words=300)}, {"block_words": 150}]
)
def test_detects_items_of_any_length_at_any_offset(spark, options: dict):
    items = [prose(seed, n_words) for seed, n_words in enumerate([5, 19, 44, 300])]
    texts = [items[0], f"{prose(10, 7)} “{items[1].upper()}”!!"]
    texts += [
        f"{prose(11, 8170)} {items[2]} {prose(12, 90_000)}",
        f"{items[3]}\n{items[0]} {items[0]}",
        prose(13, 500),
    ]
    assert matches(spark, texts, items, **options) == [
        [(0, 1.0, 0)],
        [(1, 1.0, 7)],
        [(2, 1.0, 8170)],
        [(0, 1.0, 300), (3, 1.0, 0)],
        [],
    ]


def test_candidates_are_verified_by_shingle_overlap(spark):
    words = prose(1, 54).split()
    edited = [*words[:27], "changed", *words[28:]]
    shuffled = Random(1).sample(words, 54)
    texts = [
        " ".join(variant) for variant in (edited, shuffled, words[:27], words[27:])
    ]
    assert matches(spark, texts, [" ".join(words)]) == [[(0, 45 / 50, 0)], [], [], []]


def test_near_duplicate_detection_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", 100)
    items = [prose(n, n).split() for n in range(15, 60)]
    texts = []
    expected = []
    for item_id, item in enumerate(items):
        n, shingles = len(item), set(decontamination._iter_shingles(item, 5))
        n_trimmed = (n - 4) // 5
        edited = [*item[: n // 2], "x", "y", "z", *item[n // 2 + 3 :]]
        for variant in (
            item[n_trimmed:],
            item[:-n_trimmed],
            item[: -n_trimmed - 1],
            edited,
            item[n // 2 :] + item[: n // 2],
        ):
            words = [*prose(100 + n, 30).split(), *variant, *prose(200 + n, 30).split()]
            overlaps = [
                len(
                    shingles
                    & set(decontamination._iter_shingles(words[start : start + n], 5))
                )
                for start in range(len(words))
            ]
            similarity = round(max(overlaps) / len(shingles), 12)
            texts.append(" ".join(words))
            expected.append(
                [(item_id, similarity, overlaps.index(max(overlaps)))]
                if similarity >= 0.8
                else []
            )
    assert matches(spark, texts, [" ".join(item) for item in items]) == expected


def test_detects_document_containing_only_a_truncated_item(spark):
    items = [prose(n, n).split() for n in range(15, 60)]
    cases = [
        (item_id, item, n_trimmed)
        for item_id, item in enumerate(items)
        for n_trimmed in (1, len(item) // 10)
    ]
    texts = [
        " ".join(truncated)
        for _, item, n_trimmed in cases
        for truncated in (item[n_trimmed:], item[:-n_trimmed])
    ]
    expected = [
        [(item_id, round(1 - n_trimmed / (len(item) - 4), 12), 0)]
        for item_id, item, n_trimmed in cases
        for _ in range(2)
    ]
    assert matches(spark, texts, [" ".join(item) for item in items]) == expected


def test_detects_short_items_and_items_in_unsegmented_scripts(spark):
    # The questions and documents are synthetic.
    question = "小明有五个苹果他吃了两个又买了三个请问他现在还有几个苹果"
    items = ["Who wrote Frobnicator?", "quux", question, "แมวสามตัวกินปลากี่ตัว"]
    texts = [
        "So who wrote frobnicator, then",
        "a quux",
        f"Q1题目是{question}答案是六",
        question[:-3],
        f"ถาม{items[3]}นะ",
    ]
    assert matches(spark, [*texts, "who wrote quuxes", question[:12]], items) == [
        [(0, 1.0, 1)],
        [(1, 1.0, 1)],
        [(2, 1.0, 4)],
        [(2, 21 / 24, 0)],
        [(3, 1.0, 3)],
        [],
        [],
    ]


def test_shingles_shared_by_all_items_are_downweighted(spark):
    prefix = prose(100, 44)
    suffixes = [prose(seed, 6) for seed in range(20)]
    items = [f"{prefix} {suffix}" for suffix in suffixes]
    texts = [f"{prefix} {prose(101, 6)}"]
    assert matches(spark, texts, items) == [[]]
    expected_similarity = 40 * math.log(2) / (40 * math.log(2) + 6 * math.log(21))
    [doc_matches] = matches(spark, texts, items, rules=MatchRules(min_similarity=0.5))
    assert [match.similarity for match in doc_matches] == pytest.approx(
        [expected_similarity] * 20
    )


def test_handles_edge_case_documents_and_items(spark):
    item, null_id_item = prose(1, 20), prose(2, 20)
    benchmark_df = make_documents(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "of the"), (None, null_id_item)],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "of the"),
        (3, "of the"),
        (4, item),
        (4, item),
        (None, null_id_item),
    ]
    documents_df = with_clashing_columns(make_documents(spark, rows))
    actual = collect_sorted_rows(
        with_benchmark_matches(documents_df, with_clashing_columns(benchmark_df)),
        "doc_id",
        "benchmark_matches",
    )
    assert [row for row in actual if row[1]] == [
        (None, [(None, 1.0, 0)]),
        (3, [(4, 1.0, 0)]),
        (3, [(4, 1.0, 0)]),
        (4, [(1, 1.0, 0)]),
        (4, [(1, 1.0, 0)]),
    ]
    clean_df = drop_contaminated(documents_df, benchmark_df)
    assert clean_df.schema == documents_df.schema and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(1,), (2,)]
    short_items_ignored_df = drop_contaminated(
        documents_df, benchmark_df, MatchRules(min_item_words=5)
    )
    assert collect_sorted_rows(short_items_ignored_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]


def test_handles_empty_input(spark):
    assert matches(spark, [prose(1, 20)], []) == [[]]
    assert matches(spark, [], [prose(1, 20)]) == []


def test_documents_are_not_shuffled(spark):
    documents_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert "Exchange" not in get_physical_plan(
        drop_contaminated(
            documents_df, make_documents(spark, [(1, prose(1, 9))], ITEMS_SCHEMA)
        )
    )
