"""Tests for SimHash, the trie join and near-duplicate grouping against brute-force reference implementations."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from dwellmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
    simhash_components,
)
from dwellmart.llm.trie_join import find_close_pairs
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    prose,
    supplied,
    with_clashing_columns,
)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int]) -> list[tuple[int, int]]:
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return sorted((doc_id, min(group)) for doc_id, group in groups.items())


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@given(st.text("abAÉé \t\n\x0b\x1c\xa0🙂", max_size=40))
def test_simhash_matches_reference(text: str):
    assert simhash(text.encode(), 3) == to_signed_int64(plain_simhash(text))


def test_simhash_does_not_truncate_long_text():
    text = prose(1, 40_000)
    assert simhash(text.encode(), 3) == to_signed_int64(plain_simhash(text))


@pytest.mark.parametrize(
    ("max_distance", "subtree_size"), [(0, 1000), (2, 1000), (5, 1000), (2, 3)]
)
def test_trie_join_finds_each_pair_within_hamming_distance_once(
    spark, max_distance: int, subtree_size: int
):
    rng = Random(3)
    values = {
        0,
        1 << 63,
        (1 << 64) - 1,
        *range(12),
        *(rng.getrandbits(64) for _ in range(60)),
    }
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        values.add(rng.choice(sorted(values)) ^ flip_mask)
    fingerprints_df = make_documents(
        spark, [(to_signed_int64(value),) for value in values], "fingerprint bigint"
    )
    actual = find_close_pairs(fingerprints_df, max_distance, subtree_size).collect()
    expected = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: plain_simhash(row["text"]) for row in supplied(sample_dir)
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_groups(fingerprints)
    ]
    assert collect_sorted_rows(simhash_components(spark, sample_dir)) == expected


def test_near_duplicate_grouping_is_transitive(spark):
    words = prose(1, 1200).split()
    texts = Random(1).sample(
        [" ".join(words[offset : offset + 1000]) for offset in range(200)], 200
    )
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    expected = reference_groups(fingerprints)
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(make_numbered_documents(spark, texts)),
            "doc_id",
            "component_id",
        )
        == expected
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 6
        for doc_id, component_id in expected
    )


def test_handles_edge_case_rows_and_large_duplicate_group(spark, as_if_large):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (None, text_a),
        (7, text_a.replace("a", "A")),
        (8, text_b),
        (8, text_b),
        (8, text_c),
    ]
    rows += [
        (None, "alone"),
        *[(doc_id, "a stock phrase") for doc_id in range(100, 400)],
    ]
    documents_df = with_clashing_columns(make_documents(spark, rows))
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, 7), (4, 4), (5, 4), (6, 4), (7, 7), (8, 8), (8, 8)],
        *[(doc_id, 100) for doc_id in range(100, 400)],
    ]
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (4,),
        (7,),
        (8,),
        (8,),
        (100,),
    ]


def test_deduplication_skips_aggregation_when_retained_rows_are_unique(spark):
    rows = [(1, prose(1, 50)), (2, prose(1, 50)), (2, prose(1, 50)), (3, prose(2, 50))]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
    ] and "Aggregate" not in get_physical_plan(deduplicated_df)


def test_empty_input_produces_no_groups(spark):
    assert (
        find_near_duplicate_groups(make_numbered_documents(spark, [])).collect() == []
    )
