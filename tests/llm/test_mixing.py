"""Test that temperature weights meet their targets and that sampled documents follow those weights."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dwellmart.llm import mixing
from dwellmart.llm.mixing import (
    MixTarget,
    mix_sources,
    build_mixture_schedule,
    source_mixture,
    with_temperature_weights,
)
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import make_documents, supplied, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SIZES = {"web": 90_000, "books": 9_000, "law": 1_000}
SKEWED_ROWS = [
    (n, "word " * (n % 19), "web" if n % 10 else "books" if n % 50 else None)
    for n in range(3000)
]


def collect_weights(
    spark, sizes: dict[str, int], **target
) -> tuple[float, dict[str, float]]:
    sources_df = make_documents(
        spark, sizes.items(), "source string, source_tokens bigint"
    )
    rows = with_temperature_weights(
        sources_df, MixTarget(**{"budget_share": 1.0, **target})
    ).collect()
    return rows[0].exponent, {row.source: row.weight for row in rows}


def test_exponent_meets_target_entropy(spark):
    exponent, weights = collect_weights(spark, SIZES, entropy=0.8, max_epochs=100)
    assert (
        0.8
        <= -sum(weight * math.log(weight, 3) for weight in weights.values())
        < 0.80001
    )
    assert weights["web"] / weights["law"] == pytest.approx(90**exponent)
    assert sum(weights.values()) == pytest.approx(1)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    _, weights = collect_weights(spark, SIZES, entropy=0.99, max_epochs=4)
    assert 3.9999 < weights["law"] * 100_000 / SIZES["law"] <= 4


@pytest.mark.parametrize(
    ("sizes", "target", "exponent"),
    [
        (SIZES, {"entropy": 0.2}, 1),
        (SIZES, {"entropy": 1, "max_epochs": 100}, 0),
        (SIZES, {"budget_tokens": 10**9}, 1),
        ({"only": 5}, {}, 1),
        ({"a": 7, "b": 7}, {"entropy": 1}, 1),
    ],
)
def test_exponent_search_boundary_cases(
    spark, sizes: dict, target: dict, exponent: float
):
    assert collect_weights(spark, sizes, **target)[0] == pytest.approx(
        exponent, abs=1e-5
    )


def test_schedule_meets_source_token_budgets_in_permuted_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "SHELF_BITS", 3)
    target = MixTarget(
        entropy=0.8, max_epochs=5, budget_tokens=25_000, block_tokens=100
    )
    documents_df = make_documents(spark, SKEWED_ROWS, DOCUMENTS_SCHEMA)
    samples = sorted(
        build_mixture_schedule(documents_df, target).collect(),
        key=lambda row: (row.progress, row.document),
    )
    for source in ("web", "books", None):
        source_samples = [row for row in samples if row.source == source]
        assert sum(row.n_tokens for row in source_samples) == pytest.approx(
            source_samples[0].weight * 25_000, abs=11
        )
        counts_by_doc_id = Counter(row.document.doc_id for row in source_samples)
        counts = [
            counts_by_doc_id[doc_id]
            for doc_id, _, doc_source in SKEWED_ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 5
        early_tokens = sum(row.n_tokens for row in source_samples if row.progress < 0.2)
        assert early_tokens == pytest.approx(source_samples[0].weight * 5_000, abs=11)
    block_orders = defaultdict(dict)
    for row in samples:
        block_orders[row.source, row.epoch][row.block] = None
    first_epoch_blocks = list(block_orders["books", 0])
    second_epoch_blocks = list(block_orders["books", 1])
    assert first_epoch_blocks != second_epoch_blocks and sorted(
        first_epoch_blocks
    ) == sorted(second_epoch_blocks)
    repartitioned_samples = build_mixture_schedule(
        documents_df.repartition(7), target
    ).collect()
    assert sorted((row.document, row.epoch) for row in repartitioned_samples) == sorted(
        (row.document, row.epoch) for row in samples
    )


def test_sample_data_mixture_meets_budget_without_python_udfs(spark, sample_dir):
    result_df = source_mixture(spark, sample_dir)
    total_tokens = sum(len(row["text"].split()) + 1 for row in supplied(sample_dir))
    assert result_df.agg(F.sum("n_tokens")).first()[0] == total_tokens
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_balanced_sources_keep_each_document_once(spark):
    rows = [
        (n, "word " * (n % 19), "web" if n % 15 < 8 else "books") for n in range(300)
    ]
    assert (
        collect_sorted_rows(mix_sources(make_documents(spark, rows, DOCUMENTS_SCHEMA)))
        == rows
    )


def test_edge_case_rows_are_sampled_for_two_full_epochs(spark):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "x y", "a"),
        (3, "z", "b"),
        (3, "z", "b"),
        (3, "z", None),
    ]
    rows.append((4, "long " * 500_000, "b"))
    documents_df = with_clashing_columns(make_documents(spark, rows, DOCUMENTS_SCHEMA))
    mixed_df = mix_sources(documents_df, MixTarget(entropy=0, budget_share=2))
    assert mixed_df.dtypes == documents_df.dtypes
    assert Counter(
        collect_sorted_rows(mixed_df, "doc_id", "text", "source")
    ) == Counter(rows * 2)


def test_accepts_token_count_column(spark):
    documents_df = make_documents(
        spark, [(1, "", "a", 70), (2, "", "a", None)], f"{DOCUMENTS_SCHEMA}, size int"
    )
    schedule_df = build_mixture_schedule(
        documents_df, MixTarget(budget_share=1), col("size")
    )
    assert collect_sorted_rows(schedule_df, "document.doc_id", "n_tokens") == [
        (1, 70),
        (2, 1),
    ]


def test_handles_empty_input_and_rejects_zero_budget(spark):
    assert mix_sources(make_documents(spark, [], DOCUMENTS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="positive"):
        MixTarget(budget_tokens=0)
