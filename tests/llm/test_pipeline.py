"""Tests that the corpus pipeline applies every stage, including on edge-case rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from dwellmart.sources.workspace import materialize
from tests.llm.corpora import make_documents, prose, with_clashing_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = prose(1000, 30, "abcdef")
CLEAN_ROWS = [
    (
        n,
        prose(n, 80, "abcdef" if n % 2 else "uvwxyz"),
        "aa" if n % 2 else "zz",
        "web" if n % 5 else "books",
        0,
    )
    for n in range(100)
]
EDGE_CASE_ROWS = [
    (100, None, "aa", "web", None),
    (101, "", None, None, 0),
    (102, "1234 ...", "aa", "web", 8),
    (103, CLEAN_ROWS[1][1].upper(), None, "web", 0),
    CLEAN_ROWS[2],
    (104, f"{prose(104, 60, 'abcdef')} {BENCHMARK_ITEM}", "aa", "web", 0),
    (None, prose(105, 300, "abcdef"), None, None, None),
    (106, prose(106, 5000, "uvwxyz"), "zz", "books", 0),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_documents(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def count_packed_ids(sequences_df) -> Counter:
    rows = sequences_df.collect()
    return Counter(
        doc_id
        for row in rows
        for doc_id, piece_no in zip(row.doc_ids, row.piece_nos)
        if piece_no == 0
    )


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    with_clashing_columns(
        make_documents(spark, CLEAN_ROWS + EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    id_counts = [Counter(row[0] for row in CLEAN_ROWS + EDGE_CASE_ROWS)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, input_df, data_dir))
        assert output_df.dtypes == input_df.dtypes
        assert {tuple(row)[:5] for row in output_df.collect()} <= {
            *CLEAN_ROWS,
            *EDGE_CASE_ROWS,
        }
        id_counts.append(Counter(row.doc_id for row in output_df.collect()))
        input_df = output_df
    dropped_ids = [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [[100, 101, 102], [2, 103], [104]]
    assert id_counts[4][None] == 2 and 0 < len(id_counts[3] - id_counts[4]) < 50
    assert count_packed_ids(corpus_pipeline.run(spark, data_dir)) == id_counts[4]


def test_pipeline_tolerates_invalid_utf8(spark, data_dir):
    # Synthetic text, deliberately corrupted with invalid UTF-8 bytes.
    corrupted_text = concat("text", lit(b" \xff\xc3").cast("string"))
    make_documents(spark, CLEAN_ROWS, DOCUMENTS_SCHEMA).withColumn(
        "text", corrupted_text
    ).write.parquet(f"{data_dir}/documents.parquet")
    assert len(count_packed_ids(corpus_pipeline.run(spark, data_dir))) > 60


def test_empty_input_produces_no_sequences(spark, data_dir):
    make_documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
