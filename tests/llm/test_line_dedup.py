"""Test line deduplication against hand-written expected results and a reference SQL query."""

from __future__ import annotations

from dwellmart.llm import line_dedup
from dwellmart.llm.fingerprints import LENGTH_MASK, with_fingerprint
from dwellmart.llm.line_dedup import (
    apply_keep_bitmaps,
    deduplicated_lines,
    build_keep_bitmaps,
)
from dwellmart.plain_sql import load_sql
from tests.builders import session_settings
from tests.comparison import assert_same_rows, collect_sorted_rows, run_in_duckdb
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    with_clashing_columns,
)

FOOTER = "Thanks for reading"


def collect_deduplicated_rows(documents_df) -> list[tuple]:
    return collect_sorted_rows(
        apply_keep_bitmaps(documents_df, build_keep_bitmaps(documents_df)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    _, expected = run_in_duckdb(load_sql("deduplicated_lines"), sample_dir)
    assert_same_rows(
        collect_sorted_rows(deduplicated_lines(spark, sample_dir)), expected
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)


def test_applies_line_normalisation_and_minimum_length(spark):
    first = f"{FOOTER}\n123456789\nééééé🙂🙂🙂🙂\n0123456789\nÉcole normale\n{FOOTER}"
    second = f" \t{FOOTER.upper()}\r\n123456789\nééééé🙂🙂🙂🙂\n0123456789\nécole normale\n\xa0{FOOTER}\n"
    assert collect_deduplicated_rows(
        make_numbered_documents(spark, [first, second, FOOTER])
    ) == [
        (0, first, 6, 0),
        (1, f"123456789\nééééé🙂🙂🙂🙂\nécole normale\n\xa0{FOOTER}\n", 7, 2),
        (2, "", 1, 1),
    ]


def test_bitmaps_store_line_ranges_without_text(spark):
    long_text = "\n".join(
        FOOTER if n == 70_000 else f"line number {n}" for n in range(100_000)
    )
    bitmaps = {
        row.document.doc_id: row
        for row in build_keep_bitmaps(
            make_numbered_documents(spark, [FOOTER, long_text])
        ).collect()
    }
    assert bitmaps[1].keep_bitmap == [(0, 70_000), (70_001, 100_000)]
    assert list(bitmaps[1].asDict()) == [
        "document",
        "n_lines",
        "n_dropped",
        "keep_bitmap",
    ]


def test_frequent_line_is_deduplicated_across_batches_and_emitted_once_per_partition(
    spark, as_if_large
):
    documents_df = make_numbered_documents(
        spark, [f"{FOOTER}\nline of document {n}\n{FOOTER}" for n in range(200)]
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert [row[3] for row in collect_deduplicated_rows(documents_df)] == [0] + [
            2
        ] * 199
    for input_df in (documents_df, make_documents(spark, [(1, FOOTER)] * 200)):
        first_occurrences_df = line_dedup._keep_first_occurrences(
            line_dedup._hash_lines(input_df, 10)
        )
        assert (
            first_occurrences_df.filter("line_no = 0").count()
            == input_df.rdd.getNumPartitions()
        )


def test_deduplicated_output_chains_into_downstream_operator(spark):
    documents_df = make_numbered_documents(spark, [FOOTER, f"{FOOTER}\nend"])
    result_df = with_fingerprint(
        apply_keep_bitmaps(documents_df, build_keep_bitmaps(documents_df))
    )
    assert [
        digests[0] & LENGTH_MASK
        for _, digests in collect_sorted_rows(result_df, "doc_id", "fingerprint")
    ] == [len(FOOTER), 3]


def test_handles_edge_case_rows(spark):
    other_line = "a line of its own"
    rows = [
        (1, None),
        (2, ""),
        (None, FOOTER),
        (3, FOOTER),
        (3, FOOTER),
        (3, other_line),
        (4, f"{other_line}\n"),
    ]
    assert collect_deduplicated_rows(
        with_clashing_columns(make_documents(spark, rows))
    ) == [
        (None, "", 1, 1),
        (1, "", 1, 0),
        (2, "", 1, 0),
        (3, FOOTER, 1, 0),
        (3, FOOTER, 1, 0),
        (3, other_line, 1, 0),
        (4, "", 2, 1),
    ]


def test_shared_line_is_kept_once_for_different_texts_with_same_id(spark):
    duplicate_id_df = make_documents(spark, [(1, f"a\n{FOOTER}"), (1, f"b\n{FOOTER}")])
    assert sorted(row[3] for row in collect_deduplicated_rows(duplicate_id_df)) == [
        0,
        1,
    ]


def test_handles_empty_input(spark):
    assert collect_deduplicated_rows(make_numbered_documents(spark, [])) == []
