"""Tests for the shuffle size and output of jobs that filter and deduplicate wide records."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from dwellmart.operators import copies, sifting, sizing
from dwellmart.plans.load import load_records
from dwellmart.plans.staging import assign_slices
from dwellmart.records.parsing import to_history_rows, typed_listing_records
from dwellmart.records.rules import filter_complete_records
from dwellmart.sources.inputs import read_table
from dwellmart.sources.targets import FolderTarget
from tests.builders import make_dataframe, make_record, run, session_settings
from tests.comparison import get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def nothing_is_small(as_if_large, monkeypatch):
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)


def measure_shuffled_bytes(df: DataFrame) -> int:
    """Execute `df` and sum the uncompressed data sizes reported by its plan's Exchange nodes."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    total_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
    return total_bytes


def test_parsing_shuffles_only_candidate_duplicates(spark, make_data):
    records = [make_record(n, description_content="x" * 2000) for n in range(1000)]
    typed_df = typed_listing_records(
        spark, make_data(scraped_listings=records + records[:10])
    )
    assert 0 < measure_shuffled_bytes(typed_df) < 50 * 2000
    assert collect_sorted_rows(typed_df, "record_id") == [(n,) for n in range(1000)]


def test_parsing_deduplicates_only_identical_output_rows(spark, make_data):
    records = [make_record(n) for n in range(30)]
    records += [
        make_record(1),
        make_record(2, features=["Sol"]),
        make_record(3, features=["Pileta"]),
        make_record(4, title_address=None),
    ]
    records += [{**make_record(n), "record_id": None} for n in (5, 5, 6)] + [
        make_record(30, listing_price="", features=[None])
    ]
    data_dir = make_data(scraped_listings=records)
    typed_rows = collect_sorted_rows(typed_listing_records(spark, data_dir))
    assert [row[0] for row in typed_rows] == [None, None, *sorted([3, *range(31)])]
    all_rows_df = to_history_rows(
        filter_complete_records(read_table(spark, data_dir, "scraped_listings")),
        "record_id",
    )
    assert typed_rows == collect_sorted_rows(all_rows_df.distinct())


@pytest.mark.parametrize(
    ("n_ids", "n_copied", "is_filtered"),
    [(0, 0, True), (20, 0, True), (20, 2, True), (20, 3, False), (3, 2, False)],
)
def test_broadcast_filter_is_skipped_for_too_many_duplicate_keys(
    spark, make_data, monkeypatch, n_ids, n_copied, is_filtered
):
    monkeypatch.setattr(copies, "MAX_REPEATED_KEYS", 2)
    data_dir = make_data(
        scraped_listings=[make_record(n) for n in [*range(n_ids), *range(n_copied)]]
    )
    records_df = read_table(spark, data_dir, "scraped_listings")
    ids_df = copies.transform_and_deduplicate(
        lambda df: df.select("record_id"), records_df, "record_id"
    )
    assert ("BroadcastExchange" in get_physical_plan(ids_df)) == is_filtered
    assert collect_sorted_rows(ids_df) == [(n,) for n in range(n_ids)]


def test_slicing_shuffles_each_record_once_with_only_row_number_overhead(
    spark, make_data
):
    rows = [make_record(n) for n in range(200)]
    unique_df, duplicated_df = (
        read_table(spark, make_data(scraped_listings=input_rows), "scraped_listings")
        for input_rows in (rows, rows + rows[:1] * 100)
    )
    row_numbers_df = unique_df.selectExpr("record_id", "record_id AS row_no")
    baseline_bytes = measure_shuffled_bytes(
        unique_df.repartition("record_id")
    ) + measure_shuffled_bytes(row_numbers_df.repartition("record_id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert (
            measure_shuffled_bytes(assign_slices(duplicated_df)) < 1.02 * baseline_bytes
        )


def test_slicing_preserves_null_text_and_numbers_each_position_of_an_id(spark):
    rows = [
        make_record(1, title_address=None, features=[None, ""]),
        make_record(2, pos=None),
        make_record(3),
        make_record(3, pos=9),
    ]
    rows += [
        {**make_record(4), "record_id": None},
        make_record(5, run_ts=None),
        make_record(6, run_ts=run(2), features=[]),
    ]
    records_df = make_dataframe(spark, "scraped_listings", rows * 2)
    staged_df = assign_slices(records_df, slice_size=2)
    assert staged_df.columns == [*records_df.columns, "row_no", "slice_no"]
    assert collect_sorted_rows(
        staged_df, "record_id", "row_no", "slice_no", "title_address", "features"
    ) == [
        (1, 2, 1, None, [None, ""]),
        (2, 1, 1, "Calle 2", None),
        (3, 3, 2, "Calle 3", None),
        (3, 5, 3, "Calle 3", None),
        (6, 1, 1, "Calle 6", []),
    ]
    assert assign_slices(make_dataframe(spark, "scraped_listings", [])).isEmpty()


def test_load_shuffles_few_records_beyond_those_appended(
    spark, make_data, tmp_path, monkeypatch
):
    target = FolderTarget(spark, tmp_path / "history").create(
        make_dataframe(spark, "listing_history", [])
    )
    monkeypatch.setattr(target, "append", lambda rows: rows)
    rows = [make_record(n, n % 5, description_content="x" * 2000) for n in range(500)]
    rows += [
        rows[0],
        {**make_record(7), "record_id": None},
        make_record(500, title_address=None),
    ]
    records_df = read_table(spark, make_data(scraped_listings=rows), "scraped_listings")
    appended_df = load_records(records_df, target, str(tmp_path))
    assert collect_sorted_rows(appended_df, "listing_id") == [
        (str(n),) for n in range(5)
    ]
    assert 0 < measure_shuffled_bytes(appended_df) < 25 * 2000


def test_bloom_prefilter_is_skipped_above_key_limit(spark, monkeypatch):
    monkeypatch.setattr(sifting, "MAX_WANTED_KEYS", 2)
    df = spark.range(50)
    assert [
        sifting.bloom_prefilter(df, spark.range(n_keys), "id").count()
        for n_keys in (0, 2, 3)
    ] == [0, 2, 50]
