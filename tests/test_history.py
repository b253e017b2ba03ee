"""Tests for querying, validating, repairing and merging the listing history."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from dwellmart.history.adhoc import run_sql
from dwellmart.history.current import create_current_table, merge_runs
from dwellmart.history.quality import find_violations, repair_history
from dwellmart.plans.staging import assign_slices, build_slice_log
from tests.builders import make_dataframe, make_record, run, stored
from tests.comparison import collect_sorted_rows


def test_run_sql_binds_parameters_and_propagates_errors(spark):
    history = make_dataframe(
        spark, "listing_history", [stored(1), stored("1' OR 'a' = 'a")]
    )
    statement = "SELECT count(*) AS found FROM adverts WHERE listing_id = :id"
    assert run_sql(
        history, statement, {"id": "1' OR 'a' = 'a"}, table="adverts"
    ).first().asDict() == {"found": 1}
    with pytest.raises(AnalysisException, match="floor_no"):
        run_sql(history, "SELECT floor_no FROM listing_history")


def test_repair_preserves_schema_and_is_idempotent(spark):
    history = make_dataframe(
        spark,
        "listing_history",
        [stored(1, title_address="🏠" * 200), stored(1, day=1), stored("")] * 2,
    )
    repaired = repair_history(history)
    assert repaired.dtypes == history.dtypes
    assert collect_sorted_rows(repaired, "listing_id", "title_address") == [
        ("", "Calle "),
        ("1", "🏠" * 150),
    ]
    assert collect_sorted_rows(repair_history(repaired)) == collect_sorted_rows(
        repaired
    )


def test_row_is_reported_once_per_violated_rule(spark):
    history = make_dataframe(
        spark,
        "listing_history",
        [stored(1), stored(1, day=1, listing_price="Consultar precio")],
    )
    assert collect_sorted_rows(
        find_violations(history), "rule_name", "process_dttm"
    ) == [
        ("appended_again", run(1)),
        ("hidden_price", run(1)),
    ]


def test_merge_runs_is_order_independent_and_idempotent(spark, tmp_path):
    table = create_current_table(
        make_dataframe(spark, "listing_history", [stored("back"), stored("cut")]),
        tmp_path,
    )
    first_run = [
        make_record(1, "back", listing_price="$ 1"),
        make_record(2, "new", listing_price="$ 1"),
    ]
    second_run = [
        make_record(n, name, run_ts=run(2)) for n, name in enumerate(["back", "new"], 3)
    ]
    second_run.append(make_record(5, "cut", run_ts=run(2), listing_price="$ 2"))
    for batch in (second_run, first_run):
        merge_runs(table, make_dataframe(spark, "scraped_listings", batch))
    assert collect_sorted_rows(
        table.read(), "listing_id", "listing_price", "first_seen", "last_seen", "state"
    ) == [
        ("back", "$ 100.000", run(0), run(2), "unchanged"),
        ("cut", "$ 2", run(0), run(2), "updated"),
        ("new", "$ 100.000", run(1), run(2), "inserted"),
    ]
    assert merge_runs(
        table, make_dataframe(spark, "scraped_listings", first_run + second_run)
    ).isEmpty()


def test_run_with_only_full_slices_ends_with_empty_slice(spark):
    rows = [make_record(record_id, pos=-record_id) for record_id in range(1, 5)] + [
        make_record(5, run_ts=run(2))
    ]
    staged = assign_slices(
        make_dataframe(spark, "scraped_listings", rows * 2), slice_size=2
    )
    assert collect_sorted_rows(staged, "record_id", "slice_no") == [
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    assert collect_sorted_rows(build_slice_log(staged, slice_size=2)) == [
        (run(1), 1, 3, 2, 4, 3),
        (run(1), 2, 3, 2, 2, 1),
        (run(1), 3, 3, 0, None, None),
        (run(2), 1, 1, 1, 5, 5),
    ]
