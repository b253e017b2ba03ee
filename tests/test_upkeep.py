"""Tests for compaction, schema evolution and export of the history table."""

from __future__ import annotations

import csv
from datetime import datetime
from itertools import product
from random import Random

import pytest

from dwellmart.history.compaction import compact_history
from dwellmart.history.export import export_as_text, read_text_export
from dwellmart.history.widening import NEW_COLUMNS, FeatureColumn, add_feature_columns
from dwellmart.sources.schemas import LISTING_HISTORY
from dwellmart.sources.targets import FolderTarget
from dwellmart.sources.workspace import Folder
from tests.builders import make_dataframe, make_record, run, session_settings, stored
from tests.comparison import collect_sorted_rows


def create_history_target(spark, path, *batches: list[dict]) -> FolderTarget:
    target = FolderTarget(spark, path).create(
        make_dataframe(spark, "listing_history", batches[0])
    )
    for batch in batches[1:]:
        target.append(make_dataframe(spark, "listing_history", batch))
    return target


def refuse_commits(*_) -> None:
    raise OSError("the storage is away")


def test_only_old_partitions_with_small_files_are_compacted(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        stored(1, -40),
        stored(2, -30),
        stored(2, -30),
        stored(3, -29),
        stored(4),
    ]
    target = create_history_target(
        spark, tmp_path, first_batch, [stored(5, -30), stored(6, -29)]
    )
    rows_before = collect_sorted_rows(target.read())
    files_before = set(target.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(Folder, "move_to", refuse_commits)
        compact_history(target)
    assert set(target.read().inputFiles()) == files_before

    report = collect_sorted_rows(compact_history(target))
    assert [row[1:] for row in report] == [
        (True, 1, 1),
        (True, 2, 1),
        (False, 2, 2),
        (False, 1, 1),
    ]
    compacted_df = FolderTarget(spark, tmp_path).read()
    assert collect_sorted_rows(compacted_df) == rows_before
    assert files_before - set(compacted_df.inputFiles()) == {
        file for file in files_before if str(run(-30).date()) in file
    }
    batches = target.table.batches()
    compact_history(target)
    assert target.table.batches() == batches


def test_large_partition_is_compacted_into_files_near_target_size(spark, tmp_path):
    rng = Random(1)
    rows = [
        stored(n, -40, description_content=rng.randbytes(500).hex()) for n in range(600)
    ]
    target = create_history_target(spark, tmp_path, [stored("latest")])
    target.table.append(make_dataframe(spark, "listing_history", rows).repartition(20))
    compact_history(target, file_bytes=150_000)
    file_sizes = [
        size for day, size in target.files().collect() if day == run(-40).date()
    ]
    assert (
        len(file_sizes) > 2 and 75_000 <= min(file_sizes) and max(file_sizes) < 300_000
    )
    assert target.read().count() == 601


def test_new_columns_are_backfilled_from_latest_record_with_features(spark, tmp_path):
    target = create_history_target(
        spark,
        tmp_path,
        [stored("a"), stored("a"), stored("b", -1), stored("c"), stored("")],
    )
    records = [
        make_record(9, "a", features=["Orientación:Sur"]),
        make_record(
            1,
            "a",
            run_ts=run(2),
            features=["Balcón", "Orientación:Sur", "Orientación: Norte"],
            listing_price=None,
        ),
        make_record(2, "a", run_ts=run(3), features=[]),
        make_record(3, "b", features=["Balcón"]),
        make_record(4, "b", features=["Balcón:No", "Orientación"]),
        make_record(5, "", features=["Balcón"]),
    ]
    expected = [
        ("", None, None),
        ("a", True, "Norte"),
        ("a", True, "Norte"),
        ("b", False, None),
        ("c", None, None),
    ]
    for scraped_records in (records, records, []):
        add_feature_columns(
            target,
            make_dataframe(spark, "scraped_listings", scraped_records),
            NEW_COLUMNS,
        )
        evolved_df = FolderTarget(spark, tmp_path).read()
        assert evolved_df.columns == [
            *LISTING_HISTORY.names,
            "balcony_ind",
            "orientation",
        ]
        assert (
            collect_sorted_rows(evolved_df, "listing_id", "balcony_ind", "orientation")
            == expected
        )


def test_failed_schema_evolution_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    target = create_history_target(spark, tmp_path, [stored(1)])
    records_df = make_dataframe(spark, "scraped_listings", [])
    with pytest.raises(ValueError, match="pool_ind"):
        add_feature_columns(
            target, records_df, [FeatureColumn("pool_ind", "Piscina", "indicator")]
        )
    monkeypatch.setattr(Folder, "move_to", refuse_commits)
    with pytest.raises(OSError, match="away"):
        add_feature_columns(target, records_df, NEW_COLUMNS)
    assert target.read().schema == LISTING_HISTORY and target.read().count() == 1


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    fragments = [
        "",
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\\N",
        "é🙂",
        "\x00",
        "\ufeff",
    ]
    texts = [
        None,
        *sorted({"".join(parts) for parts in product(fragments, repeat=3)}),
        "x" * 3_000_000,
    ]
    rows = [
        stored(
            text or "007", title_address="x", listing_url="", description_content=text
        )
        for text in texts
    ]
    history_df = make_dataframe(spark, "listing_history", rows)
    compared_columns = history_df.drop("process_dt", "process_dttm").columns
    assert collect_sorted_rows(
        export_as_text(history_df, tmp_path), *compared_columns
    ) == collect_sorted_rows(history_df, *compared_columns)


def test_export_ignores_session_time_zone_and_replaces_previous_export(spark, tmp_path):
    export_as_text(
        make_dataframe(spark, "listing_history", [stored("earlier")]), tmp_path
    )
    # This timestamp falls in the DST spring-forward gap, so it does not exist in the session time zone.
    row = stored('a "b", c', process_dttm=datetime(2024, 3, 10, 2, 5, 9, 999_999))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        schema = export_as_text(
            make_dataframe(spark, "listing_history", [row]), tmp_path
        ).schema
    expected = ('a "b", c', "2024-06-30", "2024-03-10 02:05:09 UTC")
    assert collect_sorted_rows(
        read_text_export(spark, tmp_path, schema), *schema.names[:3]
    ) == [expected]
    header, data_row = csv.reader(
        next(tmp_path.glob("batch=1/*.csv")).read_text().splitlines()
    )
    assert header == LISTING_HISTORY.names and tuple(data_row[:3]) == expected
