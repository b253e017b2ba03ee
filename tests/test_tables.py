"""Tests for output tables, history targets and the shared work directory."""

from __future__ import annotations

import tempfile
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from dwellmart.plans.steps import run_concurrently
from dwellmart.sources.tables import (
    BatchTable,
    KeyedTable,
    MissingColumnsError,
    MissingTableError,
)
from dwellmart.sources.targets import CatalogTarget, FolderTarget, WarehouseTarget
from dwellmart.sources.workspace import (
    checkpoint,
    new_work_dir,
    scratch_scope,
    shared_root,
    materialize,
)
from tests.builders import make_dataframe, stored
from tests.comparison import collect_sorted_rows


def test_append_aligns_batch_to_table_schema_by_column_name(spark, tmp_path):
    BatchTable(spark, tmp_path).append(spark.sql("SELECT 1L AS a, 'x' AS b"))
    table = BatchTable(spark, tmp_path)
    assert collect_sorted_rows(
        table.append(spark.sql("SELECT 'y' AS b, true AS extra, 2 AS a"))
    ) == [(2, "y")]
    assert table.read().dtypes == [("a", "bigint"), ("b", "string")]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (1, "x", 0),
        (2, "y", 1),
    ]


def test_append_with_missing_column_writes_nothing(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    table.append(spark.sql("SELECT 1 AS a, 2 AS b"))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(MissingColumnsError, match="target: b"):
        table.append(spark.sql("SELECT 3 AS a"))
    assert set(tmp_path.rglob("*")) == paths_before


def test_failed_upsert_preserves_previous_state(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.sql("SELECT 1L AS id, 'old' AS value"))
    failing_df = spark.range(100, numPartitions=4).withColumn(
        "value", expr("if(id = 99, raise_error('disk'), 'new')")
    )
    with pytest.raises(Exception, match="disk"):
        table.upsert(failing_df)
    assert collect_sorted_rows(KeyedTable(spark, tmp_path, ["id"]).read()) == [
        (1, "old")
    ]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(
        spark.createDataFrame([(1, "a"), (2, "a"), (None, "a")], "id int, value string")
    )
    table.upsert(
        spark.createDataFrame(
            [(2, None), (None, "b"), (3, "b")], "id int, value string"
        )
    )
    expected = [(None, "b"), (1, "a"), (2, None), (3, "b")]
    assert collect_sorted_rows(table.read()) == expected
    assert table.compact() == [0, 1]
    assert collect_sorted_rows(table.changes.read([2])) == expected
    table.upsert(spark.createDataFrame([(3, "c")], "id int, value string"))
    current_df = KeyedTable(spark, tmp_path, ["id"]).read()
    assert collect_sorted_rows(current_df) == [*expected[:-1], (3, "c")]
    assert {Path(file).parent.name for file in current_df.inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_reading_missing_target_or_creating_existing_target_raises(spark, tmp_path):
    for missing_target in (
        FolderTarget(spark, tmp_path),
        CatalogTarget(spark, "no_such_table"),
    ):
        with pytest.raises(MissingTableError):
            missing_target.read()
    target = FolderTarget(spark, tmp_path).create(
        make_dataframe(spark, "listing_history", [])
    )
    with pytest.raises(FileExistsError):
        target.create(target.read())


def test_catalog_target_preserves_column_order(spark):
    make_dataframe(spark, "listing_history", [stored(1)]).write.partitionBy(
        "process_dt"
    ).saveAsTable("by_load_day")
    target = CatalogTarget(spark, "by_load_day")
    appended_df = target.append(
        make_dataframe(spark, "listing_history", [stored(2, day=1)])
    )
    assert appended_df.columns[-1] == "process_dt"
    assert appended_df.first().asDict().items() >= stored(2, day=1).items()
    assert collect_sorted_rows(target.read(), "listing_id") == [("1",), ("2",)]


def test_warehouse_target_batches_inserts_and_partitions_by_listing_id(
    spark, monkeypatch
):
    history_df = make_dataframe(spark, "listing_history", [stored(1)]).select(
        "title_address", "listing_id"
    )
    inserts = []

    def fake_jdbc_write(writer, url, table, mode, properties):
        inserts.append(
            (
                writer._df,
                (url, table, mode, properties["batchsize"], properties["password"]),
            )
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", lambda *_, properties: history_df)
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    # The JDBC URL and credentials are dummy values for this test.
    target = WarehouseTarget(
        spark,
        "shop.adverts",
        "jdbc:none://host",
        "someone",
        "not-a-secret",
        rows_per_insert=20,
    )
    target.append(
        make_dataframe(
            spark,
            "listing_history",
            [stored(n % 5, title_address=str(n)) for n in range(40)],
        )
    )
    ((written_df, jdbc_args),) = inserts
    assert jdbc_args == (
        "jdbc:none://host",
        "shop.adverts",
        "append",
        "20",
        "not-a-secret",
    )
    assert written_df.columns == history_df.columns
    assert (
        len(set(written_df.select("listing_id", spark_partition_id()).collect())) == 5
    )
    assert not any(
        secret in repr(target) for secret in ("host", "someone", "not-a-secret")
    )


def test_work_dirs_and_checkpoints_use_configured_root(spark):
    root = shared_root(spark)
    assert new_work_dir(spark, "a").startswith(root) and new_work_dir(
        spark, "a"
    ) != new_work_dir(spark, "a")
    assert checkpoint(spark.range(3)).count() == 3
    assert Path(root).name in spark.sparkContext.getCheckpointDir()


def test_only_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    for session.sparkContext.master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_root(session)
    session.sparkContext.master = "local[2]"
    root = shared_root(session)
    assert Path(root).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(root)


def test_scratch_scope_deletes_all_but_retained_table(spark):
    with scratch_scope() as retain:
        scratch_dfs = [
            materialize(spark.range(3)),
            *run_concurrently(spark, lambda: materialize(spark.range(3))),
        ]
        retained_df = retain(scratch_dfs[0])
    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (*scratch_dfs, retained_df)
    ]
    assert [file.exists() for file in files] == [False, False, True]
