"""Tests that streaming jobs match batch results despite out-of-order deliveries, duplicates and crashes."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from dwellmart.plain_sql import load_sql
from dwellmart.sources.tables import BatchTable
from dwellmart.sources.targets import FolderTarget
from dwellmart.streaming.deliveries import write_delivery
from dwellmart.streaming.pages import (
    union_crawled_pages,
    extract_landed_pages,
    load_landed_runs,
    track_fetch_backlog,
    watch_fetch_health,
)
from dwellmart.streaming.records import keep_first_records, raise_alerts, track_prices
from tests.awkward import build_edge_case_tables
from tests.builders import (
    make_listing_page,
    make_dataframe,
    make_result_page,
    run,
    stored,
    write_tables,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows

TABLES = build_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), TABLES)


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that crashes a job after it commits to a table but before the stream checkpoints its progress."""
    original_commit = BatchTable.commit

    def run_and_crash(job, table: str) -> None:
        def commit_and_fail(self: BatchTable, staged) -> list[int]:
            batch_numbers = original_commit(self, staged)
            if self.folder.path.endswith(table):
                raise OSError("the machine is gone")
            return batch_numbers

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="machine is gone"
        ):
            patch.setattr(BatchTable, "commit", commit_and_fail)
            job()

    return run_and_crash


@pytest.fixture
def disturbed(spark, tmp_path, crash_after_writing):
    """Return a runner that feeds a job two overlapping, out-of-order deliveries, crashing once on the second."""

    def run_with_faults(job, table: str, *sources: str):
        def deliver_chunks(start: int, end: int) -> None:
            for name in sources:
                chunk_size = len(TABLES[name]) // 3 + 1
                write_delivery(
                    make_dataframe(
                        spark, name, TABLES[name][start * chunk_size : end * chunk_size]
                    ),
                    str(tmp_path / name),
                )

        def run_job():
            return job(
                *[str(tmp_path / name) for name in sources], str(tmp_path / "work")
            )

        deliver_chunks(1, 3)
        run_job()
        deliver_chunks(0, 2)
        crash_after_writing(run_job, table)
        return run_job()

    return run_with_faults


@pytest.mark.parametrize(
    ("job", "table", "sources", "statement"),
    [
        (keep_first_records, "adverts", ["scraped_listings"], "stream_advert_dedup"),
        (track_prices, "prices", ["scraped_listings"], "stream_price_tracker"),
        (watch_fetch_health, "windows", ["listing_pages"], "stream_fetch_health"),
        (
            track_fetch_backlog,
            "backlog",
            ["search_pages", "listing_pages"],
            "stream_link_fetch_join",
        ),
    ],
)
def test_streaming_aggregations_match_batch_results(
    spark, data_dir, disturbed, job, table, sources, statement
):
    result = disturbed(lambda *dirs: job(spark, *dirs), table, *sources)
    assert_matches_sql(result.read(), load_sql(statement), data_dir)


def test_alerts_are_appended_exactly_once(spark, data_dir, disturbed):
    history_df, subscribers_df = (
        make_dataframe(spark, name, TABLES[name])
        for name in ("listing_history", "subscribers")
    )
    alerts = disturbed(
        lambda landing_dir, work_dir: raise_alerts(
            landing_dir, history_df, subscribers_df, work_dir
        ),
        "alerts",
        "scraped_listings",
    )
    assert_matches_sql(alerts.read(), load_sql("stream_preference_alerts"), data_dir)


def test_each_page_is_routed_to_exactly_one_table(spark, disturbed):
    records, rejects = disturbed(
        lambda *dirs: extract_landed_pages(spark, *dirs), "records", "listing_pages"
    )
    routed_ids = collect_sorted_rows(records.read(), "fetch_id") + collect_sorted_rows(
        rejects.read(), "fetch_id"
    )
    assert sorted(routed_ids) == sorted(
        {(page["fetch_id"],) for page in TABLES["listing_pages"]}
    )
    assert {"description_content", "features"} <= set(records.read().columns)


def test_load_is_idempotent_for_replayed_or_redelivered_runs(
    spark, tmp_path, crash_after_writing
):
    target = FolderTarget(spark, tmp_path / "history").create(
        make_dataframe(spark, "listing_history", [stored(1)])
    )

    def deliver_run(day: int, listing_ids: list[int]) -> None:
        search_pages_df = make_dataframe(
            spark, "search_pages", [make_result_page(day, listing_ids, run_ts=run(day))]
        )
        listing_pages_df = make_dataframe(
            spark,
            "listing_pages",
            [make_listing_page(day * 10 + n, n, run_ts=run(day)) for n in listing_ids],
        )
        write_delivery(
            union_crawled_pages(search_pages_df, listing_pages_df),
            str(tmp_path / "landing"),
        )

    def run_load() -> None:
        load_landed_runs(
            spark, str(tmp_path / "landing"), target, str(tmp_path / "work")
        )

    deliver_run(1, [1, 2])
    crash_after_writing(run_load, "history")
    deliver_run(2, [2, 3])
    deliver_run(1, [1, 2])
    run_load()
    assert collect_sorted_rows(target.read(), "listing_id", "process_dttm") == [
        ("1", run(0)),
        ("2", run(1)),
        ("3", run(2)),
    ]
