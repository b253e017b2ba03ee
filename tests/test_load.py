"""Tests for the load jobs, their entry points and the daily pipeline."""

from __future__ import annotations

import json
import logging

import pytest
from pyspark.sql import DataFrameReader

from dwellmart.cli import main
from dwellmart.plans import settings
from dwellmart.plans.daily import DIGEST_PAGES, DIGESTS, DailyPipeline, run_daily_chain
from dwellmart.plans.journal import OUTBOX, STEP_LOG
from dwellmart.plans.load import (
    PAGE_REJECTS,
    PAGE_VALUE_REJECTS,
    RECORD_REJECTS,
    RESULT_PAGE_REJECTS,
    RUN_LOG,
    load_pages,
    load_records,
)
from dwellmart.plans.staging import stage_in_slices
from dwellmart.plans.standalone import load_from_environment
from dwellmart.plans.steps import with_retries
from dwellmart.sources.inputs import table_path
from dwellmart.sources.schemas import LISTING_HISTORY
from dwellmart.sources.tables import (
    BatchTable,
    KeyedTable,
    MissingColumnsError,
    MissingTableError,
)
from dwellmart.sources.targets import CatalogTarget, FolderTarget, WarehouseTarget
from dwellmart.sources.workspace import Folder
from tests.builders import (
    make_listing_page,
    make_dataframe,
    make_record,
    make_result_page,
    run,
    stored,
    url,
)
from tests.comparison import collect_sorted_rows

LARGE_PROPERTY_FIELDS = {
    "features": [
        "Cant. Baños:2",
        "Cant. Dormitorios:3",
        "Sup. Cubierta:120 m2",
        "Antiguedad:dos",
    ]
}
SEARCH_PAGES = [
    make_result_page(1, ["old", "a", "twin", "a", "gone", "broken", "bare"]),
    make_result_page(2, ["twin", "a"], run_ts=run(1, 23)),
    make_result_page(3, [], run_ts=run(2), status=500),
    make_result_page(4, [], status=None),
]
LISTING_PAGES = [
    make_listing_page(1, "old"),
    make_listing_page(
        2, "a", {**LARGE_PROPERTY_FIELDS, "title_address": "x" * 150 + "1"}
    ),
    make_listing_page(3, "twin", {"title_address": "x" * 150 + "2"}),
    make_listing_page(4, "broken", status=503),
    make_listing_page(5, "bare", {"description_title": None}),
    make_listing_page(6, "twin", run_ts=run(1, 23)),
    make_listing_page(7, "a", run_ts=run(1, 23)),
]


@pytest.fixture
def target(spark, tmp_path) -> FolderTarget:
    """Create a history table with one listing and its columns in reverse order."""
    history = make_dataframe(spark, "listing_history", [stored("old")])
    return FolderTarget(spark, tmp_path / "history").create(
        history.select(*reversed(history.columns))
    )


@pytest.fixture
def environment(make_data, target: FolderTarget, tmp_path) -> dict[str, str]:
    data_dir = make_data(search_pages=SEARCH_PAGES, listing_pages=LISTING_PAGES)
    return {
        settings.SEARCH_PAGES: table_path(data_dir, "search_pages"),
        settings.LISTING_PAGES: table_path(data_dir, "listing_pages"),
        settings.TARGET_PATH: target.table.folder.path,
        settings.WORK_DIR: str(tmp_path / "work"),
    }


def fail_first_commit(monkeypatch, *destinations: str) -> None:
    """Make the first commit to each of the given batch folders fail."""
    pending = set(destinations)
    original_move_to = Folder.move_to

    def flaky_move(folder: Folder, destination: Folder) -> None:
        for suffix in [
            suffix for suffix in pending if destination.path.endswith(suffix)
        ]:
            pending.remove(suffix)
            raise OSError("the storage is away")
        original_move_to(folder, destination)

    monkeypatch.setattr(Folder, "move_to", flaky_move)


def test_page_load_is_idempotent_and_accounts_for_every_link(spark, target, tmp_path):
    pages = make_dataframe(spark, "search_pages", SEARCH_PAGES), make_dataframe(
        spark, "listing_pages", LISTING_PAGES
    )
    appended = load_pages(*pages, target, str(tmp_path))
    assert (
        appended.columns == target.read().columns
        and appended.columns[-1] == "listing_id"
    )
    assert collect_sorted_rows(
        appended, "listing_id", "process_dttm", "area_built"
    ) == [
        ("a", run(1), 120),
        ("twin", run(1, 23), None),
    ]

    def read_output(table_name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            BatchTable(spark, tmp_path / table_name).read(), *columns
        )

    assert read_output(RESULT_PAGE_REJECTS, "run_ts", "page_no", "status") == [
        (run(2), 1, 500)
    ]
    assert read_output(PAGE_REJECTS, "listing_url", "reason", "missing_column") == [
        (url("bare"), "missing_field", "description_title"),
        (url("broken"), "http_status", None),
        (url("gone"), "not_fetched", None),
    ]
    assert read_output(
        PAGE_VALUE_REJECTS, "listing_url", "column_name", "raw_value"
    ) == [(url("a"), "property_age", "dos")]
    assert read_output(
        RUN_LOG, "run_ts", "n_links", "n_fetched", "n_scraped", "n_unique", "n_new"
    ) == [
        (run(1), 7, 5, 4, 2, 1),
        (run(1, 23), 2, 2, 2, 2, 1),
        (run(2), 0, 0, 0, 0, 0),
    ]
    assert load_pages(*pages, target, str(tmp_path)).isEmpty()
    assert target.read().count() == 3


def test_interrupted_load_keeps_committed_runs_and_resumes(
    spark, target, tmp_path, monkeypatch
):
    rows = [
        make_record(1, "a"),
        make_record(2, "a", listing_price="$ 2"),
        make_record(3, "twin", title_address="Calle a"),
        make_record(4, "incomplete", listing_price=None),
        make_record(5, "twin", run_ts=run(2)),
        make_record(6, "b", run_ts=run(2)),
        make_record(7, "b", run_ts=run(3)),
        make_record(8, "c", run_ts=run(3)),
    ]
    records = make_dataframe(spark, "scraped_listings", rows)
    fail_first_commit(monkeypatch, "history/batch=2")
    with pytest.raises(OSError, match="away"):
        load_records(records, target, str(tmp_path))
    assert collect_sorted_rows(target.read(), "listing_id") == [
        ("a",),
        ("a",),
        ("old",),
    ]

    resumed = load_records(
        records, FolderTarget(spark, tmp_path / "history"), str(tmp_path)
    )
    assert collect_sorted_rows(resumed, "listing_id", "process_dttm") == [
        ("b", run(2)),
        ("c", run(3)),
        ("twin", run(2)),
    ]
    rejects = KeyedTable(
        spark, tmp_path / RECORD_REJECTS, ["record_id", "column_name"]
    ).read()
    assert collect_sorted_rows(rejects, "record_id", "column_name", "reason") == [
        (4, "listing_price", "missing")
    ]


def test_unknown_target_column_fails_load_without_appending(spark, tmp_path):
    history = spark.sql(
        "SELECT 7 AS listing_id, DATE '2024-06-30' AS process_dt, 1 AS floor_no"
    )
    target = FolderTarget(spark, tmp_path / "history").create(history)
    with pytest.raises(MissingColumnsError, match="floor_no"):
        load_records(
            make_dataframe(spark, "scraped_listings", [make_record(1)]),
            target,
            str(tmp_path),
        )
    assert target.table.batches() == [0]


def test_standalone_load_reads_environment_and_preserves_long_titles(
    spark, environment, monkeypatch, tmp_path
):
    for name, value in environment.items():
        monkeypatch.setenv(name, value)
    appended = load_from_environment(spark)
    assert collect_sorted_rows(appended, "title_address", "process_dttm") == [
        ("x" * 150 + suffix, run(1)) for suffix in "12"
    ]
    statement = "SELECT count(*) AS n FROM listing_history WHERE listing_id != :id"
    main(
        [
            "sql",
            statement,
            "--parameters",
            '{"id": "a"}',
            "--output",
            str(tmp_path / "out"),
            "--format",
            "json",
        ]
    )
    assert collect_sorted_rows(spark.read.json(str(tmp_path / "out"))) == [(2,)]


def test_settings_error_names_missing_setting(spark, environment):
    for name in environment:
        with pytest.raises(settings.SettingsError, match=name):
            load_from_environment(spark, {**environment, name: ""})


def test_missing_target_fails_load_before_any_write(spark, environment, tmp_path):
    with pytest.raises(MissingTableError):
        load_from_environment(
            spark, {**environment, settings.TARGET_PATH: str(tmp_path / "elsewhere")}
        )
    assert [path.name for path in tmp_path.iterdir()] == ["history"]


def test_jdbc_settings_select_warehouse_target(spark):
    # The URL and credentials are dummy test values.
    config = {
        settings.TARGET_TABLE: "shop.adverts",
        settings.JDBC_URL: "jdbc:none://host",
        settings.JDBC_USER: "me",
    }
    with pytest.raises(settings.SettingsError, match=settings.JDBC_PASSWORD):
        settings.open_target(spark, config)
    assert isinstance(
        settings.open_target(spark, {**config, settings.JDBC_PASSWORD: "not-a-secret"}),
        WarehouseTarget,
    )


def test_jdbc_partition_options_are_passed_to_reader(spark, monkeypatch):
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda *_, properties: properties)
    options = {
        "partitionColumn": "process_dt",
        "lowerBound": "2024-01-01",
        "upperBound": "2025-01-01",
    }
    # The URL and credentials are dummy test values.
    config = dict.fromkeys(
        [
            settings.TARGET_TABLE,
            settings.JDBC_URL,
            settings.JDBC_USER,
            settings.JDBC_PASSWORD,
        ],
        "x",
    )
    target = settings.open_target(
        spark,
        {**config, settings.JDBC_OPTIONS: json.dumps({**options, "numPartitions": 9})},
    )
    assert target.read().items() >= {**options, "numPartitions": "9"}.items()
    with pytest.raises(settings.SettingsError, match=settings.JDBC_OPTIONS):
        settings.open_target(spark, {**config, settings.JDBC_OPTIONS: "[1]"})


def test_late_arriving_page_is_appended_once_without_changing_digests(
    spark, environment, target, make_data
):
    search_pages = [make_result_page(1, ["early twin", "a", "b"])]
    late_pages = [
        make_listing_page(2, "b", LARGE_PROPERTY_FIELDS),
        make_listing_page(3, "early twin", {"title_address": "Calle a"}),
    ]
    digests = []
    for pages in ([], late_pages, late_pages, late_pages + late_pages):
        data_dir = make_data(
            search_pages=search_pages,
            listing_pages=[make_listing_page(1, "a", LARGE_PROPERTY_FIELDS), *pages],
        )
        environment[settings.SEARCH_PAGES] = table_path(data_dir, "search_pages")
        environment[settings.LISTING_PAGES] = table_path(data_dir, "listing_pages")
        digests.append(
            collect_sorted_rows(
                run_daily_chain(spark, json.dumps(environment), retries=0)
            )
        )
    assert collect_sorted_rows(target.read(), "listing_id", "process_dttm") == [
        ("a", run(1)),
        ("b", run(1)),
        ("old", run(0)),
    ]
    assert digests[1:] == digests[:1] * 3
    steps = collect_sorted_rows(
        BatchTable(spark, f"{environment[settings.WORK_DIR]}/{STEP_LOG}").read(), "step"
    )
    assert steps == [("catch_up",), ("catch_up",), ("digest",), ("latest",), ("load",)]


def test_failed_run_logs_attempts_and_keeps_failure_notification_until_success(
    spark, environment, monkeypatch
):
    # Dummy recipient address.
    config_json = json.dumps({**environment, settings.RECIPIENT: "ana@correo.example"})
    work_dir = environment[settings.WORK_DIR]
    fail_first_commit(monkeypatch, "history/batch=1")
    with pytest.raises(OSError, match="away"):
        run_daily_chain(spark, config_json, retries=0)
    step_log = BatchTable(spark, f"{work_dir}/{STEP_LOG}")
    outbox = KeyedTable(spark, f"{work_dir}/{OUTBOX}", ["run_ts"])
    assert (
        collect_sorted_rows(step_log.read(), "step", "try_no", "error", "gave_up")
        == [("load", 1, "OSError", True)] * 3
    )
    assert (
        collect_sorted_rows(outbox.read(), "recipient", "subject")
        == [("ana@correo.example", "Proceso fallido")] * 3
    )

    digests = run_daily_chain(spark, config_json, retries=0)
    for emails in (digests, outbox.read()):
        assert (
            collect_sorted_rows(emails, "recipient", "subject")
            == [("ana@correo.example", "Nuevas propiedades en Alquiler")] * 3
        )
    pages = BatchTable(spark, f"{work_dir}/{DIGEST_PAGES}").read()
    assert collect_sorted_rows(pages, "run_ts", "links") == collect_sorted_rows(
        digests, "run_ts", "links"
    )


def test_unattended_pipeline_continues_after_run_exhausts_retries(
    spark, environment, monkeypatch
):
    fail_first_commit(monkeypatch, "history/batch=1")
    for _ in range(2):
        outcomes = DailyPipeline.from_json(
            spark, json.dumps(environment), retries=0
        ).run_unattended()
        assert collect_sorted_rows(
            outcomes, "run_ts", "failed_step", "n_failures", "n_appended", "n_new"
        ) == [
            (run(1), "load", 1, 0, None),
            (run(1, 23), None, 0, 2, 2),
            (run(2), None, 0, 0, 2),
        ]


def test_restaging_appends_only_missing_records(spark, tmp_path):
    def stage_records(record_ids: range) -> list[tuple]:
        records = make_dataframe(
            spark,
            "scraped_listings",
            [make_record(record_id) for record_id in record_ids],
        )
        return collect_sorted_rows(
            stage_in_slices(records, tmp_path, 3),
            "slice_no",
            "n_rows",
            "first_record_id",
            "last_record_id",
        )

    assert (
        stage_records(range(1, 6))
        == stage_records(range(1, 6))
        == [(1, 3, 1, 3), (2, 2, 4, 5)]
    )
    assert stage_records(range(6)) == [(1, 3, 1, 3), (2, 3, 4, 0), (3, 0, None, None)]
    assert BatchTable(spark, tmp_path).read().count() == 6


def test_daily_pipeline_retries_failed_steps_without_duplicating_rows_or_digests(
    spark, environment, target, monkeypatch
):
    fail_first_commit(monkeypatch, "history/batch=2", f"{DIGESTS}/batch=0")
    link = f"<p><a href='{url('a')}'>{url('a')}</a></p>"
    day = run(1).date()
    expected = [
        (run(1), 1, day, 1, 1, link),
        (run(1, 23), 1, day, 2, 1, link),
        (run(2), 0, day, 2, 1, link),
    ]
    for min_area in (120, 500):
        preferences = json.dumps(
            {"MIN_BATHS": 1, "MIN_DORMS": 1, "MIN_SUP_M2": min_area}
        )
        digests = run_daily_chain(
            spark, json.dumps(environment), preferences, retry_delay_s=0
        )
        assert (
            collect_sorted_rows(
                digests,
                "run_ts",
                "n_appended",
                "process_dt",
                "n_new",
                "n_match",
                "links",
            )
            == expected
        )
    assert target.read().count() == 3
    assert (
        BatchTable(spark, f"{environment[settings.WORK_DIR]}/{DIGESTS}").read().count()
        == 3
    )


def test_daily_pipeline_loads_only_runs_without_digest(spark, environment, make_data):
    first_day_path = table_path(
        make_data(search_pages=SEARCH_PAGES[:1]), "search_pages"
    )
    run_daily_chain(
        spark,
        json.dumps({**environment, settings.SEARCH_PAGES: first_day_path}),
        retries=0,
    )
    digests = run_daily_chain(spark, json.dumps(environment), retries=0)
    assert collect_sorted_rows(digests, "run_ts", "n_appended", "n_new") == [
        (run(1), 1, 1),
        (run(1, 23), 1, 2),
        (run(2), 0, 2),
    ]
    run_log = BatchTable(spark, f"{environment[settings.WORK_DIR]}/{RUN_LOG}").read()
    assert collect_sorted_rows(run_log, "run_ts") == collect_sorted_rows(
        digests, "run_ts"
    )


def test_daily_pipeline_loads_catalog_table_with_varchar_limits(spark, environment):
    columns_ddl = LISTING_HISTORY.toDDL().replace(
        "title_address STRING", "title_address VARCHAR(150)"
    )
    spark.sql(
        f"CREATE TABLE narrow_history ({columns_ddl}) USING parquet PARTITIONED BY (process_dt)"
    )
    CatalogTarget(spark, "narrow_history").append(
        make_dataframe(spark, "listing_history", [stored("old")])
    )
    config = {
        **environment,
        settings.TARGET_PATH: "",
        settings.TARGET_TABLE: "narrow_history",
    }
    digests = run_daily_chain(spark, json.dumps(config), retries=0)
    assert collect_sorted_rows(digests, "run_ts", "n_appended", "n_new") == [
        (run(1), 1, 1),
        (run(1, 23), 1, 2),
        (run(2), 0, 2),
    ]
    assert collect_sorted_rows(spark.table("narrow_history"), "title_address") == [
        ("Calle old",),
        ("Calle twin",),
        ("x" * 150,),
    ]


def test_step_fails_after_three_retries_without_logging_exception_message(caplog):
    attempts = []

    def failing_step():
        attempts.append(1)
        # Dummy credential, simulating a connection error that leaks a password.
        raise ConnectionError("password=not-a-secret")

    with caplog.at_level(logging.DEBUG, "dwellmart"), pytest.raises(ConnectionError):
        with_retries("the load", failing_step, retries=3, delay_s=0)
    assert len(attempts) == 4
    assert "retry 3 of 3" in caplog.text and "not-a-secret" not in caplog.text


def test_cli_creates_and_backfills_history(
    spark, make_data, tmp_path, monkeypatch, capsys
):
    data_dir = make_data(scraped_listings=[make_record(1), make_record(2)])
    monkeypatch.setenv(settings.TARGET_PATH, str(tmp_path / "history"))
    main(["create-history", str(tmp_path / "history")])
    main(["catch-up", table_path(data_dir, "scraped_listings"), str(tmp_path / "work")])
    assert FolderTarget(spark, tmp_path / "history").read().count() == 2
    capsys.readouterr()
    main(["run", "newest_records_preview", data_dir, "--parameters", '{"size": 1}'])
    main(["list"])
    stdout = capsys.readouterr().out
    assert (
        url(1) in stdout
        and url(2) not in stdout
        and "daily_digest: The daily message" in stdout
    )
