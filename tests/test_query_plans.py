"""Tests for the query plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from dwellmart.crawl.extraction import listing_page_fields
from dwellmart.crawl.links import search_card_links
from dwellmart.digest.latest import preference_match
from dwellmart.digest.message import link_pages, link_pieces, summarize
from dwellmart.market.listings import best_value_listings
from dwellmart.market.rents import zone_rent_statistics
from dwellmart.operators import quantiles, sizing
from dwellmart.plans import daily
from dwellmart.plans.load import get_first_new_occurrences, load_records
from dwellmart.records import features
from dwellmart.records.novelty import known_listing_ids, new_listing_filter
from dwellmart.records.parsing import price_parse, typed_listing_records
from dwellmart.records.previews import newest_records_preview
from dwellmart.sources.inputs import read_table
from dwellmart.sources.targets import FolderTarget
from dwellmart.sources.workspace import create_small_dataframe
from tests.builders import make_dataframe, make_record, run, session_settings, stored
from tests.comparison import get_physical_plan, collect_sorted_rows

# The JVM does not JIT-compile methods with more than this many bytes of bytecode.
JIT_LIMIT = 8000


@pytest.fixture(autouse=True)
def nothing_is_small(as_if_large, monkeypatch):
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("job", [known_listing_ids, new_listing_filter])
def test_history_is_pruned_to_listing_id_and_not_broadcast(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "ReadSchema: struct<listing_id:string>" in plan
    assert not re.search(r"BroadcastExchange\nInput .*listing_id", plan)


def test_broadcast_semi_join_filters_history_before_shuffle(spark, sample_dir):
    batch = create_small_dataframe(
        spark, [("7", run(1)), ("8", run(2))], "listing_id string, run_ts timestamp_ntz"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        plan = get_physical_plan(
            get_first_new_occurrences(
                batch, read_table(spark, sample_dir, "listing_history")
            )
        )
    assert re.search(
        r"HashAggregate.*\n.*BroadcastHashJoin LeftSemi.*\n(.*Filter.*\n)?.*Scan parquet",
        plan,
    )


def test_date_and_threshold_filters_are_pushed_down(spark, sample_dir):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", get_physical_plan(preference_match(spark, sample_dir))
    )
    assert (
        "EqualTo(process_dt," in pushed_filters
        and "GreaterThanOrEqual(area_built,100)" in pushed_filters
    )


@pytest.mark.parametrize("job", [search_card_links, listing_page_fields])
def test_html_is_parsed_once_and_never_shuffled(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    (shuffled_columns,) = get_shuffled_columns(plan)
    assert "html" not in shuffled_columns and plan.count(") MapInArrow") == 1


@pytest.mark.parametrize("job", [price_parse, typed_listing_records])
def test_features_are_parsed_by_one_jvm_operator_before_single_shuffle(
    spark, sample_dir, job
):
    plan = get_physical_plan(job(spark, sample_dir))
    (shuffled_columns,) = get_shuffled_columns(plan)
    assert "features" not in shuffled_columns and "Arrow" not in plan
    assert sum("regexp_replace(" in operator for operator in plan.split("\n\n")) == 1


def test_typed_records_codegen_stays_below_jit_limit(spark, sample_dir, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        typed_listing_records(spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT
    )


def test_large_groups_use_value_counts_instead_of_in_memory_percentile(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(quantiles, "SMALL_GROUP_VALUES", 0)
    plan = get_physical_plan(zone_rent_statistics(spark, sample_dir))
    assert "percentile" not in plan and "listing_history" not in plan


@pytest.mark.parametrize("job", [newest_records_preview, best_value_listings])
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, sample_dir))
    )


def test_load_filters_records_before_deduplicating(
    spark, make_data, tmp_path, monkeypatch
):
    target = FolderTarget(spark, tmp_path / "history").create(
        make_dataframe(spark, "listing_history", [])
    )
    monkeypatch.setattr(target, "append", lambda df: df)
    records = read_table(
        spark, make_data(scraped_listings=[make_record(1)]), "scraped_listings"
    )
    plan_tree = get_physical_plan(load_records(records, target, str(tmp_path))).split(
        "\n\n"
    )[0]
    assert plan_tree.rindex("Aggregate") < plan_tree.index("LeftSemi")


def test_daily_pipeline_prunes_partitions_to_reported_dates(
    spark, tmp_path, monkeypatch
):
    target = FolderTarget(spark, tmp_path).create(
        make_dataframe(spark, "listing_history", [stored(1, -9), stored(2, -1)])
    )
    # Intentionally corrupt a test file so that reading the oldest partition would fail.
    next(tmp_path.glob(f"*/process_dt={run(-9).date()}/*.parquet")).write_text(
        "not Parquet"
    )
    monkeypatch.setattr(daily, "checkpoint", lambda df: df)
    _, batches = daily.get_latest_batch_per_run(spark, [run(1)], target)
    assert re.search(
        rf"PartitionFilters: .*process_dt.* = {run(-1).date()}",
        get_physical_plan(batches),
    )
    assert [row.listing_id for row in batches.collect()] == ["2"]


def test_link_chunks_from_multiple_tasks_produce_same_summary_as_pages(
    spark, as_if_large
):
    batch = spark.range(900).selectExpr(
        "id % 3 AS day", "string(id) AS listing_id", "string(id) AS listing_url"
    )
    chunks = link_pieces(batch, ["day"])
    pages = link_pages(batch, ["day"])
    assert max(chunk.n_links for chunk in chunks.collect()) == 50
    assert collect_sorted_rows(
        summarize(batch, chunks, ["day"])
    ) == collect_sorted_rows(summarize(batch, pages, ["day"]))


@pytest.mark.parametrize("paged", [link_pages, link_pieces])
def test_digest_formats_links_before_final_single_partition_stage(spark, paged):
    batch = spark.range(500).selectExpr(
        "string(id) AS listing_id", "string(id) AS listing_url"
    )
    plan = get_physical_plan(summarize(batch, paged(batch)))
    assert (
        "format_string" in plan
        and "format_string" not in plan[plan.rindex("SinglePartition") :]
    )


def test_feature_catalog_never_shuffles_url_and_feature_key_together(spark, make_data):
    catalog = features.feature_catalog(
        spark, make_data(scraped_listings=[make_record(1, features=["Sol"])])
    )
    shuffles = get_shuffled_columns(get_physical_plan(catalog))
    assert shuffles and not any(
        "listing_url" in columns and "feature_key" in columns for columns in shuffles
    )


def test_url_count_partitions_scale_with_input_size(spark, make_data, monkeypatch):
    monkeypatch.setattr(
        features, "URL_TASK_BYTES", 20_000 // spark.sparkContext.defaultParallelism
    )
    partition_counts = []
    for size in (100, 1000):
        records = [
            make_record(n, n // 2, features=["Sol", None, f"Piso:{n % 2}"])
            for n in range(size)
        ]
        catalog = features.feature_catalog(spark, make_data(scraped_listings=records))
        partition_counts.append(
            int(
                re.search(
                    r"hashpartitioning\(listing_url#\d+, (\d+)\)",
                    get_physical_plan(catalog),
                )[1]
            )
        )
        assert collect_sorted_rows(catalog) == [
            ("Piso", size, 0, size // 2, 2, "0"),
            ("Sol", size, size, size // 2, 0, None),
        ]
    assert partition_counts[0] < partition_counts[1]
