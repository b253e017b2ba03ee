"""Tests that approximate and sampling jobs match brute-force results within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from dwellmart.crawl.monitoring import MONITORED_COLUMNS, frequent_scraped_values
from dwellmart.crawl.reach import (
    approx_distinct_listings,
    estimate_distinct_between,
    store_daily_sketches,
)
from dwellmart.history.reposts import near_duplicate_descriptions
from dwellmart.market.index import mix_adjusted_rent_index
from dwellmart.market.rents import approx_rent_quantiles
from dwellmart.plain_sql import load_sql, with_dependencies
from dwellmart.records.novelty import known_id_prefilter
from dwellmart.records.previews import record_sample
from tests.awkward import build_edge_case_tables
from tests.builders import make_dataframe, make_record, run, stored, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_in_duckdb


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def data_dir(request, sample_dir: str, tmp_path_factory) -> str:
    if request.param == "supplied":
        return sample_dir
    return write_tables(
        tmp_path_factory.mktemp("awkward"), build_edge_case_tables(seed=2)
    )


def query_duckdb(
    query: str, data_dir: str, uses: str = "distinct_records"
) -> list[tuple]:
    return run_in_duckdb(with_dependencies(f"-- uses: {uses}\n{query}"), data_dir)[1]


def test_record_sample_draws_one_record_per_crawl_uniformly(spark, data_dir):
    query = "SELECT run_ts, search_id, list(record_id ORDER BY record_id) FROM distinct_records GROUP BY ALL"
    crawls = query_duckdb(query, data_dir)
    sampled_ids = {
        row[:2]: row[2] for row in collect_sorted_rows(record_sample(spark, data_dir))
    }
    ranks = [
        (ids.index(sampled_ids[run_ts, search_id]) + 0.5) / len(ids)
        for run_ts, search_id, ids in crawls
    ]
    assert len(sampled_ids) == len(crawls)
    assert abs(np.mean(ranks) - 0.5) <= 1 / math.sqrt(len(ranks))


def test_record_sample_depends_on_seed_not_row_order_or_duplicates(spark, make_data):
    rows = [
        make_record(record_id, search_id=record_id % 20) for record_id in range(400)
    ]
    baseline_dir = make_data(scraped_listings=rows)
    reordered_dir = make_data(scraped_listings=rows[::-1] + rows[:20] * 50)
    assert collect_sorted_rows(
        record_sample(spark, baseline_dir)
    ) == collect_sorted_rows(record_sample(spark, reordered_dir))
    assert collect_sorted_rows(
        record_sample(spark, baseline_dir)
    ) != collect_sorted_rows(record_sample(spark, baseline_dir, seed=7))


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    observations = query_duckdb(
        "SELECT run_ts::DATE, listing_id FROM distinct_records", data_dir
    )
    estimates = collect_sorted_rows(approx_distinct_listings(spark, data_dir))
    assert [row[0] for row in estimates] == sorted({day for day, _ in observations})
    for end_date, *counts in estimates:
        for estimate, lookback_days in zip(counts, (0, 6, 9999)):
            exact = len(
                {
                    listing_id
                    for day, listing_id in observations
                    if end_date - timedelta(lookback_days) <= day <= end_date
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05)


def test_stored_sketches_merge_and_support_date_range_queries(spark, tmp_path):
    store_daily_sketches(
        make_dataframe(
            spark,
            "scraped_listings",
            [make_record(1, ""), make_record(2, run_ts=run(9))],
        ),
        tmp_path,
    )
    sketches_df = store_daily_sketches(
        make_dataframe(spark, "scraped_listings", [make_record(1, ""), make_record(3)]),
        tmp_path,
    )
    day_ranges = [(1, 1), (1, 9), (2, 8)]
    assert [
        estimate_distinct_between(sketches_df, run(start).date(), run(end).date())
        for start, end in day_ranges
    ] == [2, 3, 0]


def test_approx_quantiles_are_observed_rents_within_one_percent_rank_error(
    spark, data_dir
):
    query = """SELECT date_trunc('month', process_dt)::DATE, price_amt_units, list(price_amt) FROM listing_history
                   WHERE sell_or_rent_ind = 'Alquiler' AND price_amt IS NOT NULL AND price_amt_units IS NOT NULL
                   GROUP BY ALL"""
    rents_by_group = {
        (month, currency): np.array(rents)
        for month, currency, rents in query_duckdb(query, data_dir)
    }
    quantiles_by_group = defaultdict(list)
    for month, currency, pct, n_rows, rent in collect_sorted_rows(
        approx_rent_quantiles(spark, data_dir)
    ):
        rents = rents_by_group[month, currency]
        assert n_rows == len(rents) and rent in rents.tolist()
        assert (
            100 * (rents < rent).mean() <= pct + 1
            and 100 * (rents <= rent).mean() >= pct - 1
        )
        quantiles_by_group[month, currency].append(rent)
    assert quantiles_by_group.keys() == rents_by_group.keys()
    assert all(
        len(rents) == 6 and rents == sorted(rents)
        for rents in quantiles_by_group.values()
    )


def test_frequent_values_are_found_and_counted_exactly(spark, data_dir):
    rows = query_duckdb(
        f"SELECT {', '.join(MONITORED_COLUMNS)} FROM scraped_listings", data_dir
    )
    counts = Counter(
        cell
        for row in rows
        for cell in zip(MONITORED_COLUMNS, row)
        if cell[1] is not None
    )
    expected = [
        (*cell, count) for cell, count in counts.items() if 200 * count >= len(rows)
    ]
    assert_same_rows(
        collect_sorted_rows(frequent_scraped_values(spark, data_dir)), expected
    )


def test_prefilter_has_no_false_negatives_and_low_false_positive_rate(spark, data_dir):
    query = "SELECT listing_id, listing_id IN (SELECT listing_id FROM listing_history) FROM distinct_records"
    in_history = dict(query_duckdb(query, data_dir))
    in_prefilter = dict(collect_sorted_rows(known_id_prefilter(spark, data_dir)))
    new_ids = [listing_id for listing_id in in_history if not in_history[listing_id]]
    assert in_prefilter.keys() == in_history.keys()
    assert all(
        in_prefilter[listing_id] for listing_id in in_history if in_history[listing_id]
    )
    assert sum(in_prefilter[listing_id] for listing_id in new_ids) <= 0.02 * len(
        new_ids
    )


def assert_near_duplicates_are_found(spark, data_dir: str) -> None:
    expected = set(run_in_duckdb(load_sql("similar_description_pairs"), data_dir)[1])
    actual = collect_sorted_rows(near_duplicate_descriptions(spark, data_dir))
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 0


def test_finds_near_duplicates_in_sample_history(spark, sample_dir):
    assert_near_duplicates_are_found(spark, sample_dir)


def test_finds_near_duplicates_in_edge_case_texts(spark, make_data):
    words = [f"baño{i}" for i in range(3000)]
    texts = [
        None,
        "",
        "¡! " * 30,
        "eco " * 25,
        "ECO, " * 40,
        " ".join(words[:19]),
        " ".join(words[:19]) + ".",
    ]
    texts += [
        " ".join(words),
        " ".join(words),
        ", ".join(words).upper().replace("Ñ", "N"),
        " ".join(words[:2000]),
    ]
    texts += [" ".join(words[500:])]
    history = [
        stored(listing_id, description_content=text)
        for listing_id, text in enumerate(texts)
    ]
    assert_near_duplicates_are_found(spark, make_data(listing_history=history))


def test_rent_index_matches_dense_least_squares_fit(spark, data_dir):
    query = """SELECT month_start, address_zone || '/' || room_qty, ln(per_m2) FROM peso_rentals
                   WHERE price_amt >= 10000 AND room_qty IS NOT NULL"""
    months, segments, log_rents_per_m2 = map(
        np.array, zip(*query_duckdb(query, data_dir, uses="peso_rentals"))
    )
    month_dummies = months[:, None] == np.unique(months)
    design_matrix = np.hstack(
        [month_dummies[:, 1:], segments[:, None] == np.unique(segments)]
    ).astype(float)
    effects = [0.0, *np.linalg.lstsq(design_matrix, log_rents_per_m2)[0]]
    expected = zip(
        np.unique(months),
        month_dummies.sum(axis=0).tolist(),
        (100 * np.exp(effects)).tolist(),
    )
    assert_same_rows(
        collect_sorted_rows(mix_adjusted_rent_index(spark, data_dir)), list(expected)
    )


def test_rent_index_links_months_by_shared_segments_and_is_null_when_disconnected(
    spark, make_data
):
    listings = [
        (-150, "a", 1),
        (-120, "a", 2),
        (-120, "b", 10),
        (-60, "b", 15),
        (-90, "c", 7),
        (0, "c", 8),
    ]
    history = [
        stored(rent, day, address_zone=zone, price_amt=rent * 10_000)
        for day, zone, rent in listings
    ]
    index_rows = collect_sorted_rows(
        mix_adjusted_rent_index(
            spark, make_data(listing_history=Random(1).sample(history, 6))
        )
    )
    assert [row[2] for row in index_rows] == pytest.approx([100, 200, None, 300, None])
