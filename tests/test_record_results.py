"""Hand-written expected results for the page and record jobs, covering ties, nulls, duplicates and boundaries."""

from __future__ import annotations

from datetime import timedelta

from dwellmart.crawl.links import link_page_lookup, refetch_queue
from dwellmart.crawl.monitoring import (
    crawl_stop_page,
    fetch_retry_summary,
    search_page_plan,
    selector_coverage,
)
from dwellmart.functions.urls import DEFAULT_SITE
from dwellmart.history.changes import (
    listing_price_versions,
    listing_visibility_spells,
    run_to_run_changes,
)
from dwellmart.records.features import feature_bundles, feature_catalog
from dwellmart.records.novelty import (
    dedup_keep_first,
    history_membership,
    known_listing_ids,
    new_listing_filter,
)
from dwellmart.records.parsing import text_length_limits
from dwellmart.streaming.pages import stream_fetch_health, stream_link_fetch_join
from dwellmart.streaming.records import (
    stream_advert_dedup,
    stream_preference_alerts,
    stream_price_tracker,
)
from tests.builders import (
    make_listing_page,
    make_record,
    make_result_page,
    make_results_html,
    run,
    stored,
    url,
)


def test_dedup_keeps_first_record_per_run(result_of):
    title = "x" * 150
    records = [
        make_record(1, "a", title_address=title + "1", search_id=2),
        make_record(2, "b", title_address=title + "2", page_no=2, pos=0),
        *[make_record(4, "d", title_address=title, pos=9)] * 2,
        make_record(3, "c", title_address=title, pos=9),
        make_record(5, "c", title_address=title, listing_price="$ 2"),
        make_record(6, "c", title_address=title, run_ts=run(2)),
        *[
            make_record(n, "e", title_address=address)
            for n, address in [(7, None), (8, None), (9, ""), (10, " ")]
        ],
    ]
    assert result_of(dedup_keep_first, scraped_listings=records) == [
        (3, run(1), url("c"), 3),
        (5, run(1), url("c"), 0),
        (6, run(2), url("c"), 0),
        (7, run(1), url("e"), 1),
        (9, run(1), url("e"), 0),
        (10, run(1), url("e"), 0),
    ]


def test_listing_ids_match_history_as_exact_strings(result_of):
    history = [
        stored("7", -5),
        stored("7", 9),
        stored("7", 9),
        stored(""),
        stored("only stored"),
    ]
    records = [
        make_record(1, "7"),
        make_record(2, "007"),
        make_record(2, "007"),
        make_record(3, "007", listing_price=None),
    ]
    tables = {
        "listing_history": history,
        "scraped_listings": [*records, make_record(4, ""), make_record(5, "-7")],
    }
    assert result_of(known_listing_ids, **tables) == [("",), ("7",), ("only stored",)]
    assert result_of(new_listing_filter, **tables) == [
        (2, run(1), "007", url("007")),
        (3, run(1), "007", url("007")),
        (5, run(1), "-7", url("-7")),
    ]
    assert result_of(history_membership, **tables) == [
        (run(1), "", "both", run(0).date(), 1),
        (run(1), "-7", "left_only", None, 1),
        (run(1), "007", "left_only", None, 2),
        (run(1), "7", "both", run(-5).date(), 1),
    ]


def test_text_is_truncated_by_code_points(result_of):
    records = [
        make_record(1, title_address="🏠" * 150),
        make_record(2, title_address="", description_content=" " * 5001),
    ]
    actual = result_of(
        text_length_limits,
        scraped_listings=[*records, make_record(3, title_address="🏠" * 151)],
    )
    expected_texts = ("🏠" * 150, "Casa", None)
    assert actual == [
        (1, *expected_texts, False),
        (2, "", "Casa", " " * 5000, True),
        (3, *expected_texts, True),
    ]


def test_page_plan_respects_max_pages_per_search(result_of):
    limits = {1: 3, 2: 0, 3: None, 4: 99}
    searches = [
        {"search_id": n, "locality": "X", "search_path": "/p-", "max_pages": limits[n]}
        for n in limits
    ]
    pages = [make_result_page(n, [], search_id=n) for n in range(1, 6)]
    pages += [
        make_result_page(6, [], status=500),
        make_result_page(7, [], page_no=2, status=None),
    ]
    plan = result_of(search_page_plan, searches=searches, search_pages=pages)
    states = enumerate(["ok", "failed", "missing"], start=1)
    assert plan[:3] == [
        (run(1), 1, page_no, f"{DEFAULT_SITE}/p-{page_no}", state)
        for page_no, state in states
    ]
    assert [row[1] for row in plan[3:]] == [3] * 19 + [4] * 19


def test_links_join_only_to_requests_from_same_run(result_of):
    requests = [
        make_listing_page(1, "a", status=None),
        make_listing_page(3, "a"),
        *[make_listing_page(2, "a", html=None)] * 2,
    ]
    requests += [
        make_listing_page(4, "b", status=503),
        make_listing_page(5, "c", run_ts=run(2)),
    ]
    tables = {
        "search_pages": [make_result_page(1, ["a", "b", "c"])],
        "listing_pages": requests,
    }
    assert [row[3:] for row in result_of(link_page_lookup, **tables)] == [
        (0, url("a"), "ok", 2, 3),
        (1, url("b"), "http_status", None, 1),
        (2, url("c"), "not_fetched", None, 0),
    ]
    assert result_of(fetch_retry_summary, **tables) == [
        (run(1), "listing", 4, 2, 1, 2, 1, 1),
        (run(1), "search", 1, 0, 0, 1, 0, 0),
        (run(2), "listing", 1, 0, 0, 1, 0, 0),
    ]


def test_only_on_site_urls_are_retryable(result_of):
    external_links_html = make_results_html("far", "lost").replace(
        'href="', 'href="https://socios.example'
    )
    pages = [
        make_result_page(1, ["lost", "scraped", "stored"]),
        make_result_page(2, [], run_ts=run(2), html=external_links_html),
    ]
    requests = [
        make_listing_page(1, "lost", status=503),
        make_listing_page(2, "scraped"),
    ]
    assert result_of(
        refetch_queue,
        search_pages=pages,
        listing_pages=requests,
        listing_history=[stored("stored")],
    ) == [
        (
            "far",
            f"{DEFAULT_SITE}https://socios.example/casa--far",
            "bad_address",
            False,
            run(2),
            run(2),
            1,
        ),
        ("lost", url("lost"), "http_status", True, run(1), run(2), 2),
    ]


def test_coverage_is_compared_with_previous_run_that_has_pages(result_of):
    pages = [
        make_listing_page(1, "a", {"listing_price": ""}),
        *[make_listing_page(2, "b", html=None)] * 2,
    ]
    pages += [
        make_listing_page(3, "a", run_ts=run(2), status=500),
        make_listing_page(4, "a", run_ts=run(3)),
    ]
    price_coverage = [
        row
        for row in result_of(selector_coverage, listing_pages=pages)
        if row[1] == "listing_price"
    ]
    assert price_coverage == [
        (run(1), "listing_price", 2, 1, 1, 0.5, None),
        (run(3), "listing_price", 1, 1, 0, 1.0, 0.5),
    ]


def test_early_stop_misses_listings_found_only_after_stop_page(result_of):
    second_run_listings = [
        ("new", 1),
        ("seen", 2),
        ("beside", 2),
        ("new", 3),
        ("missed", 3),
        ("missed", 5),
        ("stored", 5),
    ]
    records = [
        make_record(n, listing_id, run_ts=run(2), page_no=page_no)
        for n, (listing_id, page_no) in enumerate(second_run_listings)
    ]
    tables = {
        "scraped_listings": [*records, make_record(9, "seen", search_id=2)],
        "listing_history": [stored("stored")],
    }
    assert result_of(crawl_stop_page, **tables) == [
        (run(1), 2, 1, None, 0, 0),
        (run(2), 1, 4, 2, 2, 1),
    ]


def test_price_and_visibility_changes_are_tracked_across_runs(result_of):
    prices = {1: "$ 1", 2: None, 3: "$ 1", 4: "$ 2", 7: "$ 1"}
    records = [
        make_record(day, "a", run_ts=run(day), listing_price=price, page_no=9 - day)
        for day, price in prices.items()
    ]
    records += [
        make_record(8, "a", run_ts=run(4), page_no=6, listing_price="$ 3"),
        make_record(9, "b", run_ts=run(5)),
    ]
    assert result_of(listing_price_versions, scraped_listings=records)[:3] == [
        ("a", 1, "$ 1", run(1), run(4), 2),
        ("a", 2, "$ 2", run(4), run(7), 1),
        ("a", 3, "$ 1", run(7), None, 1),
    ]
    assert result_of(run_to_run_changes, scraped_listings=records) == [
        (1, run(4), "a", "repriced", "$ 1", "$ 2"),
        (1, run(5), "a", "gone", "$ 2", None),
        (1, run(5), "b", "appeared", None, "$ 100.000"),
        (1, run(7), "a", "appeared", None, "$ 1"),
        (1, run(7), "b", "gone", "$ 100.000", None),
    ]
    assert result_of(listing_visibility_spells, scraped_listings=records) == [
        ("a", run(1).date(), run(4).date(), 4, 5, False),
        ("a", run(7).date(), run(7).date(), 1, 2, True),
        ("b", run(5).date(), run(5).date(), 1, 1, False),
    ]


def test_feature_catalog_uses_last_item_and_bundles_use_latest_record(result_of):
    records = [
        make_record(1, "a", features=["Estado:Z", "Patio", "Sol"]),
        make_record(
            2, "a", features=["Estado:Z", " Estado : B ", "Pileta", "Sol", "Sol"]
        ),
        make_record(3, "b", features=["Estado", "Patio", "Pileta", "Sol"]),
        make_record(4, "c", features=None),
    ]
    catalog = result_of(feature_catalog, scraped_listings=records * 2)
    assert catalog[0] == ("Estado", 3, 1, 2, 2, "B") and catalog[-1] == (
        "Sol",
        3,
        3,
        2,
        0,
        None,
    )
    assert result_of(feature_bundles, scraped_listings=records) == [
        ("Pileta:Sol", 2, 2, 2 / 3)
    ]


def test_streams_order_late_records_by_event_time(result_of):
    def make_priced_record(record_id: int, day: int, price: str) -> dict:
        return make_record(
            record_id, "a", run_ts=run(day), features=[f"Precio:{price}"]
        )

    records = [
        make_priced_record(1, 2, "$ 900"),
        make_priced_record(2, 3, "$ 300"),
        make_priced_record(3, 1, "$ 500"),
        make_priced_record(4, 2, "USD 7"),
    ]
    records += [make_record(5, "a", run_ts=run(4), title_address=None)]
    assert result_of(stream_advert_dedup, scraped_listings=records) == [
        ("Casa", "Calle a", "$ 100.000", 3, run(1), run(3))
    ]
    assert result_of(stream_price_tracker, scraped_listings=records) == [
        ("a", "ARS", 500, 300, 300, 900, run(3), True),
        ("a", "USD", 7, 7, 7, 7, run(2), False),
    ]


def test_subscriber_is_alerted_once_per_new_match(result_of):
    listing_fields = {"address_zone": "Centro", "features": ["Cant. Baños:2"]}
    records = [
        make_record(1, "a", **listing_fields),
        make_record(2, "a", **listing_fields),
        make_record(3, "stored", **listing_fields),
    ]
    records += [
        make_record(4, "incomplete", description_title=None, **listing_fields),
        make_record(5, "nowhere"),
    ]
    preferences = [
        {"min_baths": 2},
        {"min_baths": 3},
        {"min_dorms": 0},
        {"address_zone": None},
    ]
    subscribers = [
        {"subscriber_id": n, "address_zone": "Centro", **preference}
        for n, preference in enumerate(preferences)
    ]
    tables = {
        "scraped_listings": records,
        "subscribers": subscribers,
        "listing_history": [stored("stored")],
    }
    assert result_of(stream_preference_alerts, **tables) == [(0, "a")]


def test_fetch_alarm_requires_ten_requests_and_20_percent_failure_rate(result_of):
    window_starts = [run(1) + timedelta(minutes=n) for n in (-5, 0, 5)]
    pages = [
        make_listing_page(n, n, fetched_at=run(1), status={0: None, 1: 429}.get(n, 200))
        for n in range(9)
    ]
    assert result_of(
        stream_fetch_health,
        listing_pages=[
            *pages,
            *pages,
            make_listing_page(9, 9, fetched_at=window_starts[2]),
        ],
    ) == [
        (window_starts[0], 9, 2, 1, False),
        (window_starts[1], 10, 2, 1, True),
        (window_starts[2], 1, 0, 0, False),
    ]


def test_links_and_fetches_join_in_either_order(result_of):
    timestamps = [run(1) + timedelta(seconds=n) for n in range(3)]
    search_pages = [
        make_result_page(2, ["a", "b"], page_no=25),
        make_result_page(3, ["a"]),
        make_result_page(1, ["c"], status=500),
    ]
    listing_pages = [
        make_listing_page(n, listing_id, fetched_at=timestamps[n])
        for n, listing_id in enumerate("ac")
    ]
    assert result_of(
        stream_link_fetch_join, search_pages=search_pages, listing_pages=listing_pages
    ) == [
        (run(1), url("a"), timestamps[2], timestamps[0], "matched", -2_000_000),
        (run(1), url("b"), timestamps[2], None, "waiting", None),
        (run(1), url("c"), None, timestamps[1], "orphan", None),
    ]
