"""Tests that jobs bound Python memory usage without dropping or truncating pages. All pages are synthetic."""

from __future__ import annotations

import pytest

from dwellmart.crawl import extraction
from dwellmart.crawl.links import link_page_lookup, load_page_rejects
from dwellmart.functions.markup import Page, TagCache
from dwellmart.operators import arrow, sizing
from dwellmart.plans.daily import daily_load_and_digest
from dwellmart.plans.standalone import standalone_listing_load
from dwellmart.streaming.pages import (
    stream_link_fetch_join,
    stream_listing_load,
    stream_page_extraction,
)
from tests.builders import make_listing_page, make_result_page, url
from tests.comparison import collect_sorted_rows

N_PAGES = 40


@pytest.fixture
def long_pages(make_data, monkeypatch) -> str:
    """Create a run with 4 MB of pages in one task, and make the parser fail on more than 2 MB at once."""

    def parse_with_memory_limit(html: str, tags: TagCache) -> Page:
        tags.held = getattr(tags, "held", 0) + len(html)
        if tags.held > 2_000_000:
            raise MemoryError("too many pages at once")
        return Page(html, tags)

    monkeypatch.setattr(extraction, "Page", parse_with_memory_limit)
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)
    pages = [
        make_listing_page(n, n, {"description_content": "x" * 100_000})
        for n in range(N_PAGES)
    ]
    return make_data(
        search_pages=[make_result_page(1, [*range(N_PAGES), "lost"])],
        listing_pages=pages,
    )


@pytest.fixture
def heavy_crawl(make_data, monkeypatch) -> str:
    """Create a run with 8 MB of each page type, and make workers fail on Arrow batches larger than 2 MB."""

    def enforce_batch_size_limit(batches, _):
        for batch in batches:
            if batch.nbytes > 2_000_000:
                raise MemoryError("too many pages in one batch")
            yield batch

    monkeypatch.setattr(arrow, "_sliced", enforce_batch_size_limit)
    monkeypatch.setattr(sizing, "SMALLEST_SPLIT_BYTES", 0)
    result_pages = [make_result_page(n, [n], search_id=n) for n in range(N_PAGES)]
    return make_data(
        search_pages=[
            {**page, "html": page["html"] + " " * 200_000} for page in result_pages
        ],
        listing_pages=[
            make_listing_page(n, n, {"description_content": "x" * 200_000})
            for n in range(N_PAGES)
        ],
    )


def test_page_exceeding_slice_size_is_not_truncated(spark, make_data):
    texts = ["a", "b" * 2 * extraction.PARSE_SLICE_BYTES, "c"]
    pages = [
        make_listing_page(n, n, {"description_content": text})
        for n, text in enumerate(texts)
    ]
    fields = extraction.listing_page_fields(spark, make_data(listing_pages=pages))
    assert collect_sorted_rows(fields, "fetch_id", "description_content") == list(
        enumerate(texts)
    )


def test_reject_detection_stays_within_memory_limit(spark, long_pages):
    assert collect_sorted_rows(
        load_page_rejects(spark, long_pages), "listing_url", "reason"
    ) == [(url("lost"), "not_fetched")]


def test_streaming_load_stays_within_memory_limit(spark, long_pages):
    assert collect_sorted_rows(
        stream_listing_load(spark, long_pages), "listing_id"
    ) == sorted((str(n),) for n in range(N_PAGES))


def test_daily_pipeline_stays_within_memory_limit(spark, long_pages):
    assert collect_sorted_rows(
        daily_load_and_digest(spark, long_pages), "n_appended", "n_new"
    ) == [(N_PAGES, N_PAGES)]


def test_standalone_load_stays_within_memory_limit(spark, long_pages):
    appended = standalone_listing_load(spark, long_pages)
    assert collect_sorted_rows(appended, "listing_id") == sorted(
        (str(n),) for n in range(N_PAGES)
    )


def test_parsing_large_batch_stays_within_memory_limit(spark, long_pages):
    assert collect_sorted_rows(
        extraction.listing_page_fields(spark, long_pages), "fetch_id"
    ) == [(n,) for n in range(N_PAGES)]


def test_streaming_load_limits_arrow_batch_size(spark, heavy_crawl):
    assert collect_sorted_rows(
        stream_listing_load(spark, heavy_crawl), "listing_id"
    ) == sorted((str(n),) for n in range(N_PAGES))


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (link_page_lookup, "outcome", [("ok",)] * N_PAGES),
        (load_page_rejects, "reason", []),
        (stream_page_extraction, "outcome", [("accepted",)] * N_PAGES),
        (stream_link_fetch_join, "state", [("matched",)] * N_PAGES),
    ],
)
def test_non_load_jobs_limit_arrow_batch_size(
    spark, heavy_crawl, job, column, expected
):
    assert collect_sorted_rows(job(spark, heavy_crawl), column) == expected


@pytest.mark.parametrize(
    ("own", "inside"), [(None, "2048"), ("8m", "2048"), ("1k", "1k")]
)
def test_batch_limit_never_increases_and_is_restored_after_failure(spark, own, inside):
    session = spark.newSession()
    if own:
        session.conf.set(arrow.BATCH_BYTES_SETTING, own)
    with pytest.raises(OSError, match="disk full"), arrow.limited_batches(
        session, 2048
    ):
        assert session.conf.get(arrow.BATCH_BYTES_SETTING) == inside
        raise OSError("disk full")
    assert session.conf.get(arrow.BATCH_BYTES_SETTING, None) == own


def test_daily_pipeline_limits_arrow_batch_size(spark, heavy_crawl):
    assert collect_sorted_rows(
        daily_load_and_digest(spark, heavy_crawl), "n_appended", "n_new"
    ) == [(N_PAGES, N_PAGES)]


def test_standalone_load_limits_arrow_batch_size(spark, heavy_crawl):
    appended = standalone_listing_load(spark, heavy_crawl)
    assert collect_sorted_rows(appended, "listing_id") == sorted(
        (str(n),) for n in range(N_PAGES)
    )
    assert spark.conf.get(arrow.BATCH_BYTES_SETTING, None) is None


def test_page_exceeding_batch_size_is_not_truncated(spark, make_data):
    titles = ["a", "b" * 2 * extraction.PARSE_SLICE_BYTES, "c"]
    pages = [
        make_listing_page(n, n, {"title_desc_short": title})
        for n, title in enumerate(titles)
    ]
    appended = standalone_listing_load(
        spark,
        make_data(search_pages=[make_result_page(1, range(3))], listing_pages=pages),
    )
    assert collect_sorted_rows(appended, "title_desc_short") == [
        (title,) for title in titles
    ]
