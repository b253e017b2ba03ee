"""Extract structured columns from stored HTML.

Each page is parsed once, in the scan stage, so only the extracted values are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode, when
from pyspark.sql.types import DataType

from dwellmart.functions.markup import Page, TagCache
from dwellmart.operators.arrow import limited_batches, replace_column
from dwellmart.operators.sizing import repartition_if_small
from dwellmart.sources.inputs import read_table
from dwellmart.sources.schemas import STRING, STRING_ARRAY

SUCCESS_CONDITION = "status <=> 200"
# Limit the bytes parsed at once: as Python objects, parsed pages take several times their stored size.
PARSE_SLICE_BYTES = 1 << 20

# CSS classes of the elements extracted from search result pages and listing pages.
RESULT_ITEM_CLASS = "listing__item"
CARD_CLASS = "card"
TEXT_CLASSES = {
    "title_address": "titlebar__address",
    "title_desc_short": "titlebar__title",
    "description_title": "section-description--title",
    "listing_price": "titlebar__price",
    "description_content": "section-description--content",
}
LOCATION_CLASS = "location-container"
FEATURES_CLASS = "property-features"

LOCATION_TEXT_COLUMNS = ("address_detail", "address_zone")
PAGE_TEXT_COLUMNS = (*TEXT_CLASSES, *LOCATION_TEXT_COLUMNS)


def limit_page_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches at `PARSE_SLICE_BYTES` for actions that parse pages.

    A Python worker holds two or three full batches in memory, and Spark's defaults allow 10,000 pages or 64 MB each.
    """
    return limited_batches(spark, PARSE_SLICE_BYTES)


def with_card_paths(search_pages: DataFrame) -> DataFrame:
    """Replace `html` with `paths`, the hrefs of the result page's listing cards in page order."""
    return _parse_pages(search_pages, _extract_card_paths, {"paths": STRING_ARRAY})


def with_advert_content(listing_pages: DataFrame) -> DataFrame:
    """Replace `html` with the listing's seven text columns (null if missing) and its `features` array."""
    return _parse_pages(
        listing_pages,
        _extract_advert_content,
        {**dict.fromkeys(PAGE_TEXT_COLUMNS, STRING), "features": STRING_ARRAY},
    )


def parse_requests(listing_pages: DataFrame) -> DataFrame:
    """Return every listing page request with its parsed content. Bodies of failed requests are not parsed."""
    body = when(expr(SUCCESS_CONDITION), col("html")).alias("html")
    return with_advert_content(
        listing_pages.select(
            "fetch_id", "run_ts", col("url").alias("listing_url"), "status", body
        )
    )


def listing_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the untruncated address, titles, price, description and location of successfully fetched listings."""
    return (
        _read_fetched_adverts(spark, data_dir)
        .select("fetch_id", *PAGE_TEXT_COLUMNS)
        .distinct()
    )


def listing_page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feature of each successfully fetched listing page, with its zero-based position."""
    pages = (
        _read_fetched_adverts(spark, data_dir).select("fetch_id", "features").distinct()
    )
    return pages.select("fetch_id", posexplode("features").alias("pos", "item"))


def _read_fetched_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    successful_fetches = read_table(spark, data_dir, "listing_pages").filter(
        SUCCESS_CONDITION
    )
    return with_advert_content(successful_fetches.select("fetch_id", "html"))


def _extract_card_paths(page: Page) -> dict[str, list[str]]:
    cards = set(page.with_class(CARD_CLASS))
    paths = []
    for item in page.with_class(RESULT_ITEM_CLASS):
        card = next((link for link in page.below(item, "a") if link in cards), None)
        if card is not None and (path := page.attribute(card, "href")) is not None:
            paths.append(path)
    return {"paths": paths}


def _extract_advert_content(page: Page) -> dict[str, str | list[str]]:
    content = {
        column: page.text(element)
        for column, css_class in TEXT_CLASSES.items()
        for element in page.with_class(css_class)[:1]
    }
    for location in page.with_class(LOCATION_CLASS)[:1]:
        content.update(
            zip(LOCATION_TEXT_COLUMNS, map(page.text, page.below(location, "p")))
        )
    items = [
        item
        for section in page.with_class(FEATURES_CLASS)
        for item in page.below(section, "li")
    ]
    return {**content, "features": [page.text(item) for item in items]}


def _parse_pages(
    pages: DataFrame,
    extract: Callable[[Page], dict],
    output_columns: dict[str, DataType],
) -> DataFrame:
    """Replace `html` with the `output_columns` returned by `extract`. Null HTML is treated as an empty page."""

    def parse_batch(bodies: pa.Array) -> list[list]:
        tag_cache = TagCache()
        cached_extract = cache(lambda body: extract(Page(body or "", tag_cache)))
        parsed_pages = [cached_extract(body) for body in bodies.to_pylist()]
        return [[page.get(name) for page in parsed_pages] for name in output_columns]

    return replace_column(
        repartition_if_small(pages),
        "html",
        parse_batch,
        output_columns,
        PARSE_SLICE_BYTES,
    )
