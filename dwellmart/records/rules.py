"""Completeness, deduplication and text length rules for listing records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, when

from dwellmart.functions.text import truncate_text

# Text fields shown on every listing page; a record missing any of them is rejected.
REQUIRED_TEXT_COLUMNS = (
    "title_address",
    "title_desc_short",
    "description_title",
    "listing_price",
)
# Listings in the same run that match on these columns are duplicates, regardless of their IDs.
DEDUP_KEY = ("title_desc_short", "title_address", "listing_price")
# The order in which a run crawls its records: newest listings first within each search.
CRAWL_ORDER = ("search_id", "page_no", "pos", "record_id")
# Maximum lengths of the history table's text columns, in Unicode code points.
TITLE_LIMITS = {"title_address": 150, "title_desc_short": 150}
DESCRIPTION_LIMITS = {"description_content": 5000}
TEXT_LIMITS = {**TITLE_LIMITS, **DESCRIPTION_LIMITS}
# Placeholder shown by the site when the advertiser hides the price.
HIDDEN_PRICE = "Consultar precio"


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Keep records whose required text columns are all non-null; empty strings count as present."""
    return records.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_TEXT_COLUMNS)
    )


def first_missing_text() -> Column:
    """Return the name of the first missing required text column, or null if the record is complete."""
    return coalesce(*[when(isnull(name), name) for name in REQUIRED_TEXT_COLUMNS])


def is_too_long() -> Column:
    """Return whether any text column exceeds its length limit. Never null."""
    return expr(
        " OR ".join(
            f"(length({name}) > {max_length}) IS TRUE"
            for name, max_length in TEXT_LIMITS.items()
        )
    )


def truncate_text_columns(
    records: DataFrame, limits: Mapping[str, int] = TEXT_LIMITS
) -> DataFrame:
    """Truncate each column in `limits` to its maximum length, skipping columns not in `records`."""
    columns = set(records.columns)
    return records.withColumns(
        {
            name: truncate_text(name, max_length)
            for name, max_length in limits.items()
            if name in columns
        }
    )
