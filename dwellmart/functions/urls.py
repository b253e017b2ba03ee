"""URL helpers for search result pages and listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    split_part,
    substring_index,
    when,
)

DEFAULT_SITE = "https://avisos.example"
ID_SEPARATOR = "--"


def absolute_url(path: Column | str, base_url: str = DEFAULT_SITE) -> Column:
    """Concatenate `base_url` and `path` without URL resolution, to match the URL the crawler requests."""
    return concat(lit(base_url), path)


def listing_id(url: Column | str = "listing_url") -> Column:
    """Extract the listing ID: the last segment after splitting on `--` from the left, or the full URL if it has no `--`.

    Searching from the right is much cheaper and gives the same result unless separators overlap (`a---b`).
    """
    has_overlap = contains(url, lit("---"))
    last_segment = split_part(url, lit(ID_SEPARATOR), lit(-1))
    return (
        when(has_overlap, last_segment)
        .otherwise(substring_index(url, ID_SEPARATOR, -1))
        .alias("listing_id")
    )
