"""Build the counts, links and HTML body of a digest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from dwellmart.digest.preferences import CRITERIA
from dwellmart.operators.joins import lookup_join
from dwellmart.operators.positions import with_global_position
from dwellmart.sources.workspace import materialize_for_broadcast

DIGEST_SUBJECT = "Nuevas propiedades en Alquiler"
FAILURE_SUBJECT = "Proceso fallido"
PAGE_SIZE = 50
LINK_LINE = "<p><a href='%1$s'>%1$s</a></p>"
# Format arguments: new listing count, list of minimums, matching listing count, links to the matches.
_BODY_HEADER = (
    "<html><body><h1>Your property digest</h1><p>New adverts: <b>%1$s</b></p>"
)
_BODY_FOOTER = "<h2>What you are looking for</h2><ul>%2$s</ul></body></html>"
BODY_TEMPLATES = {
    "links": f"{_BODY_HEADER}<p>Adverts that meet your preferences: <b>%3$s</b></p>\n%4$s\n{_BODY_FOOTER}",
    "empty": f"{_BODY_HEADER}<p>Nothing to show today. If this goes on, change your search criteria.</p>{_BODY_FOOTER}",
}


def aggregate_link_lines() -> Column:
    """Concatenate one HTML link per row, sorted by listing ID and URL. Use only for groups of bounded size."""
    listings = sort_array(collect_list(struct("listing_id", "listing_url")))
    return array_join(
        transform(listings["listing_url"], lambda url: format_string(LINK_LINE, url)),
        "\n",
    )


def link_pages(
    matches: DataFrame, keys: Sequence[str] = (), page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the links of deduplicated `matches` per `keys`. Sorting and formatting are distributed across tasks."""
    matches = with_global_position(matches, _link_sort_columns(matches, keys))
    if keys:
        group_offsets = materialize_for_broadcast(
            matches.groupBy(*keys).agg(F.min("position").alias("start"))
        )
        matches = lookup_join(matches, group_offsets, keys).withColumn(
            "position", expr("position - start")
        )
    return _pages(
        matches.withColumn("page_no", expr(f"position DIV {page_size} + 1")), keys
    )


def link_pieces(matches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Paginate like `link_pages`, for concatenation only: pages may be short and their numbers non-consecutive.

    Each range partition numbers its own rows, so no upfront materialization or count is needed.
    """
    sort_columns = _link_sort_columns(matches, keys)
    sorted_matches = matches.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    paged_matches = sorted_matches.withColumn(
        "page_no", expr(f"monotonically_increasing_id() DIV {PAGE_SIZE}")
    )
    return _pages(paged_matches, keys)


def summarize(
    batch: DataFrame, pages: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_new`, `n_match` and the concatenated `links` per `keys` from a batch and its formatted link pages."""
    counts_and_pages = (
        batch.groupBy(*keys).count().unionByName(pages, allowMissingColumns=True)
    )
    sorted_links = sort_array(collect_list(struct("page_no", "links")))["links"]
    return counts_and_pages.groupBy(*keys).agg(
        expr("coalesce(sum(count), 0) AS n_new"),
        expr("coalesce(sum(n_links), 0) AS n_match"),
        array_join(sorted_links, "\n").alias("links"),
    )


def with_mail_headers(digests: DataFrame, recipient: str | Column | None) -> DataFrame:
    """Add the `recipient` and `subject` columns required by a mailer."""
    return digests.withColumns(
        {"recipient": lit(recipient).cast("string"), "subject": lit(DIGEST_SUBJECT)}
    )


def fill_empty_digests(digests: DataFrame) -> DataFrame:
    """Fill the nulls left by an outer join with zero counts and empty links."""
    return digests.fillna({"n_new": 0, "n_match": 0, "links": ""})


def with_body(digests: DataFrame, minimums: Mapping[str, int | Column]) -> DataFrame:
    """Add `template` and `body`. The `links` template is used whenever there are new listings, even if none match."""
    labels = {criterion.column: criterion.label for criterion in CRITERIA}
    criteria_items = [
        format_string(
            "<li>%s: %s</li>",
            lit(labels.get(name, name)),
            coalesce(concat(lit("at least "), lit(minimum).cast("string")), lit("any")),
        )
        for name, minimum in minimums.items()
    ]
    bodies = {
        name: format_string(
            template, "n_new", concat_ws("", *criteria_items), "n_match", "links"
        )
        for name, template in BODY_TEMPLATES.items()
    }
    has_new_listings = expr("n_new > 0")
    return digests.withColumns(
        {
            "template": when(has_new_listings, "links").otherwise("empty"),
            "body": when(has_new_listings, bodies["links"]).otherwise(bodies["empty"]),
        }
    )


def _link_sort_columns(matches: DataFrame, keys: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*keys, "listing_id", "listing_url", *matches.columns]))


def _pages(paged_matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return paged_matches.groupBy(*keys, "page_no").agg(
        count("*").alias("n_links"), aggregate_link_lines().alias("links")
    )
