"""Extract listing links from search result pages and join them to the stored listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
)

from dwellmart.crawl.extraction import (
    SUCCESS_CONDITION,
    parse_requests,
    limit_page_batch_size,
    with_card_paths,
)
from dwellmart.functions.urls import DEFAULT_SITE, absolute_url, listing_id
from dwellmart.operators.joins import lookup_join
from dwellmart.operators.ranking import first_per_key, last_per_key
from dwellmart.records.novelty import get_known_ids
from dwellmart.records.rules import DEDUP_KEY, first_missing_text
from dwellmart.sources.inputs import read_table
from dwellmart.sources.tables import KeyedTable
from dwellmart.sources.workspace import checkpoint, new_work_dir

MAX_PAGES = 19
RESULT_PAGE_KEY = ("run_ts", "search_id", "page_no")
LINK_KEY = (*RESULT_PAGE_KEY, "pos")
ADVERT_PAGE_KEY = ("run_ts", "listing_url")


def extract_card_links(
    search_pages: DataFrame, site: str = DEFAULT_SITE, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return one row per listing card from the first successful fetch of each result page up to `max_pages`."""
    successful_fetches = search_pages.filter(SUCCESS_CONDITION).filter(
        col("page_no").between(1, max_pages)
    )
    parsed = with_card_paths(
        successful_fetches.select(*RESULT_PAGE_KEY, "fetch_id", "html")
    )
    return (
        first_per_key(parsed, RESULT_PAGE_KEY, ["fetch_id"])
        .select(*RESULT_PAGE_KEY, posexplode("paths").alias("pos", "path"))
        .select(*LINK_KEY, absolute_url("path", site).alias("listing_url"))
    )


def join_link_requests(links: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each link to its fetch outcome in the same run. `requests` is the output of `parse_requests`.

    Adds the `fetch_id`, title, address and price of the first successful request. `reason` is null for a
    valid page, otherwise `not_fetched`, `http_status`, or `missing_field` (with `missing_column` set).
    """
    attempts = requests.select(
        *ADVERT_PAGE_KEY,
        "fetch_id",
        *DEDUP_KEY,
        expr(f"NOT ({SUCCESS_CONDITION}) AS failed"),
        first_missing_text().alias("missing_column"),
    )
    best_attempts = first_per_key(attempts, ADVERT_PAGE_KEY, ["failed", "fetch_id"])
    return lookup_join(links, best_attempts, ADVERT_PAGE_KEY, "left").selectExpr(
        *links.columns,
        "if(failed, NULL, fetch_id) AS fetch_id",
        *DEDUP_KEY,
        """CASE WHEN failed IS NULL THEN 'not_fetched'
                WHEN failed THEN 'http_status'
                WHEN missing_column IS NOT NULL THEN 'missing_field' END AS reason""",
        "if(failed, NULL, missing_column) AS missing_column",
    )


def quarantine_links(link_outcomes: DataFrame, path: str) -> DataFrame:
    """Upsert the failed links from `join_link_requests` into the reject table and read them back."""
    rejects = link_outcomes.filter("reason IS NOT NULL").select(
        *LINK_KEY, "listing_url", "reason", "missing_column"
    )
    return KeyedTable(link_outcomes.sparkSession, path, LINK_KEY).upsert(rejects)


def quarantine_result_pages(
    search_pages: DataFrame, path: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Quarantine result pages with no successful fetch, and so no extracted links, recording their last status."""
    requests = search_pages.filter(col("page_no").between(1, max_pages))
    any_succeeded = bool_or(expr(SUCCESS_CONDITION))
    pages = last_per_key(
        requests, RESULT_PAGE_KEY, ["fetch_id"], ["url", "status"], served=any_succeeded
    )
    failed_pages = (
        pages.filter("NOT served")
        .drop("served")
        .withColumn("reason", lit("http_status"))
    )
    return KeyedTable(search_pages.sparkSession, path, RESULT_PAGE_KEY).upsert(
        failed_pages
    )


def search_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing links from the stored result pages, with their position on the page."""
    return extract_card_links(read_table(spark, data_dir, "search_pages"))


def link_page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discovered link with its outcome, request count and the `fetch_id` the load will use, if any."""
    request_stats = (
        read_table(spark, data_dir, "listing_pages")
        .groupBy("run_ts", col("url").alias("listing_url"))
        .agg(
            expr(f"min(fetch_id) FILTER (WHERE {SUCCESS_CONDITION}) AS fetch_id"),
            count_distinct("fetch_id").alias("n_requests"),
        )
    )
    links = _checkpoint_links(spark, data_dir)
    return lookup_join(links, request_stats, ADVERT_PAGE_KEY, "left").selectExpr(
        *links.columns,
        """CASE WHEN fetch_id IS NOT NULL THEN 'ok'
                WHEN n_requests > 0 THEN 'http_status'
                ELSE 'not_fetched' END AS outcome""",
        "fetch_id",
        "coalesce(n_requests, 0) AS n_requests",
    )


def load_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every discovered listing that cannot be loaded, with its reject reason."""
    with limit_page_batch_size(spark):
        return quarantine_links(
            _read_link_visits(spark, data_dir), new_work_dir(spark, "page_rejects")
        )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings to refetch: discovered, never scraped successfully and not in the history table.

    Each row has the URL and failure reason of the listing's latest link. A link that does not point to a path on
    the site can never succeed, so its reason is `bad_address` and it is not `retryable`. Such a link is reported
    only if the listing has no on-site link.
    """
    is_on_site = col("listing_url").startswith(f"{DEFAULT_SITE}/")
    listings = last_per_key(
        _read_link_visits(spark, data_dir).select(
            "*", listing_id(), is_on_site.alias("retryable")
        ),
        ["listing_id"],
        ["retryable", *LINK_KEY],
        keep=["listing_url", "reason", "retryable"],
        first_linked=F.min("run_ts"),
        last_linked=F.max("run_ts"),
        n_links=count("*"),
        n_failed=count("reason"),
    )
    never_scraped = listings.filter("n_failed = n_links").drop("n_failed")
    never_scraped = never_scraped.withColumn(
        "reason", expr("if(retryable, reason, 'bad_address')")
    )
    return never_scraped.join(
        get_known_ids(read_table(spark, data_dir, "listing_history")),
        "listing_id",
        "left_anti",
    )


def _checkpoint_links(spark: SparkSession, data_dir: str) -> DataFrame:
    with limit_page_batch_size(spark):
        return checkpoint(search_card_links(spark, data_dir))


def _read_link_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    links = _checkpoint_links(spark, data_dir)
    return join_link_requests(
        links, parse_requests(read_table(spark, data_dir, "listing_pages"))
    )
