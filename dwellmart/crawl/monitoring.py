"""Crawl health reports: page coverage, retries, layout changes and high-frequency values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lag,
    least,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from dwellmart.crawl.extraction import (
    PAGE_TEXT_COLUMNS,
    SUCCESS_CONDITION,
    with_advert_content,
)
from dwellmart.crawl.links import MAX_PAGES
from dwellmart.functions.urls import absolute_url, listing_id
from dwellmart.operators.joins import lookup_join
from dwellmart.sources.inputs import read_table

MONITORED_COLUMNS = ("listing_url", "title_address", "address_zone", "listing_price")
NUM_HASH_BUCKETS = 1 << 15


def search_page_plan(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return every result page within each crawl's page limit, with its state: `ok`, `failed` or `missing`."""
    allowed_page = when(col("page_no").between(1, max_pages), col("page_no"))
    crawls = (
        read_table(spark, data_dir, "search_pages")
        .groupBy("run_ts", "search_id")
        .agg(
            collect_set(allowed_page).alias("requested"),
            collect_set(when(expr(SUCCESS_CONDITION), allowed_page)).alias("served"),
        )
    )
    searches = (
        read_table(spark, data_dir, "searches")
        .select(
            "search_id",
            "search_path",
            least("max_pages", lit(max_pages)).alias("last_page"),
        )
        .filter("last_page >= 1")
    )
    return (
        crawls.join(searches, "search_id")
        .withColumn("page_no", expr("explode(sequence(1, last_page))"))
        .select(
            "run_ts",
            "search_id",
            "page_no",
            absolute_url(expr("search_path || string(page_no)")).alias("url"),
            expr("""CASE WHEN array_contains(served, page_no) THEN 'ok'
                        WHEN array_contains(requested, page_no) THEN 'failed'
                        ELSE 'missing' END AS state"""),
        )
    )


def fetch_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests, URLs recovered by a retry and URLs that never succeeded, per run and page type."""

    def read_requests(kind: str) -> DataFrame:
        pages = read_table(spark, data_dir, f"{kind}_pages")
        return pages.select(
            "run_ts", lit(kind).alias("kind"), "url", "fetch_id", "fetched_at", "status"
        )

    url_stats = (
        read_requests("search")
        .unionByName(read_requests("listing"))
        .distinct()
        .withColumn("failed", ~expr(SUCCESS_CONDITION))
        .groupBy("run_ts", "kind", "url")
        .agg(
            count("*").alias("n_requests"),
            count_if("failed").alias("n_failed"),
            count_if(isnull("status")).alias("n_unanswered"),
            min_by("failed", struct("fetched_at", "fetch_id")).alias("first_failed"),
        )
        .withColumn("lost", expr("n_failed = n_requests"))
    )
    return url_stats.groupBy("run_ts", "kind").agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_requests", "n_failed", "n_unanswered")
        ],
        count("*").alias("n_urls"),
        count_if("lost").alias("n_lost"),
        expr("count_if(first_failed AND NOT lost) AS n_recovered"),
    )


def selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text field's coverage on listing pages per run; a sudden drop indicates a layout change."""
    pages = (
        read_table(spark, data_dir, "listing_pages")
        .filter(SUCCESS_CONDITION)
        .select("run_ts", "fetch_id", "html")
    )
    lengths = [octet_length(name).alias(name) for name in PAGE_TEXT_COLUMNS]
    return (
        with_advert_content(pages)
        .select("run_ts", "fetch_id", *lengths)
        .distinct()
        .unpivot("run_ts", list(PAGE_TEXT_COLUMNS), "field", "length")
        .groupBy("run_ts", "field")
        .agg(
            count("*").alias("n_pages"),
            count("length").alias("n_found"),
            expr("count_if(length = 0) AS n_empty"),
        )
        .withColumn("found_share", expr("n_found / n_pages"))
        .withColumn(
            "previous_share",
            lag("found_share").over(Window.partitionBy("field").orderBy("run_ts")),
        )
    )


def crawl_stop_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate stopping each crawl at its first known listing, and count the pages saved and new listings missed.

    A listing is known if it is in the history table or was scraped in an earlier run.
    """
    records = read_table(spark, data_dir, "scraped_listings").select(
        "run_ts", "search_id", "page_no", listing_id()
    )
    history_ids = read_table(spark, data_dir, "listing_history").selectExpr(
        "listing_id", "true AS stored"
    )
    listings = (
        records.select("listing_id", "run_ts")
        .unionByName(history_ids, allowMissingColumns=True)
        .groupBy("listing_id")
        .agg(F.min("run_ts").alias("first_run"), expr("count(stored) > 0 AS stored"))
    )
    first_pages = records.groupBy("run_ts", "search_id", "listing_id").agg(
        F.min("page_no").alias("page_no")
    )
    first_occurrences = lookup_join(first_pages, listings, ["listing_id"]).selectExpr(
        "run_ts", "search_id", "page_no", "stored OR first_run < run_ts AS known"
    )
    pages = (
        records.drop("listing_id")
        .unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("run_ts", "search_id", "page_no")
        .agg(
            bool_or("known").alias("has_known"),
            expr("count_if(NOT known) AS n_unknown"),
        )
    )
    stop_page = expr("min(if(has_known, page_no, NULL))").over(
        Window.partitionBy("run_ts", "search_id")
    )
    return (
        pages.withColumn("stop_page", stop_page)
        .groupBy("run_ts", "search_id")
        .agg(
            count("*").alias("n_pages"),
            F.min("stop_page").alias("stop_page"),
            expr("count_if(page_no > stop_page) AS n_pages_saved"),
            expr("sum(if(page_no > stop_page, n_unknown, 0)) AS n_missed"),
        )
    )


def frequent_scraped_values(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = MONITORED_COLUMNS,
    one_in: int = 200,
) -> DataFrame:
    """Find values in at least 1/`one_in` of scraped rows, such as promoted listings, placeholders or default prices.

    The first pass counts rows in a fixed number of hash buckets per column. Only a bucket that meets the frequency
    threshold can contain a heavy hitter, and each column has at most `one_in` such buckets. The second pass computes
    exact counts for the values in those buckets, so the remaining distinct values are never shuffled.
    """
    records = read_table(spark, data_dir, "scraped_listings")
    is_frequent = col("count") * one_in >= records.count()
    bucketed_values = (
        records.unpivot([], list(columns), "column_name", "frequent_value")
        .filter("frequent_value IS NOT NULL")
        .withColumn(
            "bucket", expr(f"pmod(xxhash64(frequent_value), {NUM_HASH_BUCKETS})")
        )
    )
    candidate_buckets = (
        bucketed_values.groupBy("column_name", "bucket").count().filter(is_frequent)
    )
    return (
        bucketed_values.join(
            broadcast(candidate_buckets), ["column_name", "bucket"], "left_semi"
        )
        .groupBy("column_name", "frequent_value")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "n_estimate")
    )
