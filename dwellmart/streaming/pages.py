"""Streaming jobs over fetched pages: loading, extraction, fetch backlog tracking and fetch health monitoring.

Late rows must never be dropped, so the stateful jobs set no watermark. Their state grows with the number of
keys; the recommended session configuration keeps it in RocksDB rather than on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when, window
from pyspark.sql.types import StructType

from dwellmart.crawl.extraction import (
    SUCCESS_CONDITION,
    parse_requests,
    limit_page_batch_size,
    with_card_paths,
)
from dwellmart.crawl.links import ADVERT_PAGE_KEY
from dwellmart.functions.urls import absolute_url, listing_id
from dwellmart.operators.arrow import deduplicate_within_batches
from dwellmart.plans.load import DEFAULT_OPTIONS, LoadOptions, copy_history, load_pages
from dwellmart.plans.steps import run_concurrently
from dwellmart.records.rules import first_missing_text
from dwellmart.sources.inputs import read_table
from dwellmart.sources.schemas import LISTING_PAGES, SEARCH_PAGES, STRING
from dwellmart.sources.tables import BatchTable, KeyedTable
from dwellmart.sources.targets import HistoryTarget
from dwellmart.sources.workspace import checkpoint, new_work_dir
from dwellmart.streaming.deliveries import (
    process_available,
    upsert_available,
    read_deliveries,
    replay,
)

# A run's search and listing pages arrive in a single table, distinguished by `kind`.
CRAWLED_PAGES_SCHEMA = StructType(list(SEARCH_PAGES)).add("kind", STRING)
WINDOW, WINDOW_STEP = "10 minutes", "5 minutes"
# A window triggers the alarm if it meets the minimum sample size and at least 20% of its requests failed.
ALARM_CONDITION = "n_requests >= 10 AND 5 * n_failed >= n_requests"


def union_crawled_pages(search_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Union search and listing pages into the schema that `load_landed_runs` expects."""
    search_df = search_pages.withColumn("kind", lit("search"))
    return search_df.unionByName(
        listing_pages.withColumn("kind", lit("listing")), allowMissingColumns=True
    )


def load_landed_runs(
    spark: SparkSession,
    landing_dir: str,
    target: HistoryTarget,
    work_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Load the available runs into `target`. Runs must arrive complete and in chronological order.

    Listings are deduplicated against the history table, so a redelivered or reprocessed run appends nothing.
    """

    def load_batch(pages: DataFrame) -> None:
        load_pages(
            pages.filter("kind = 'search'"),
            pages.filter("kind = 'listing'"),
            target,
            work_dir,
            options,
        )

    process_available(
        read_deliveries(spark, landing_dir, CRAWLED_PAGES_SCHEMA), work_dir, load_batch
    )


def extract_landed_pages(
    spark: SparkSession, landing_dir: str, work_dir: str
) -> tuple[BatchTable, BatchTable]:
    """Parse the available listing pages into a records table and a rejects table, and return both.

    Requests already in either table are skipped; the lookup reads only the delivery's `fetch_id` range.
    """
    records = BatchTable(spark, f"{work_dir}/records")
    rejects = BatchTable(spark, f"{work_dir}/rejects")

    def extract_batch(pages: DataFrame) -> None:
        new_df = parse_requests(pages).distinct()
        if existing_dfs := [
            table.read() for table in (records, rejects) if table.exists()
        ]:
            in_id_range = col("fetch_id").between(
                *pages.agg(F.min("fetch_id"), F.max("fetch_id")).first()
            )
            for existing_df in existing_dfs:
                new_df = new_df.join(
                    existing_df.filter(in_id_range), "fetch_id", "left_anti"
                )
        new_df = checkpoint(
            new_df.select(
                "*",
                listing_id(),
                when(expr(SUCCESS_CONDITION), first_missing_text()).alias(
                    "missing_column"
                ),
            )
        )
        is_valid = f"{SUCCESS_CONDITION} AND missing_column IS NULL"
        reason_expr = (
            f"if({SUCCESS_CONDITION}, 'missing_field', 'http_status') AS reason"
        )
        request_cols = ["fetch_id", "run_ts", "listing_url", "listing_id", "status"]
        run_concurrently(
            spark,
            lambda: records.append(
                new_df.filter(is_valid).drop("status", "missing_column")
            ),
            lambda: rejects.append(
                new_df.filter(f"NOT ({is_valid})").selectExpr(
                    *request_cols, reason_expr, "missing_column"
                )
            ),
        )

    with limit_page_batch_size(spark):
        process_available(
            read_deliveries(spark, landing_dir, LISTING_PAGES), work_dir, extract_batch
        )
    return records, rejects


def track_fetch_backlog(
    spark: SparkSession, search_landing: str, listing_landing: str, work_dir: str
) -> KeyedTable:
    """Upsert the earliest link and fetch timestamps for each run and listing URL.

    Both streams feed one aggregation. It acts as a full outer join in which either side may arrive first,
    and its state is two timestamps per URL regardless of how often the URL is linked.
    """
    search_pages = read_deliveries(spark, search_landing, SEARCH_PAGES).filter(
        SUCCESS_CONDITION
    )
    links = (
        with_card_paths(
            search_pages.selectExpr("run_ts", "fetched_at AS linked_at", "html")
        )
        .withColumn("path", explode("paths"))
        .select("run_ts", absolute_url("path").alias("listing_url"), "linked_at")
    )
    listing_pages = read_deliveries(spark, listing_landing, LISTING_PAGES).filter(
        SUCCESS_CONDITION
    )
    backlog = (
        links.unionByName(
            listing_pages.selectExpr("run_ts", "url AS listing_url", "fetched_at"),
            allowMissingColumns=True,
        )
        .groupBy(*ADVERT_PAGE_KEY)
        .agg(
            F.min("linked_at").alias("linked_at"),
            F.min("fetched_at").alias("fetched_at"),
        )
        .selectExpr(
            "*",
            """CASE WHEN linked_at IS NULL THEN 'orphan'
                    WHEN fetched_at IS NULL THEN 'waiting'
                    ELSE 'matched' END AS state""",
            "bigint(cast(fetched_at - linked_at AS decimal(20, 6)) * 1000000) AS delay_us",
        )
    )
    with limit_page_batch_size(spark):
        return upsert_available(
            backlog, work_dir, KeyedTable(spark, f"{work_dir}/backlog", ADVERT_PAGE_KEY)
        )


def watch_fetch_health(
    spark: SparkSession, landing_dir: str, work_dir: str
) -> KeyedTable:
    """Upsert the request counts and alarm flag for each sliding window that received new requests."""
    requests = read_deliveries(spark, landing_dir, LISTING_PAGES).select(
        "fetch_id", "fetched_at", "status"
    )
    windows = (
        deduplicate_within_batches(requests)
        .dropDuplicates(["fetch_id"])
        .groupBy(window("fetched_at", WINDOW, WINDOW_STEP))
        .agg(
            count("*").alias("n_requests"),
            expr(f"count_if(NOT ({SUCCESS_CONDITION})) AS n_failed"),
            expr("count_if(status = 429) AS n_throttled"),
        )
        .selectExpr(
            "window.start AS window_start",
            "n_requests",
            "n_failed",
            "n_throttled",
            f"{ALARM_CONDITION} AS alarm",
        )
    )
    return upsert_available(
        windows, work_dir, KeyedTable(spark, f"{work_dir}/windows", ["window_start"])
    )


def stream_listing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored runs through the streaming load into a copy of the history; return the appended rows."""
    work_dir = new_work_dir(spark, "stream_listing_load")
    landing_dir = f"{work_dir}/landing"
    target = copy_history(spark, data_dir, work_dir)
    pages = union_crawled_pages(
        read_table(spark, data_dir, "search_pages"),
        read_table(spark, data_dir, "listing_pages"),
    )
    for _ in replay({landing_dir: pages}, "run_ts"):
        load_landed_runs(spark, landing_dir, target, work_dir)
    return (
        target.read_with_origin().filter("appended_by IS NOT NULL").drop("appended_by")
    )


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored listing pages through streaming extraction; return the outcome of each request."""
    work_dir = new_work_dir(spark, "stream_page_extraction")
    landing_dir = f"{work_dir}/landing"
    for _ in replay(
        {landing_dir: read_table(spark, data_dir, "listing_pages")}, "fetched_at"
    ):
        records, rejects = extract_landed_pages(spark, landing_dir, work_dir)
    accepted = records.read().selectExpr(
        "fetch_id",
        "listing_id",
        "'accepted' AS outcome",
        "listing_price",
        "size(features) AS n_features",
    )
    rejected = rejects.read().selectExpr("fetch_id", "listing_id", "reason AS outcome")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def stream_link_fetch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both page tables as streams; return each URL with its state: `matched`, `waiting` or `orphan`."""
    work_dir = new_work_dir(spark, "stream_link_fetch_join")
    sources = {
        f"{work_dir}/{name}": read_table(spark, data_dir, name)
        for name in ("search_pages", "listing_pages")
    }
    for _ in replay(sources, "fetched_at"):
        backlog = track_fetch_backlog(spark, *sources, work_dir)
    return backlog.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored listing requests as a stream; return each ten-minute window with its alarm flag."""
    work_dir = new_work_dir(spark, "stream_fetch_health")
    landing_dir = f"{work_dir}/landing"
    for _ in replay(
        {landing_dir: read_table(spark, data_dir, "listing_pages").drop("html")},
        "fetched_at",
    ):
        windows = watch_fetch_health(spark, landing_dir, work_dir)
    return windows.read()
