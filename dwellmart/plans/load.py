"""Incremental load: append listings that are not yet in the history table.

The result is the same as loading runs one by one, oldest first: deduplicate the run, then drop existing ids.
A new id is therefore appended only by the first run in which it survives deduplication, so any number of
runs can be processed in a single pass. Selection uses a few narrow columns; only the selected records are
read in full and cast to their target types.

The history is the only state, so loads are idempotent: a rerun, even after an interruption, adds only missing rows.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, lit, to_date

from dwellmart.crawl.extraction import parse_requests, limit_page_batch_size
from dwellmart.crawl.links import (
    LINK_KEY,
    MAX_PAGES,
    extract_card_links,
    join_link_requests,
    quarantine_links,
    quarantine_result_pages,
)
from dwellmart.functions.urls import DEFAULT_SITE, listing_id
from dwellmart.operators.joins import lookup_join, prefilter_by_keys
from dwellmart.operators.ranking import first_per_key
from dwellmart.operators.sifting import bloom_prefilter
from dwellmart.plans.steps import run_concurrently
from dwellmart.records.novelty import get_known_ids
from dwellmart.records.parsing import to_history_rows
from dwellmart.records.rejects import quarantine_values
from dwellmart.records.rules import (
    DEDUP_KEY,
    CRAWL_ORDER,
    TEXT_LIMITS,
    filter_complete_records,
    truncate_text_columns,
)
from dwellmart.sources.inputs import read_with_inferred_schema, read_table
from dwellmart.sources.schemas import LISTING_HISTORY
from dwellmart.sources.tables import BatchTable, require_columns
from dwellmart.sources.targets import FolderTarget, HistoryTarget
from dwellmart.sources.workspace import checkpoint, new_work_dir, materialize

log = logging.getLogger(__name__)

# Tables that a load writes to its work directory.
HISTORY_COPY = "listing_history"
RESULT_PAGE_REJECTS = "result_page_rejects"
PAGE_REJECTS = "page_rejects"
PAGE_VALUE_REJECTS = "page_value_rejects"
RECORD_REJECTS = "record_rejects"
RUN_LOG = "run_log"


@dataclass(frozen=True)
class LoadOptions:
    """Options for parsing pages and records; see `parse_money` for `full_amounts`.

    Set `reloading` for runs that were loaded before all their pages had arrived. A late-arriving listing is then
    dropped if its run has already stored a duplicate, even if the late listing sorts first.
    """

    site: str = DEFAULT_SITE
    max_pages: int = MAX_PAGES
    text_limits: Mapping[str, int] = field(default_factory=TEXT_LIMITS.copy)
    full_amounts: bool = False
    reloading: bool = False


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class ParsedCrawl:
    """Crawled pages, parsed once and ready to be compared with the history."""

    search_pages: DataFrame
    requests: DataFrame
    visits: DataFrame
    options: LoadOptions
    started: float


def load_pages(
    search_pages_df: DataFrame,
    listing_pages_df: DataFrame,
    target: HistoryTarget,
    work_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load all runs of the stored pages into `target`, and return the appended rows as read back from it.

    Failed result pages, skipped links, unparseable values and per-run counts are written to tables in `work_dir`.
    Nothing is written if the target is missing or has a column that the load cannot populate. The first failed
    write aborts the load.
    """
    require_columns(LISTING_HISTORY.names, target.schema)
    return load_crawl(
        read_crawl(search_pages_df, listing_pages_df, options), target, work_dir
    )


def load_records(
    records_df: DataFrame,
    target: HistoryTarget,
    work_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load all runs of scraped records into `target`, and return the appended rows as read back from it.

    Missing text fields and unparseable values are written to a reject table in `work_dir`.
    """
    require_columns(LISTING_HISTORY.names, target.schema)
    return _load_deduplicated(
        _deduplicate_records(records_df, options), records_df, target, work_dir, options
    )


def read_crawl(
    search_pages_df: DataFrame,
    listing_pages_df: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> ParsedCrawl:
    """Parse the search and listing pages, and join each link to its listing request."""
    start_time = time.monotonic()
    with limit_page_batch_size(search_pages_df.sparkSession):
        links_df, requests_df = run_concurrently(
            search_pages_df.sparkSession,
            lambda: checkpoint(
                extract_card_links(search_pages_df, options.site, options.max_pages)
            ),
            lambda: materialize(parse_requests(listing_pages_df)),
        )
    return ParsedCrawl(
        search_pages_df,
        requests_df,
        checkpoint(join_link_requests(links_df, requests_df)),
        options,
        start_time,
    )


def load_crawl(crawl: ParsedCrawl, target: HistoryTarget, work_dir: str) -> DataFrame:
    """Run the post-parse phase of `load_pages`: quarantine rejects, append new listings and write the run log."""
    options = crawl.options
    scraped_df = _get_records_by_ids(
        crawl.visits.filter("reason IS NULL").select("fetch_id").distinct(),
        crawl.requests,
        "fetch_id",
    )
    (new_df, counts_df), *_ = run_concurrently(
        crawl.visits.sparkSession,
        lambda: select_new_visits(crawl, target.read()),
        lambda: quarantine_result_pages(
            crawl.search_pages, f"{work_dir}/{RESULT_PAGE_REJECTS}", options.max_pages
        ),
        lambda: quarantine_links(crawl.visits, f"{work_dir}/{PAGE_REJECTS}"),
        lambda: quarantine_values(
            scraped_df, "fetch_id", f"{work_dir}/{PAGE_VALUE_REJECTS}"
        ),
    )
    appended_df = _append_selected(new_df, crawl.requests, "fetch_id", target, options)
    write_run_log(counts_df, f"{work_dir}/{RUN_LOG}", crawl.started)
    return appended_df


def select_new_visits(
    crawl: ParsedCrawl, history_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the visits to append, and per-run counts of found, fetched, scraped, unique and new links."""
    scraped_df = crawl.visits.filter("reason IS NULL")
    deduped_df = checkpoint(
        drop_run_duplicates(scraped_df, "fetch_id", LINK_KEY, crawl.options)
    )
    new_df = _select_new_occurrences(deduped_df, history_df, crawl.options)
    stages = {
        "n_links": crawl.visits,
        "n_fetched": crawl.visits.filter("fetch_id IS NOT NULL"),
        "n_scraped": scraped_df,
        "n_unique": deduped_df,
        "n_new": new_df,
    }
    funnel_df = crawl.search_pages.select("run_ts", lit("started").alias("stage"))
    for name, stage_df in stages.items():
        funnel_df = funnel_df.union(stage_df.select("run_ts", lit(name)))
    return new_df, funnel_df.groupBy("run_ts").agg(
        *[expr(f"count_if(stage = '{name}') AS {name}") for name in stages]
    )


def drop_run_duplicates(
    df: DataFrame, id_column: str, order_by: Sequence[str], options: LoadOptions
) -> DataFrame:
    """Deduplicate each run on title, address and price; return the first row's run, listing id and `id_column`."""
    truncated_df = truncate_text_columns(df, options.text_limits).select(
        "*", listing_id()
    )
    deduped_df = first_per_key(
        truncated_df, ["run_ts", *DEDUP_KEY], order_by, ["listing_id", id_column]
    )
    return deduped_df if options.reloading else deduped_df.drop(*DEDUP_KEY)


def get_first_new_occurrences(
    deduped_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """For each listing id missing from `history_df`, return its rows from the earliest run that contains it."""
    first_runs_df = deduped_df.groupBy("listing_id").agg(
        F.min("run_ts").alias("run_ts")
    )
    known_ids_df = prefilter_by_keys(
        get_known_ids(history_df), deduped_df, ["listing_id"]
    )
    new_ids_df = first_runs_df.join(known_ids_df, "listing_id", "left_anti")
    return lookup_join(deduped_df, new_ids_df, ["listing_id", "run_ts"], "left_semi")


def write_run_log(counts_df: DataFrame, path: str, start_time: float) -> DataFrame:
    """Append the counts to the run log with the seconds elapsed since `start_time`, and read the entries back."""
    elapsed_s = time.monotonic() - start_time
    entries_df = counts_df.withColumns(
        {"elapsed_s": lit(elapsed_s), "logged_at": current_timestamp()}
    )
    written_df = BatchTable(counts_df.sparkSession, path).append(entries_df)
    if log.isEnabledFor(logging.INFO):
        totals_df = written_df.agg(
            count("*").alias("n_runs"),
            *[F.sum(name).alias(name) for name in counts_df.columns[1:]],
        )
        log.info(
            "loaded %s in %.1f s; details are in %s",
            totals_df.first().asDict(),
            elapsed_s,
            path,
        )
    return written_df


def copy_history(spark: SparkSession, data_dir: str, work_dir: str) -> FolderTarget:
    """Copy the history table from `data_dir` to `work_dir`, and return the copy as a writable target."""
    history_df = read_with_inferred_schema(spark, data_dir, "listing_history")
    return FolderTarget(spark, f"{work_dir}/{HISTORY_COPY}").create(history_df)


def daily_listing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored search and listing pages into a copy of the history, and return the appended rows."""
    work_dir = new_work_dir(spark, "daily_listing_load")
    target, crawl = run_concurrently(
        spark,
        lambda: copy_history(spark, data_dir, work_dir),
        lambda: _read_stored_crawl(spark, data_dir),
    )
    return load_crawl(crawl, target, work_dir)


def scraped_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending runs of scraped records into a copy of the history, and return the appended rows."""
    work_dir = new_work_dir(spark, "scraped_records_load")
    records_df = read_table(spark, data_dir, "scraped_listings")
    target, deduped_df = run_concurrently(
        spark,
        lambda: copy_history(spark, data_dir, work_dir),
        lambda: _deduplicate_records(records_df, DEFAULT_OPTIONS),
    )
    return _load_deduplicated(deduped_df, records_df, target, work_dir, DEFAULT_OPTIONS)


def load_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the page load: log listing counts per run and stage without appending to the history."""
    crawl = _read_stored_crawl(spark, data_dir)
    _, counts_df = select_new_visits(
        crawl, read_table(spark, data_dir, "listing_history")
    )
    return write_run_log(counts_df, new_work_dir(spark, RUN_LOG), crawl.started).select(
        *counts_df.columns
    )


def _read_stored_crawl(spark: SparkSession, data_dir: str) -> ParsedCrawl:
    return read_crawl(
        read_table(spark, data_dir, "search_pages"),
        read_table(spark, data_dir, "listing_pages"),
    )


def _deduplicate_records(records_df: DataFrame, options: LoadOptions) -> DataFrame:
    return checkpoint(
        drop_run_duplicates(
            filter_complete_records(records_df), "record_id", CRAWL_ORDER, options
        )
    )


def _load_deduplicated(
    deduped_df: DataFrame,
    records_df: DataFrame,
    target: HistoryTarget,
    work_dir: str,
    options: LoadOptions,
) -> DataFrame:
    new_df, _ = run_concurrently(
        records_df.sparkSession,
        lambda: _select_new_occurrences(deduped_df, target.read(), options),
        lambda: quarantine_values(
            records_df, "record_id", f"{work_dir}/{RECORD_REJECTS}"
        ),
    )
    return _append_selected(
        new_df,
        bloom_prefilter(records_df, new_df, "record_id"),
        "record_id",
        target,
        options,
    )


def _select_new_occurrences(
    deduped_df: DataFrame, history_df: DataFrame, options: LoadOptions
) -> DataFrame:
    """Return the rows to append, materialized so that Spark knows their actual size and can broadcast them."""
    if options.reloading:
        join_keys = ["run_ts", *DEDUP_KEY]
        date_range = deduped_df.agg(
            F.min(to_date("run_ts")), F.max(to_date("run_ts"))
        ).first()
        existing_df = history_df.filter(
            col("process_dt").between(*date_range)
        ).selectExpr("process_dttm AS run_ts", *DEDUP_KEY)
        deduped_df = deduped_df.join(existing_df, join_keys, "left_anti").drop(
            *DEDUP_KEY
        )
    return materialize(get_first_new_occurrences(deduped_df, history_df))


def _append_selected(
    new_df: DataFrame,
    records_df: DataFrame,
    id_column: str,
    target: HistoryTarget,
    options: LoadOptions,
) -> DataFrame:
    if new_df.isEmpty():
        return target.read().limit(0)
    selected_df = _get_records_by_ids(new_df, records_df, id_column)
    return target.append(
        to_history_rows(
            selected_df, limits=options.text_limits, full_amounts=options.full_amounts
        )
    )


def _get_records_by_ids(
    ids_df: DataFrame, records_df: DataFrame, id_column: str
) -> DataFrame:
    """Return one record per matching id in `ids_df`. Filtering first leaves few wide rows to deduplicate."""
    return records_df.join(
        ids_df.select(id_column), id_column, "left_semi"
    ).dropDuplicates([id_column])
