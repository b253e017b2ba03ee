"""Build digests for one set of preferences: the latest digest, historical backfills and pagination for large batches.

Digests are written to tables for a downstream mailer to send.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dwellmart.digest.latest import DIGEST_COLUMNS, get_daily_batch
from dwellmart.digest.message import (
    PAGE_SIZE,
    with_mail_headers,
    link_pages,
    link_pieces,
    summarize,
    with_body,
)
from dwellmart.digest.preferences import DEFAULT_MINIMUMS, meets_minimums
from dwellmart.history.views import get_latest_load_day
from dwellmart.sources.inputs import read_table
from dwellmart.sources.tables import KeyedTable
from dwellmart.sources.workspace import new_work_dir


def write_daily_digest(
    history: DataFrame,
    path: str,
    minimums: Mapping[str, int] = DEFAULT_MINIMUMS,
    recipient: str | None = None,
) -> DataFrame:
    """Upsert the digest for the latest load date into the table at `path` and read it back."""
    load_date = get_latest_load_day(history)
    batch = get_daily_batch(history, load_date)
    link_chunks = link_pieces(batch.filter(meets_minimums(minimums)))
    summary = summarize(batch, link_chunks).select(
        lit(load_date).cast("date").alias("process_dt"), "*"
    )
    return KeyedTable(history.sparkSession, path, ["process_dt"]).upsert(
        with_mail_headers(with_body(summary, minimums), recipient)
    )


def rebuild_digests(
    history: DataFrame,
    path: str,
    minimums: Mapping[str, int] = DEFAULT_MINIMUMS,
    recipient: str | None = None,
) -> DataFrame:
    """Upsert digests for the load dates in `history`, leaving other dates unchanged, and return the full table."""
    batches = history.select("process_dt", *DIGEST_COLUMNS).distinct()
    table = KeyedTable(history.sparkSession, path, ["process_dt"])
    summaries = summarize(
        batches,
        link_pieces(batches.filter(meets_minimums(minimums)), table.keys),
        table.keys,
    )
    table.upsert(with_mail_headers(with_body(summaries, minimums), recipient))
    return table.read()


def daily_digest(
    spark: SparkSession, data_dir: str, minimums: Mapping[str, int] = DEFAULT_MINIMUMS
) -> DataFrame:
    """Build the daily digest, with counts of new and matching listings and links to the matches."""
    history = read_table(spark, data_dir, "listing_history")
    return write_daily_digest(history, new_work_dir(spark, "digests"), minimums).drop(
        "recipient", "subject"
    )


def digest_backfill(
    spark: SparkSession, data_dir: str, minimums: Mapping[str, int] = DEFAULT_MINIMUMS
) -> DataFrame:
    """Rebuild the digests for all load dates in the history table and return their counts and links."""
    history = read_table(spark, data_dir, "listing_history")
    digests = rebuild_digests(history, new_work_dir(spark, "digests"), minimums)
    return digests.select("process_dt", "n_new", "n_match", "links")


def digest_pages(
    spark: SparkSession,
    data_dir: str,
    minimums: Mapping[str, int] = DEFAULT_MINIMUMS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Split the daily digest's links into numbered pages of `page_size`, preserving their order.

    Use this when a day has too many matches for one message. No task collects more than one page of links.
    """
    history = read_table(spark, data_dir, "listing_history")
    load_date = get_latest_load_day(history)
    matches = get_daily_batch(history.filter(meets_minimums(minimums)), load_date)
    return link_pages(matches, page_size=page_size).select(
        lit(load_date).cast("date").alias("process_dt"), "*"
    )
