"""Backfill missed days: load their records, then build each day's emails using point-in-time preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    to_date,
)

from dwellmart.digest.edits import MINIMUM_COLUMNS, with_edit_verdict
from dwellmart.digest.matching import match_subscribers
from dwellmart.digest.message import with_mail_headers, aggregate_link_lines
from dwellmart.operators.ranking import last_per_key
from dwellmart.plans.load import copy_history, load_records
from dwellmart.sources.inputs import read_table
from dwellmart.sources.tables import KeyedTable
from dwellmart.sources.targets import HistoryTarget
from dwellmart.sources.workspace import new_work_dir, materialize

SUBSCRIBER_OUTBOX = "subscriber_outbox"


def get_preferences_by_day(
    subscribers: DataFrame, edits: DataFrame, cutoffs: list[str]
) -> DataFrame:
    """Return one row per subscriber and cutoff date, with the minimums and `edit_id` of the valid edit in effect.

    `first_day` and `last_day` bound the edit's effective period, or the period before any edit. Each edit is assigned
    to the earliest cutoff at or after it, and only the latest per subscriber and cutoff is kept. A subscriber thus has
    at most one period per day, regardless of edit count. Periods are exploded into days only after the last shuffle.
    """
    cutoff_times = lit(sorted(cutoffs)).cast("array<timestamp_ntz>")
    valid_edits = with_edit_verdict(edits).filter("verdict = 'ok'")
    edits_with_cutoff = valid_edits.withColumns(
        {
            "since": get(F.filter(cutoff_times, lambda ts: ts >= col("edited_at")), 0),
            "edit": struct("edit_id", *MINIMUM_COLUMNS),
        }
    )
    # Give each subscriber a baseline row. Its `edited_at` is null, so any edit at the first cutoff takes precedence.
    baseline = subscribers.select("subscriber_id", get(cutoff_times, 0).alias("since"))
    period_starts = edits_with_cutoff.unionByName(
        baseline, allowMissingColumns=True
    ).filter("since IS NOT NULL")
    latest_edits = last_per_key(
        period_starts, ["subscriber_id", "since"], ["edited_at", "edit_id"], ["edit"]
    )
    period_end = lead("since").over(
        Window.partitionBy("subscriber_id").orderBy("since")
    )
    periods = subscribers.join(
        latest_edits.withColumn("until", period_end), "subscriber_id", "left"
    )

    def is_in_period(ts: Column) -> Column:
        return (isnull("since") | (ts >= col("since"))) & (
            isnull("until") | (ts < col("until"))
        )

    minimums = {name: coalesce(f"edit.{name}", name) for name in MINIMUM_COLUMNS}
    bounds = {"first_day": array_min("days"), "last_day": array_max("days")}
    return (
        periods.withColumn(
            "days", F.filter(cutoff_times, is_in_period).cast("array<date>")
        )
        .withColumns({**minimums, "edit_id": col("edit.edit_id"), **bounds})
        .withColumn("process_dt", explode("days"))
        .drop("edit", "since", "until", "days")
    )


def catch_up_and_mail(
    records: DataFrame,
    subscribers: DataFrame,
    edits: DataFrame,
    target: HistoryTarget,
    work_dir: str,
) -> DataFrame:
    """Load the records, upsert one email per day and subscriber into the outbox, and read the emails back.

    Subscribers with no email address are skipped. Each day's edit cutoff is its last run timestamp. Listings are
    read from the history table, so reruns are idempotent: they overwrite each email with the same content.
    """
    load_records(records, target, work_dir)
    cutoffs = dict(
        records.groupBy(to_date("run_ts")).agg(F.max("run_ts").cast("string")).collect()
    )
    recipients = materialize(
        get_preferences_by_day(
            subscribers.filter("email IS NOT NULL"), edits, list(cutoffs.values())
        )
    )
    listings = target.read_with_origin().filter(
        col("process_dt").isin(list(cutoffs)) & isnotnull("appended_by")
    )
    outbox = KeyedTable(
        records.sparkSession,
        f"{work_dir}/{SUBSCRIBER_OUTBOX}",
        ["process_dt", "subscriber_id"],
    )
    # Preferences are constant within a period, so matching only needs the row for its first day.
    matches = match_subscribers(
        listings,
        recipients.filter("process_dt = first_day"),
        period=("first_day", "last_day"),
    )
    summaries = matches.groupBy(*outbox.keys).agg(
        count("*").alias("n_match"), aggregate_link_lines().alias("links")
    )
    emails = with_mail_headers(
        recipients.join(summaries, outbox.keys, "left"), col("email")
    ).fillna({"n_match": 0, "links": ""})
    return outbox.upsert(
        emails.select(
            *outbox.keys, "edit_id", "recipient", "subject", "n_match", "links"
        )
    )


def digests_as_of_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending days and build each subscriber's daily emails using their preferences as of each day."""
    work_dir = new_work_dir(spark, "digests_as_of_edits")
    tables = [
        read_table(spark, data_dir, name)
        for name in ("scraped_listings", "subscribers", "preference_edits")
    ]
    return catch_up_and_mail(*tables, copy_history(spark, data_dir, work_dir), work_dir)
