"""Current-state table with one row per listing, capturing the updates that the append-only history ignores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dwellmart.functions.urls import listing_id
from dwellmart.operators.ranking import first_per_key
from dwellmart.records.rules import DEDUP_KEY, CRAWL_ORDER
from dwellmart.sources.inputs import read_table
from dwellmart.sources.tables import KeyedTable
from dwellmart.sources.workspace import new_work_dir

OFFER_COLUMNS = ("listing_url", "listing_price")
CURRENT_COLUMNS = ("listing_id", *OFFER_COLUMNS, "first_seen", "last_seen", "state")


def create_current_table(history: DataFrame, path: str) -> KeyedTable:
    """Initialize the table from the latest history row of each listing.

    Two extra columns support later merges: `starting_offer` (the initial URL and price) and `merged_run`
    (the timestamp of the latest merged run).
    """
    latest_offers = _get_latest_offers(history, "process_dttm", DEDUP_KEY)
    table = KeyedTable(history.sparkSession, path, ["listing_id"])
    table.upsert(
        latest_offers.selectExpr(
            "*",
            "'unchanged' AS state",
            "(listing_url, listing_price) AS starting_offer",
            "cast(NULL AS timestamp_ntz) AS merged_run",
        )
    )
    return table


def merge_runs(table: KeyedTable, records: DataFrame) -> DataFrame:
    """Upsert complete runs of scraped records in a single commit and return the changed rows.

    A listing's URL and price come from its latest run, so merges are idempotent and order-independent.
    """
    priced_records = records.filter("listing_price IS NOT NULL").select(
        "*", listing_id()
    )
    incoming_offers = _get_latest_offers(priced_records, "run_ts", CRAWL_ORDER)
    is_newer = "(seen.last_seen <= held.merged_run) IS NOT TRUE"
    state_expr = """CASE WHEN starting_offer IS NULL THEN 'inserted'
                    WHEN starting_offer = (listing_url, listing_price) THEN 'unchanged'
                    ELSE 'updated' END"""
    changed_rows = (
        incoming_offers.alias("seen")
        .join(table.read(incoming_offers).alias("held"), "listing_id", "left")
        .filter(f"{is_newer} OR seen.first_seen < held.first_seen")
        .selectExpr(
            "listing_id",
            *[
                f"if({is_newer}, seen.{name}, held.{name}) AS {name}"
                for name in OFFER_COLUMNS
            ],
            "least(seen.first_seen, held.first_seen) AS first_seen",
            "greatest(seen.last_seen, held.last_seen) AS last_seen",
            "starting_offer",
            "greatest(seen.last_seen, held.merged_run) AS merged_run",
        )
        .withColumn("state", expr(state_expr))
    )
    return table.upsert(changed_rows)


def current_listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending runs into a table built from the history and return each listing's current URL and price."""
    history = read_table(spark, data_dir, "listing_history")
    table = create_current_table(history, new_work_dir(spark, "current_listings"))
    merge_runs(table, read_table(spark, data_dir, "scraped_listings"))
    return table.read().select(*CURRENT_COLUMNS)


def _get_latest_offers(
    df: DataFrame, ts_col: str, tiebreakers: tuple[str, ...]
) -> DataFrame:
    order_by = [_descending_time_key(ts_col), *tiebreakers]
    return first_per_key(
        df,
        ["listing_id"],
        order_by,
        OFFER_COLUMNS,
        first_seen=F.min(ts_col),
        last_seen=F.max(ts_col),
    )


def _descending_time_key(ts_col: str) -> Column:
    return expr(f"TIMESTAMP_NTZ '1970-01-01' - {ts_col}")
