"""Streaming jobs over scraped records: listing deduplication, price tracking and subscriber alerts.

Ordering is based on record fields rather than arrival order, so late or duplicate records produce the same
result as if they had arrived once and on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from dwellmart.digest.matching import join_on_zone_and_minimums
from dwellmart.digest.preferences import SUBSCRIBER_MINIMUMS
from dwellmart.functions.urls import listing_id
from dwellmart.operators.joins import prefilter_by_keys
from dwellmart.records.novelty import drop_known_listings
from dwellmart.records.parsing import with_feature_columns
from dwellmart.records.rules import (
    DEDUP_KEY,
    CRAWL_ORDER,
    filter_complete_records,
    truncate_text_columns,
)
from dwellmart.sources.inputs import read_table
from dwellmart.sources.schemas import SCRAPED_LISTINGS
from dwellmart.sources.tables import BatchTable, KeyedTable
from dwellmart.sources.workspace import checkpoint, new_work_dir
from dwellmart.streaming.deliveries import (
    process_available,
    upsert_available,
    read_deliveries,
    replay,
)

PRICE_KEY = ("listing_id", "price_amt_units")
ALERT_KEY = ["subscriber_id", "listing_id"]


def keep_first_records(
    spark: SparkSession, landing_dir: str, work_dir: str
) -> KeyedTable:
    """Upsert the earliest record across all runs and the latest run timestamp per title, address and price."""
    first_records = (
        truncate_text_columns(
            read_deliveries(spark, landing_dir, SCRAPED_LISTINGS).dropna(
                subset=DEDUP_KEY
            )
        )
        .groupBy(*DEDUP_KEY)
        .agg(
            F.min(struct("run_ts", *CRAWL_ORDER)).alias("first"),
            F.max("run_ts").alias("last_run_ts"),
        )
        .select(*DEDUP_KEY, "first.record_id", "first.run_ts", "last_run_ts")
    )
    return upsert_available(
        first_records, work_dir, KeyedTable(spark, f"{work_dir}/adverts", DEDUP_KEY)
    )


def track_prices(spark: SparkSession, landing_dir: str, work_dir: str) -> KeyedTable:
    """Upsert the first, latest, minimum and maximum price for each listing and currency."""
    price_observation = struct("run_ts", "record_id", "price_amt")
    prices = (
        with_feature_columns(
            read_deliveries(spark, landing_dir, SCRAPED_LISTINGS), ["price_amt"]
        )
        .groupBy(listing_id(), "price_amt_units")
        .agg(
            F.min(price_observation).alias("first"),
            F.max(price_observation).alias("last"),
            F.min("price_amt").alias("min_amt"),
            F.max("price_amt").alias("max_amt"),
        )
        # Records with a null amount also have a null currency, so they form a separate group.
        .filter("min_amt IS NOT NULL")
        .selectExpr(
            *PRICE_KEY,
            "first.price_amt AS first_amt",
            "last.price_amt AS last_amt",
            "min_amt",
            "max_amt",
            "last.run_ts AS last_run_ts",
            "last.price_amt < first.price_amt AS is_reduced",
        )
    )
    return upsert_available(
        prices, work_dir, KeyedTable(spark, f"{work_dir}/prices", PRICE_KEY)
    )


def raise_alerts(
    landing_dir: str, history: DataFrame, subscribers: DataFrame, work_dir: str
) -> BatchTable:
    """Append an alert for each subscriber and newly scraped listing that matches their zone and minimums.

    New alerts are deduplicated against the alerts table, so a subscriber gets at most one per listing.
    """
    spark = history.sparkSession
    alerts = BatchTable(spark, f"{work_dir}/alerts")
    preferences = subscribers.select(
        "subscriber_id", "address_zone", *SUBSCRIBER_MINIMUMS.values()
    )

    def append_alerts(records: DataFrame) -> None:
        new_listings = checkpoint(drop_known_listings(records.distinct(), history))
        new_alerts = (
            join_on_zone_and_minimums(new_listings, preferences)
            .select(*ALERT_KEY)
            .distinct()
        )
        if alerts.exists():
            new_alerts = new_alerts.join(
                prefilter_by_keys(alerts.read(), new_listings, ["listing_id"]),
                ALERT_KEY,
                "left_anti",
            )
        alerts.append(new_alerts)

    parsed = with_feature_columns(
        filter_complete_records(read_deliveries(spark, landing_dir, SCRAPED_LISTINGS)),
        SUBSCRIBER_MINIMUMS,
    )
    process_available(
        parsed.select(listing_id(), "address_zone", *SUBSCRIBER_MINIMUMS),
        work_dir,
        append_alerts,
    )
    return alerts


def stream_advert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scraped records as a stream; return the earliest record per title, address and price."""
    work_dir = new_work_dir(spark, "stream_advert_dedup")
    landing_dir = f"{work_dir}/landing"
    for _ in replay(
        {landing_dir: _read_stored_records(spark, data_dir).drop("features")},
        "stored_at",
    ):
        listings = keep_first_records(spark, landing_dir, work_dir)
    return listings.read()


def stream_price_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scraped records as a stream; return each listing's prices and whether its price dropped."""
    work_dir = new_work_dir(spark, "stream_price_tracker")
    landing_dir = f"{work_dir}/landing"
    for _ in replay({landing_dir: _read_stored_records(spark, data_dir)}, "stored_at"):
        prices = track_prices(spark, landing_dir, work_dir)
    return prices.read()


def stream_preference_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scraped records as a stream; return all alerts for listings not in the history table."""
    work_dir = new_work_dir(spark, "stream_preference_alerts")
    landing_dir = f"{work_dir}/landing"
    history, subscribers = (
        read_table(spark, data_dir, name) for name in ("listing_history", "subscribers")
    )
    for _ in replay({landing_dir: _read_stored_records(spark, data_dir)}, "stored_at"):
        alerts = raise_alerts(landing_dir, history, subscribers, work_dir)
    return alerts.read()


def _read_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scraped records for replay, dropping the description, which dominates record size and is unused here."""
    return read_table(spark, data_dir, "scraped_listings").drop("description_content")
