"""Deduplicate scraped records and detect listings that are not yet in the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from dwellmart.functions.urls import listing_id
from dwellmart.operators.bloom import build_bloom_filter, probe_bloom_filter
from dwellmart.operators.joins import lookup_join, prefilter_by_keys
from dwellmart.operators.ranking import first_per_key
from dwellmart.records.rules import DEDUP_KEY, CRAWL_ORDER, truncate_text_columns
from dwellmart.sources.inputs import read_table
from dwellmart.sources.tables import BatchTable
from dwellmart.sources.workspace import new_work_dir


def get_known_ids(history: DataFrame) -> DataFrame:
    """Return the distinct listing IDs in `history` as strings."""
    return history.selectExpr("string(listing_id) AS listing_id").distinct()


def drop_known_listings(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return the records whose `listing_id` is not in `history`."""
    return lookup_join(
        records, get_known_ids(history), ["listing_id"], "left_anti"
    ).select(*records.columns)


def listing_ids_from_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing URL with its extracted listing ID and distinct record count."""
    return (
        read_table(spark, data_dir, "scraped_listings")
        .groupBy("listing_url")
        .agg(count_distinct("record_id").alias("n_records"))
        .select("listing_url", listing_id(), "n_records")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each run by title, address and price, keeping the first record crawled and counting those dropped."""
    keys = ["run_ts", *DEDUP_KEY]
    records = read_table(spark, data_dir, "scraped_listings").select(
        *keys, *CRAWL_ORDER, "listing_url"
    )
    deduplicated = first_per_key(
        truncate_text_columns(records).distinct(),
        keys,
        CRAWL_ORDER,
        n_dropped=count("*") - 1,
    )
    return deduplicated.select("record_id", "run_ts", "listing_url", "n_dropped")


def known_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct listing IDs in the history table."""
    return get_known_ids(read_table(spark, data_dir, "listing_history"))


def new_listing_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped records, including incomplete ones, for listings that are not in the history table."""
    records = read_table(spark, data_dir, "scraped_listings").select(
        "record_id", "run_ts", listing_id(), "listing_url"
    )
    return drop_known_listings(
        records.distinct(), read_table(spark, data_dir, "listing_history")
    )


def history_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each run's listings `both`, with their first load date, if in the history table, else `left_only`."""
    run_listings = (
        read_table(spark, data_dir, "scraped_listings")
        .groupBy("run_ts", listing_id())
        .agg(count_distinct("record_id").alias("n_records"))
    )
    first_loads = (
        read_table(spark, data_dir, "listing_history")
        .groupBy("listing_id")
        .agg(F.min("process_dt").alias("first_loaded"))
    )
    return run_listings.join(
        prefilter_by_keys(first_loads, run_listings, ["listing_id"]),
        "listing_id",
        "left",
    ).selectExpr(
        "run_ts",
        "listing_id",
        "if(first_loaded IS NULL, 'left_only', 'both') AS membership",
        "first_loaded",
        "n_records",
    )


def known_id_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the known listing IDs and check scraped IDs against it instead of the history table.

    An ID that is not `maybe_known` is guaranteed to be new, so a crawl can fetch it without a lookup.
    """
    bloom_filter = build_bloom_filter(known_listing_ids(spark, data_dir), "listing_id")
    stored_filter = BatchTable(spark, new_work_dir(spark, "known_id_filter")).append(
        bloom_filter
    )
    scraped_ids = (
        read_table(spark, data_dir, "scraped_listings").select(listing_id()).distinct()
    )
    return probe_bloom_filter(stored_filter, scraped_ids, "listing_id", "maybe_known")
