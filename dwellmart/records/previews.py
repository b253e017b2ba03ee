"""Preview and sample records from each crawl for manual inspection. A crawl is one search in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from dwellmart.operators.ranking import first_per_key, top_per_key
from dwellmart.sources.inputs import read_table

CRAWL_KEY = ("run_ts", "search_id")
PREVIEW_COLUMNS = ("record_id", "listing_url", "listing_price")


def newest_records_preview(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the `size` newest listings per crawl, ranked in search result order."""
    records = read_table(spark, data_dir, "scraped_listings").select(
        *CRAWL_KEY, "page_no", "pos", *PREVIEW_COLUMNS
    )
    top_records = top_per_key(
        records.distinct(), CRAWL_KEY, ["page_no", "pos", "record_id"], size
    )
    return top_records.select(*CRAWL_KEY, "place", *PREVIEW_COLUMNS)


def record_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Sample one record uniformly from each crawl.

    The record with the lowest seeded ID hash is selected, so duplicates, row order and retries have no effect.
    """
    records = read_table(spark, data_dir, "scraped_listings").select(
        *CRAWL_KEY, *PREVIEW_COLUMNS
    )
    return first_per_key(
        records, CRAWL_KEY, [xxhash64(lit(seed), "record_id"), "record_id"]
    )
