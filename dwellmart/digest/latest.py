"""Reports on the latest batch: the listings from the most recent load day in the history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dwellmart.digest.preferences import DEFAULT_MINIMUMS, meets_minimums
from dwellmart.history.views import get_latest_load_day, filter_by_load_day
from dwellmart.sources.inputs import read_table

DIGEST_COLUMNS = (
    "listing_id",
    "title_address",
    "title_desc_short",
    "listing_price",
    "expenses_amt",
    "area_built",
    "dorms_qty",
    "baths_qty",
    "listing_url",
)
LATEST_BATCH_VIEW = "new_listings"


def get_daily_batch(history: DataFrame, load_day: date | None) -> DataFrame:
    """Return the digest columns of the rows loaded on `load_day`, deduplicated."""
    return filter_by_load_day(history, load_day).select(*DIGEST_COLUMNS).distinct()


def latest_batch_report(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the latest batch up to `as_of`, regardless of age, and register it as the temp view `new_listings`."""
    history = read_table(spark, data_dir, "listing_history")
    batch = get_daily_batch(history, get_latest_load_day(history, as_of))
    batch.createOrReplaceTempView(LATEST_BATCH_VIEW)
    return batch


def preference_match(
    spark: SparkSession, data_dir: str, minimums: Mapping[str, int] = DEFAULT_MINIMUMS
) -> DataFrame:
    """Return the latest load day's listings that meet `minimums`, whose keys can be any history columns."""
    history = read_table(spark, data_dir, "listing_history")
    return get_daily_batch(
        history.filter(meets_minimums(minimums)), get_latest_load_day(history)
    )
