"""Match listings against subscriber preferences and build personalized digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from dwellmart.digest.message import (
    with_mail_headers,
    fill_empty_digests,
    aggregate_link_lines,
    with_body,
)
from dwellmart.digest.preferences import (
    AREA_THRESHOLD,
    ROOM_THRESHOLDS,
    SUBSCRIBER_MINIMUMS,
)
from dwellmart.history.views import get_latest_load_day, filter_by_load_day
from dwellmart.operators.joins import lookup_join, many_to_many_join
from dwellmart.operators.ranking import distinct_after_shuffle
from dwellmart.operators.sizing import repartition_if_small
from dwellmart.operators.thresholds import block_columns, expand_minimums, expand_values
from dwellmart.records.parsing import AMENITIES
from dwellmart.sources.inputs import read_table
from dwellmart.sources.tables import KeyedTable
from dwellmart.sources.workspace import new_work_dir

WITHIN_PRICE_LIMIT = """max_price IS NULL OR price_units IS NULL
                        OR (price_amt_units = price_units AND price_amt <= max_price)"""


def join_on_zone_and_minimums(
    adverts: DataFrame, subscribers: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join each listing to the subscribers of its zone whose three minimums it meets.

    The minimums are bucketed into the join key, so the cost scales with the number of matches rather than the
    Cartesian product of a zone's listings and subscribers.
    """
    thresholds = [*ROOM_THRESHOLDS, AREA_THRESHOLD]
    blocking_keys = block_columns(thresholds)
    listings = expand_values(
        repartition_if_small(adverts.filter("address_zone IS NOT NULL")), thresholds
    )
    preferences = expand_minimums(
        subscribers.filter("address_zone IS NOT NULL"), thresholds
    )
    candidates = many_to_many_join(
        listings, preferences, ["address_zone", *also_on, *blocking_keys]
    ).drop(*blocking_keys)
    return candidates.filter(
        " AND ".join(threshold.condition for threshold in thresholds)
    )


def match_subscribers(
    adverts: DataFrame,
    subscribers: DataFrame,
    also_on: Sequence[str] = (),
    period: Sequence[str] = (),
) -> DataFrame:
    """Return distinct (subscriber ID, listing ID, URL) rows for listings that meet all of a subscriber's preferences.

    `adverts` holds history rows. `also_on` lists additional join keys, which come first in the output.

    For preferences that change over time, `period` names the two `subscribers` columns holding the first and last
    load day on which a row is valid. The row then matches only listings in that range, and the output includes
    `process_dt`.
    """
    leading_columns = (
        list(dict.fromkeys([*also_on, "process_dt"])) if period else also_on
    )
    in_period = col("process_dt").between(*map(col, period)) if period else lit(True)
    offered_mask_sql = " + ".join(
        f"if({name}_ind, {1 << bit}, 0)" for bit, name in enumerate(AMENITIES)
    )
    wanted_mask_sql = " + ".join(
        f"if(array_contains(amenities, '{name}'), {1 << bit}, 0)"
        for bit, name in enumerate(AMENITIES)
    )
    listings = adverts.selectExpr(
        *leading_columns,
        "listing_id",
        "listing_url",
        "address_zone",
        *SUBSCRIBER_MINIMUMS,
        "price_amt",
        "price_amt_units",
        f"{offered_mask_sql} AS offered",
    )
    preferences = subscribers.selectExpr(
        *also_on,
        *period,
        "subscriber_id",
        "address_zone",
        *SUBSCRIBER_MINIMUMS.values(),
        "max_price",
        "price_units",
        f"{wanted_mask_sql} AS wanted",
    )
    matches = (
        join_on_zone_and_minimums(listings.distinct(), preferences, also_on)
        .filter(in_period)
        .filter(f"({WITHIN_PRICE_LIMIT}) AND (offered & wanted) = wanted")
        .select(*leading_columns, "subscriber_id", "listing_id", "listing_url")
    )
    # A period matches listings from all of its days, so each join task has a much higher fan-out.
    return distinct_after_shuffle(matches) if period else matches.distinct()


def write_subscriber_digests(
    history: DataFrame, subscribers: DataFrame, outbox_path: str
) -> DataFrame:
    """Upsert a digest of the latest load day into the outbox for each subscriber with an email address.

    Returns the written rows. The outbox is keyed by subscriber and day, so reruns do not create duplicates.
    """
    load_day = get_latest_load_day(history)
    listings = filter_by_load_day(history, load_day)
    recipients = subscribers.filter("email IS NOT NULL")
    zone_counts = listings.groupBy("address_zone").agg(
        count_distinct("listing_id", "listing_url").alias("n_new")
    )
    matches = (
        match_subscribers(listings, recipients)
        .groupBy("subscriber_id")
        .agg(count("*").alias("n_match"), aggregate_link_lines().alias("links"))
    )
    summaries = lookup_join(recipients, zone_counts, ["address_zone"], "left").join(
        matches, "subscriber_id", "left"
    )
    minimums = {
        column: col(minimum_column)
        for column, minimum_column in SUBSCRIBER_MINIMUMS.items()
    }
    digests = with_body(fill_empty_digests(summaries), minimums).withColumn(
        "process_dt", lit(load_day).cast("date")
    )
    outbox = KeyedTable(
        history.sparkSession, outbox_path, ["subscriber_id", "process_dt"]
    )
    columns = [
        *outbox.keys,
        "recipient",
        "subject",
        "n_new",
        "n_match",
        "links",
        "template",
        "body",
    ]
    return outbox.upsert(with_mail_headers(digests, col("email")).select(*columns))


def subscriber_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load day's listings that match each subscriber's zone, minimums, price and amenities."""
    history = read_table(spark, data_dir, "listing_history")
    return match_subscribers(
        filter_by_load_day(history, get_latest_load_day(history)),
        read_table(spark, data_dir, "subscribers"),
    )


def subscriber_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a personalized digest of the latest load day for each subscriber with an email address."""
    history = read_table(spark, data_dir, "listing_history")
    subscribers = read_table(spark, data_dir, "subscribers")
    return write_subscriber_digests(
        history, subscribers, new_work_dir(spark, "outbox")
    ).drop("recipient", "subject")
