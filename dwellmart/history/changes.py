"""Track listing changes across runs: prices, presence in search results and visibility periods.

Every job first reduces the records to one row per listing and run or day. This bounds each window partition
by the number of runs, no matter how often a listing is promoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, expr, lag, lead, to_date

from dwellmart.functions.urls import listing_id
from dwellmart.operators.joins import lookup_join
from dwellmart.operators.ranking import first_per_key
from dwellmart.records.rules import CRAWL_ORDER
from dwellmart.sources.inputs import read_table
from dwellmart.sources.tables import BatchTable
from dwellmart.sources.workspace import new_work_dir, materialize_for_broadcast


def price_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per listing and period of unchanged displayed price."""
    priced_records = records.filter("listing_price IS NOT NULL").select(
        "*", listing_id()
    )
    prices = first_per_key(
        priced_records, ["listing_id", "run_ts"], CRAWL_ORDER, ["listing_price"]
    )
    run_window = Window.partitionBy("listing_id").orderBy("run_ts")
    version_window = Window.partitionBy("listing_id").orderBy("version_no")
    return (
        prices.withColumn("previous", lag("listing_price").over(run_window))
        .withColumn(
            "version_no",
            expr("count_if(listing_price IS DISTINCT FROM previous)").over(run_window),
        )
        .groupBy("listing_id", expr("int(version_no) AS version_no"), "listing_price")
        .agg(F.min("run_ts").alias("valid_from"), count("*").alias("n_runs"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "listing_id",
            "version_no",
            "listing_price",
            "valid_from",
            "valid_to",
            "n_runs",
        )
    )


def listing_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every listing's price history, with validity periods, to a table and return it."""
    versions = price_versions(read_table(spark, data_dir, "scraped_listings"))
    return BatchTable(spark, new_work_dir(spark, "price_versions")).append(versions)


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that `appeared`, are `gone` or were `repriced` since the previous run of the same search."""
    records = read_table(spark, data_dir, "scraped_listings").select("*", listing_id())
    search_window = Window.partitionBy("search_id").orderBy("run_ts")
    search_runs = (
        records.select("search_id", "run_ts")
        .distinct()
        .withColumns(
            {
                "previous_run": lag("run_ts").over(search_window),
                "next_run": lead("run_ts").over(search_window),
            }
        )
    )
    listing_window = Window.partitionBy("search_id", "listing_id").orderBy("run_ts")
    observations = first_per_key(
        records, ["search_id", "listing_id", "run_ts"], CRAWL_ORDER, ["listing_price"]
    ).withColumns(
        {
            "previous_price": lag("listing_price").over(listing_window),
            "last_seen": lag("run_ts").over(listing_window),
            "next_seen": lead("run_ts").over(listing_window),
        }
    )
    change_kind_sql = """CASE WHEN last_seen IS DISTINCT FROM previous_run THEN 'appeared'
                                 WHEN previous_price != listing_price THEN 'repriced' END"""
    return (
        lookup_join(
            observations,
            materialize_for_broadcast(search_runs),
            ["search_id", "run_ts"],
        )
        .selectExpr(
            "search_id",
            "listing_id",
            f"""stack(2,
                      run_ts, {change_kind_sql}, if(last_seen = previous_run, previous_price, NULL), listing_price,
                      next_run, if(next_seen IS DISTINCT FROM next_run, 'gone', NULL), listing_price, NULL)
                AS (changed_in, change_kind, old_price, new_price)""",
        )
        .filter("change_kind IS NOT NULL")
        .selectExpr(
            "search_id",
            "changed_in AS run_ts",
            "listing_id",
            "change_kind",
            "old_price",
            "new_price",
        )
    )


def listing_visibility_spells(
    spark: SparkSession, data_dir: str, max_gap_days: int = 2
) -> DataFrame:
    """Sessionize each listing's search result appearances into visibility periods, split at gaps over `max_gap_days`.

    `is_open` is true if an observation on the day after the latest run would still extend the period.
    """
    records = read_table(spark, data_dir, "scraped_listings")
    listing_days = records.groupBy(listing_id(), to_date("run_ts").alias("day")).agg(
        F.min("page_no").alias("page_no")
    )
    day_window = Window.partitionBy("listing_id").orderBy("day")
    latest_run_day = records.agg(to_date(F.max("run_ts"))).scalar()
    return (
        listing_days.withColumn(
            "is_return", datediff("day", lag("day").over(day_window)) > max_gap_days
        )
        .withColumn("spell", count_if("is_return").over(day_window))
        .groupBy("listing_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("n_days_seen"),
            F.min("page_no").alias("best_page"),
        )
        .drop("spell")
        .withColumn("is_open", datediff(latest_run_day, "last_day") < max_gap_days)
    )
