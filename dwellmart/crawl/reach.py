"""Approximate distinct counts of crawled listings, using one small HyperLogLog sketch per day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    unix_date,
    xxhash64,
)

from dwellmart.functions.urls import listing_id
from dwellmart.operators.calendar import date_ordered_window
from dwellmart.sources.inputs import read_table
from dwellmart.sources.tables import KeyedTable
from dwellmart.sources.workspace import new_work_dir

# 2^14 registers: at most 16 kB per day, for a standard error of 0.8%.
LOG_REGISTERS = 14


def store_daily_sketches(records: DataFrame, path: str) -> DataFrame:
    """Merge the records' listing ids into the stored sketch for each run date and return all sketches.

    Idempotent: reprocessing the same records does not change the estimates.
    """
    table = KeyedTable(records.sparkSession, path, ["run_dt"])
    # Hash the ids first, because the sketch ignores empty strings.
    sketches = records.groupBy(to_date("run_ts").alias("run_dt")).agg(
        hll_sketch_agg(xxhash64(listing_id()), LOG_REGISTERS).alias("sketch")
    )
    if table.exists():
        sketches = (
            sketches.unionByName(table.read())
            .groupBy("run_dt")
            .agg(hll_union_agg("sketch").alias("sketch"))
        )
    table.upsert(sketches)
    return table.read()


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct listings seen from `start_date` to `end_date`, inclusive."""
    sketches_in_range = sketches.filter(col("run_dt").between(start_date, end_date))
    return sketches_in_range.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[
        0
    ]


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct listing counts for each run date."""
    records = read_table(spark, data_dir, "scraped_listings")
    sketches = store_daily_sketches(records, new_work_dir(spark, "daily_sketches"))
    frame_starts = {"n_day": 0, "n_week": -6, "n_total": Window.unboundedPreceding}
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("sketch").over(
                date_ordered_window("day").rangeBetween(start, 0)
            )
        ).alias(name)
        for name, start in frame_starts.items()
    ]
    return sketches.withColumn("day", unix_date("run_dt")).select("run_dt", *estimates)
