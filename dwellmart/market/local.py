"""Local market reports: rents by city block and price cuts by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    upper,
)

from dwellmart.functions.urls import listing_id
from dwellmart.market.rentals import DOLLAR_UNITS, peso_rents_per_m2
from dwellmart.operators.quantiles import exact_quantiles
from dwellmart.operators.sizing import repartition_if_small
from dwellmart.records.parsing import with_feature_columns
from dwellmart.sources.inputs import read_table

# Matches numbers that are part of a street name, e.g. "AV. 9 DE JULIO" or "CALLE 13 1200".
NUMBER_IN_NAME = r"[0-9]{1,2} DE |[0-9]{1,3} (?:AL )?[0-9]{3}"
# Captures the leading street and house number of an uppercase address, e.g. "AV. SOL AL 2000" or "AV. SOL 2068 PISO 3".
STREET_ADDRESS = (
    rf"\A([^,]+?) (?:AL )?(?!{NUMBER_IN_NAME})([0-9]{{1,5}})(?![\p{{L}}0-9])"
)
NUMBERS_PER_BLOCK = 100
# Advertisers enter 0 or 1 as a placeholder for an undisclosed price.
MAX_PLACEHOLDER_PRICE = 1


def city_block_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median peso rent per square metre for each block (100 house numbers on one street).

    Includes every peso rental with a price, area and zone. Rentals without a house number are grouped into one
    row per zone, with a null street and block.
    """
    address = trim(regexp_replace(upper("title_address"), r"(?U)\s+", " "))
    street, house_number = (
        nullif(regexp_extract(address, STREET_ADDRESS, group), lit(""))
        for group in (1, 2)
    )
    block = (house_number.cast("int") / NUMBERS_PER_BLOCK).cast(
        "int"
    ) * NUMBERS_PER_BLOCK
    rentals = peso_rents_per_m2(read_table(spark, data_dir, "listing_history"))
    rentals_with_block = rentals.withColumn(
        "place", struct(street.alias("street"), block.alias("block"))
    )
    medians = exact_quantiles(rentals_with_block, ["address_zone", "place"], "per_m2")
    return medians.selectExpr(
        "address_zone", "place.*", "n AS n_rows", "median AS median_per_m2"
    )


def zone_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per zone how many prices were tracked across runs, how many ended lower or higher, and the mean cut.

    Amounts are parsed without truncation so that a price rising past one million is not mistaken for a cut.
    Prices are tracked per listing and normalized currency code.
    """
    records = read_table(spark, data_dir, "scraped_listings").select("*", listing_id())
    records = repartition_if_small(
        records.filter("listing_id != '' AND address_zone IS NOT NULL")
    )
    observation = expr(
        f"if(price_amt > {MAX_PLACEHOLDER_PRICE}, (run_ts, record_id, price_amt, address_zone), NULL)"
    )
    return (
        with_feature_columns(records, ["price_amt"], full_amounts=True)
        .groupBy(
            "listing_id",
            expr(f"if(price_amt_units IN {DOLLAR_UNITS}, 'USD', price_amt_units)"),
        )
        .agg(F.min(observation).alias("first"), F.max(observation).alias("last"))
        .filter("first.run_ts < last.run_ts")
        .selectExpr("last.address_zone", "last.price_amt / first.price_amt AS ratio")
        .groupBy("address_zone")
        .agg(
            count("*").alias("n_followed"),
            expr("count_if(ratio < 1) AS n_cut"),
            expr("count_if(ratio > 1) AS n_raised"),
            expr("avg(1 - ratio) FILTER (WHERE ratio < 1) AS mean_cut"),
        )
    )
