"""Asking rent statistics by zone, month and amenity. Rows are not deduplicated and amounts are used as stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    ln,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from dwellmart.market.rentals import (
    DOLLAR_UNITS,
    IS_RENTAL,
    IS_SALE,
    peso_rents_per_m2,
    with_usd_rate,
)
from dwellmart.operators.clipping import sigma_clip
from dwellmart.operators.joins import lookup_join
from dwellmart.operators.quantiles import exact_quantiles
from dwellmart.records.parsing import AMENITIES
from dwellmart.sources.inputs import read_table
from dwellmart.sources.workspace import materialize_for_broadcast

# A double represents every integer up to this magnitude exactly.
MAX_SAFE_INTEGER = 2**53 - 1


def zone_rent_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rent quartiles and the median rent per square metre by zone and currency."""
    keys = ["address_zone", "price_amt_units"]
    measures = (
        read_table(spark, data_dir, "listing_history")
        .filter(
            f"{IS_RENTAL} AND price_amt > 0 AND address_zone IS NOT NULL AND price_amt_units IS NOT NULL"
        )
        .selectExpr(
            *keys,
            "stack(2, true, double(price_amt), false, try_divide(price_amt, area_built)) AS (is_total, amount)",
        )
    )
    quartiles = exact_quantiles(
        measures,
        [*keys, "is_total"],
        "amount",
        {"p25": 0.25, "median": 0.5, "p75": 0.75},
    )
    return quartiles.groupBy(*keys).agg(
        _value_where("n", "is_total").alias("n_rows"),
        *[
            _value_where(name, "is_total").alias(f"{name}_rent")
            for name in ("p25", "median", "p75")
        ],
        _value_where("median", "NOT is_total").alias("median_per_m2"),
    )


def monthly_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median peso rent per square metre by zone and month.

    Also returns the month-over-month ratio and the rolling three-month median.
    """
    periods = peso_rents_per_m2(
        read_table(spark, data_dir, "listing_history")
    ).selectExpr(
        "address_zone",
        "per_m2",
        """stack(4, 1, month_start, 3, month_start, 3, add_months(month_start, 1), 3, add_months(month_start, 2))
           AS (months, last_month)""",
    )
    medians = exact_quantiles(
        periods, ["address_zone", "last_month", "months"], "per_m2"
    )
    month_number = expr("year(month_start) * 12 + month(month_start)")
    prev_month_window = (
        Window.partitionBy("address_zone").orderBy(month_number).rangeBetween(-1, -1)
    )
    return (
        medians.groupBy("address_zone", col("last_month").alias("month_start"))
        .agg(
            _value_where("n", "months = 1").alias("n_rows"),
            _value_where("median", "months = 1").alias("median_per_m2"),
            _value_where("median", "months = 3").alias("median_3_months"),
        )
        .filter("n_rows IS NOT NULL")
        .withColumn(
            "ratio_to_previous",
            col("median_per_m2") / F.max("median_per_m2").over(prev_month_window),
        )
        .select(
            "address_zone",
            "month_start",
            "n_rows",
            "median_per_m2",
            "ratio_to_previous",
            "median_3_months",
        )
    )


def amenity_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amenity's rent premium, using rents per square metre normalized by their zone's median."""
    rents = peso_rents_per_m2(read_table(spark, data_dir, "listing_history"))
    zone_medians = materialize_for_broadcast(
        exact_quantiles(rents, ["address_zone"], "per_m2").drop("n")
    )
    rent_counts = rents.groupBy(
        "address_zone",
        "per_m2",
        *[col(f"{name}_ind").alias(name) for name in AMENITIES],
    ).count()
    relative_rents = (
        lookup_join(rent_counts, zone_medians, ["address_zone"])
        .withColumn("relative", expr("per_m2 / median"))
        .unpivot(["relative", "count"], list(AMENITIES), "amenity", "offered")
    )
    all_amenities = spark.range(1, numPartitions=1).select(
        explode(lit(list(AMENITIES))).alias("amenity")
    )
    return (
        exact_quantiles(
            relative_rents, ["amenity", "offered"], "relative", weight="count"
        )
        .unionByName(all_amenities, allowMissingColumns=True)
        .groupBy("amenity")
        .agg(
            _value_where("n", "offered").alias("n_with"),
            _value_where("n", "NOT offered").alias("n_without"),
            _value_where("median", "offered").alias("median_with"),
            _value_where("median", "NOT offered").alias("median_without"),
        )
        .fillna(0, ["n_with", "n_without"])
        .withColumn("premium", expr("median_with / median_without"))
    )


def gross_rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual rent divided by sale price for zones with both, using medians in dollars per square metre."""
    listings = read_table(spark, data_dir, "listing_history").filter(
        f"({IS_RENTAL} OR {IS_SALE}) AND price_amt > 0 AND area_built > 0 AND address_zone IS NOT NULL"
    )
    usd_sql = f"""CASE WHEN price_amt_units IN {DOLLAR_UNITS} THEN price_amt
                       WHEN price_amt_units = 'ARS' THEN price_amt / rate END"""
    usd_prices = with_usd_rate(
        listings, read_table(spark, data_dir, "usd_rates")
    ).selectExpr(
        "address_zone", f"{IS_RENTAL} AS is_rental", f"{usd_sql} / area_built AS per_m2"
    )
    return (
        exact_quantiles(usd_prices, ["address_zone", "is_rental"], "per_m2")
        .groupBy("address_zone")
        .agg(
            _value_where("n", "is_rental").alias("n_rentals"),
            _value_where("n", "NOT is_rental").alias("n_sales"),
            _value_where("median", "is_rental").alias("rent_per_m2"),
            _value_where("median", "NOT is_rental").alias("sale_per_m2"),
        )
        .filter("n_rentals > 0 AND n_sales > 0")
        .withColumn("gross_yield", expr("12 * rent_per_m2 / sale_per_m2"))
    )


def rent_outlier_clipping(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Compute each zone's geometric mean peso rent per square metre after iterative sigma clipping of log rents."""
    rents = peso_rents_per_m2(
        read_table(spark, data_dir, "listing_history")
    ).withColumn("log_rent", ln("per_m2"))
    return sigma_clip(
        rents, "address_zone", "log_rent", sigmas, band_width=2**-12
    ).selectExpr(
        "address_zone",
        "n_rows",
        "n_kept",
        "int(n_cuts) AS n_rounds",
        "exp(mean) AS typical_per_m2",
    )


def approx_rent_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate rent percentiles by month and currency, with a rank error of at most 0.1%."""
    keys = ["month_start", "price_amt_units"]
    rents = (
        read_table(spark, data_dir, "listing_history")
        .filter(
            f"{IS_RENTAL} AND price_amt IS NOT NULL AND price_amt_units IS NOT NULL"
        )
        .withColumn("month_start", trunc("process_dt", "month"))
    )
    sketch = percentile_approx(
        "price_amt", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    estimates = (
        rents.groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            map_from_arrays(lit(list(percentiles)), sketch).alias("rents"),
        )
        .select(*keys, "n_rows", explode("rents").alias("pct", "estimate"))
    )
    # The sketch uses doubles, which lose precision on very large amounts. Look those up to return a stored value.
    large_amounts = (
        rents.filter(
            f"price_amt NOT BETWEEN -{MAX_SAFE_INTEGER} AND {MAX_SAFE_INTEGER}"
        )
        .groupBy(*keys, expr("double(price_amt) AS rounded"))
        .agg(F.min("price_amt").alias("stored"))
    )
    return (
        estimates.withColumn("rounded", expr("double(estimate)"))
        .join(large_amounts, [*keys, "rounded"], "left")
        .selectExpr(*keys, "pct", "n_rows", "coalesce(stored, estimate) AS rent")
    )


def _value_where(column: str, condition: str) -> Column:
    """Build an aggregate that returns `column` from the single row in each group matching `condition`."""
    return expr(f"max({column}) FILTER (WHERE {condition})")
