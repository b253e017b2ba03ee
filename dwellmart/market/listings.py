"""Reports on listing supply and individual rentals: total monthly cost, best value and comparables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    grouping_id,
    lit,
    posexplode,
    struct,
)

from dwellmart.digest.preferences import DEFAULT_MINIMUMS, meets_minimums
from dwellmart.history.views import (
    get_earliest_rows,
    get_latest_load_day,
    filter_by_load_day,
)
from dwellmart.market.rentals import (
    DOLLAR_UNITS,
    IS_PESO_RENTAL,
    IS_RENTAL,
    MIN_PLAUSIBLE_RENT,
    with_usd_rate,
)
from dwellmart.operators.joins import lookup_join
from dwellmart.operators.ranking import top_per_key
from dwellmart.sources.inputs import read_table
from dwellmart.sources.workspace import checkpoint

PRICE_COLUMNS = ("sell_or_rent_ind", "price_amt", "price_amt_units")
CHARGE_COLUMNS = ("expenses_amt", "expenses_amt_units")


def supply_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up supply by transaction type, unit type and room count. `depth` is the number of levels grouped by."""
    levels = ["sell_or_rent_ind", "unit_type", "room_qty"]
    return (
        read_table(spark, data_dir, "listing_history")
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("n_rows"),
            count_distinct("listing_id").alias("n_listings"),
            expr("avg(int(informs_price_ind)) AS priced_share"),
            expr("avg(if(area_built > 0, area_built, NULL)) AS mean_area"),
        )
        .select("depth", *levels, "n_rows", "n_listings", "priced_share", "mean_area")
    )


def monthly_cost_in_pesos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rental's rent plus building charges in pesos, converting dollars at the rate on its load day."""

    def to_pesos_sql(amount_col: str) -> str:
        return f"""CASE WHEN {amount_col}_units = 'ARS' THEN {amount_col}
                        WHEN {amount_col}_units IN {DOLLAR_UNITS} THEN {amount_col} * rate END"""

    history = read_table(spark, data_dir, "listing_history")
    rentals = get_earliest_rows(
        history, "process_dt", *PRICE_COLUMNS, *CHARGE_COLUMNS
    ).filter(IS_RENTAL)
    return (
        with_usd_rate(rentals, read_table(spark, data_dir, "usd_rates"))
        .withColumns(
            {
                "rent_ars": expr(to_pesos_sql("price_amt")),
                "expenses_ars": expr(to_pesos_sql("expenses_amt")),
            }
        )
        .withColumn(
            "total_ars", expr("rent_ars + if(expenses_amt IS NULL, 0, expenses_ars)")
        )
        .select("listing_id", "rate", "rent_ars", "expenses_ars", "total_ars")
    )


def best_value_listings(
    spark: SparkSession,
    data_dir: str,
    minimums: Mapping[str, int] = DEFAULT_MINIMUMS,
    size: int = 5,
) -> DataFrame:
    """Return each zone's `size` cheapest peso rentals that meet `minimums`, by monthly cost per square metre."""
    history = read_table(spark, data_dir, "listing_history")
    charges_sql = "if(expenses_amt > 0 AND expenses_amt_units = 'ARS', expenses_amt, 0)"
    rentals = (
        get_earliest_rows(
            history,
            "address_zone",
            "area_built",
            *minimums,
            *PRICE_COLUMNS,
            *CHARGE_COLUMNS,
        )
        .filter(f"{IS_PESO_RENTAL} AND price_amt >= {MIN_PLAUSIBLE_RENT}")
        .filter("address_zone IS NOT NULL AND area_built > 0")
        .filter(meets_minimums(minimums))
        .selectExpr(
            "address_zone",
            "listing_id",
            f"(double(price_amt) + {charges_sql}) / area_built AS cost_per_m2",
        )
    )
    top_rentals = top_per_key(
        rentals, ["address_zone"], ["cost_per_m2", "listing_id"], size
    )
    return top_rentals.select("address_zone", "place", "listing_id", "cost_per_m2")


def comparable_listings(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Find the `size` earlier rentals closest in area to each rental from the latest load day.

    Comparables must have the same zone and bedroom count. Ties are broken by most recent listing, then lowest id.
    At most `size` listings per area value can be selected, and only from the `size` nearest values on either
    side, so a window over the distinct areas finds them without a self-join within each zone.
    """
    history = read_table(spark, data_dir, "listing_history")
    latest_day = get_latest_load_day(history)
    keys = ["address_zone", "dorms_qty", "area_built"]
    rentals = checkpoint(
        get_earliest_rows(history, "process_dt", *keys, *PRICE_COLUMNS)
        .filter(f"{IS_PESO_RENTAL} AND price_amt > 0 AND area_built > 0")
        .filter("address_zone IS NOT NULL AND dorms_qty IS NOT NULL")
        .selectExpr(
            "listing_id",
            "process_dt",
            "-unix_date(process_dt) AS age",
            *keys,
            "price_amt",
        )
    )
    new_rentals = filter_by_load_day(rentals, latest_day)
    candidates = top_per_key(
        rentals.filter(col("process_dt") < latest_day),
        keys,
        ["age", "listing_id"],
        size,
    )
    areas = (
        candidates.select(
            *keys,
            struct("area_built", "age", "listing_id", "price_amt").alias("earlier"),
        )
        .unionByName(
            new_rentals.select(*keys, lit(True).alias("has_new")),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            collect_list("earlier").alias("earlier"),
            bool_or("has_new").alias("has_new"),
        )
    )
    segment_window = Window.partitionBy("address_zone", "dorms_qty")
    ranking_sql = f"""slice(sort_array(transform(flatten(nearby), other -> struct(
                      abs(other.area_built - area_built) AS area_gap, other.age, other.listing_id, other.price_amt
                  ))), 1, {size})"""
    comparables = (
        # Areas with no earlier listings do not increment `step`, so they do not count towards the window range.
        areas.withColumn(
            "step",
            expr("count_if(size(earlier) > 0)").over(
                segment_window.orderBy("area_built")
            ),
        )
        .withColumn(
            "nearby",
            collect_list("earlier").over(
                segment_window.orderBy("step").rangeBetween(-size, size)
            ),
        )
        .filter("has_new")
        .selectExpr(*keys, f"{ranking_sql} AS nearest")
    )
    return (
        lookup_join(new_rentals, comparables, keys)
        .select("listing_id", "price_amt", posexplode("nearest").alias("rank", "other"))
        .selectExpr(
            "listing_id",
            "rank + 1 AS place",
            "other.listing_id AS comparable_id",
            "other.area_gap",
            "price_amt / other.price_amt AS price_ratio",
        )
    )
