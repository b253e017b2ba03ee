"""Shared listing history filters and the USD exchange rate lookup for market reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from dwellmart.operators.calendar import asof_join

IS_RENTAL = "sell_or_rent_ind = 'Alquiler'"
IS_SALE = "sell_or_rent_ind = 'Venta'"
IS_PESO_RENTAL = f"{IS_RENTAL} AND price_amt_units = 'ARS'"
# The load stores the site's "U$S" as "UARSS".
DOLLAR_UNITS = "('USD', 'UARSS')"
# Peso rents below this threshold are placeholders or truncated amounts.
MIN_PLAUSIBLE_RENT = 10_000


def peso_rents_per_m2(history: DataFrame) -> DataFrame:
    """Filter to peso rentals with a price, area and zone, and add `per_m2` and `month_start`."""
    return history.filter(
        f"{IS_PESO_RENTAL} AND price_amt > 0 AND area_built > 0 AND address_zone IS NOT NULL"
    ).withColumns(
        {
            "per_m2": expr("price_amt / area_built"),
            "month_start": trunc("process_dt", "month"),
        }
    )


def with_usd_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate`: the latest valid ARS per USD rate as of the row's load day, or null if there is none."""
    valid_rates = rates.filter("ars_per_usd > 0 AND ars_per_usd < double('Infinity')")
    return asof_join(
        df,
        "process_dt",
        valid_rates.selectExpr("rate_date", "ars_per_usd AS rate"),
        "rate_date",
    )
