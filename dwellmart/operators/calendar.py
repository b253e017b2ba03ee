"""Helpers for tables with at most one row per calendar day, whose size does not depend on the data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    date_sub,
    explode,
    lead,
    least,
    sequence,
    unix_date,
)


def date_ordered_window(date_col: str) -> WindowSpec:
    """Return an unpartitioned window ordered by date, for tables with at most one row per day."""
    return Window.orderBy(date_col)


def asof_join(
    df: DataFrame, date_col: str, series: DataFrame, series_date_col: str
) -> DataFrame:
    """Join each row to the latest `series` entry on or before its date. Rows before the first entry get nulls.

    `series` must have at most one entry per day. It is forward-filled over its date range and broadcast,
    which turns the as-of join into an equi-join that does not shuffle `df`.
    """
    next_date = lead(series_date_col).over(date_ordered_window(series_date_col))
    daily_series = (
        series.withColumn("_until", coalesce(date_sub(next_date, 1), series_date_col))
        .withColumn(
            "_day", explode(sequence(unix_date(series_date_col), unix_date("_until")))
        )
        .drop(series_date_col, "_until")
    )
    max_series_date = series.agg(F.max(series_date_col)).scalar()
    keyed_df = df.withColumn("_day", unix_date(least(date_col, max_series_date)))
    return keyed_df.join(broadcast(daily_series), "_day", "left").drop("_day")
