"""Ad hoc SQL queries over the history table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dwellmart.sources.inputs import read_table

RECENT_SUPPLY_QUERY = """
SELECT process_dt,
       unit_type,
       count(*) AS n_rows,
       count(DISTINCT listing_id) AS n_listings,
       max(area_built) AS max_area
FROM IDENTIFIER(:table)
WHERE process_dt > (SELECT date_sub(max(process_dt), :days) FROM IDENTIFIER(:table))
GROUP BY process_dt, unit_type
"""
RECENT_SUPPLY_PARAMETERS = {"days": 30}


def run_sql(
    history: DataFrame,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    table: str = "listing_history",
) -> DataFrame:
    """Run `statement` with `history` registered as the temp view `table`, also available as `IDENTIFIER(:table)`.

    Parameters are bound to `:name` markers, never interpolated into the SQL. Spark errors from an invalid
    statement propagate unchanged.
    """
    history.createOrReplaceTempView(table)
    return history.sparkSession.sql(
        statement, args={"table": table, **(parameters or {})}
    )


def adhoc_history_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = RECENT_SUPPLY_QUERY,
    parameters: Mapping[str, Any] = RECENT_SUPPLY_PARAMETERS,
    table: str = "listing_history",
) -> DataFrame:
    """Run a SQL query over the history. The default reports daily supply by unit type for the last 30 days of data."""
    return run_sql(
        read_table(spark, data_dir, "listing_history"), statement, parameters, table
    )
