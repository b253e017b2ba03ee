"""History table queries shared across jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dwellmart.operators.ranking import first_per_key
from dwellmart.records.rules import DEDUP_KEY

# History rows that match on these columns are duplicates. Also the sort key for a listing's rows.
ROW_KEY = ("process_dttm", *DEDUP_KEY)


def get_earliest_rows(history: DataFrame, *columns: str) -> DataFrame:
    """Return `listing_id` and `columns` from the earliest history row of each listing."""
    return first_per_key(
        history, ["listing_id"], ROW_KEY, keep=list(dict.fromkeys(columns))
    )


def get_latest_load_day(history: DataFrame, as_of: date | None = None) -> date | None:
    """Return the latest load date (on or before `as_of`, if given), or None if there is none."""
    filtered_history = (
        history if as_of is None else history.filter(col("process_dt") <= as_of)
    )
    return filtered_history.agg(F.max("process_dt")).first()[0]


def filter_by_load_day(history: DataFrame, load_day: date | None) -> DataFrame:
    """Filter to one load date. The date is pushed down to the scan as a literal, so other dates' files are skipped."""
    return history.filter(col("process_dt") == load_day)
