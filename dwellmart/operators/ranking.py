"""Select the first, last or top N rows per group without shuffling the whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, max_by, min_by, struct

Ordering = Sequence[str | Column]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    keep: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return each group's keys, the `keep` columns of its first row by `order_by`, and any named aggregates.

    If `keep` is empty, all columns are kept. Null keys form a group. Partial aggregation means each task
    shuffles only one row per group. Ties are broken arbitrarily, so tied rows should be exact duplicates.
    """
    return _select_row_per_key(min_by, df, keys, order_by, keep, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    keep: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Like `first_per_key`, but select the last row by `order_by`."""
    return _select_row_per_key(max_by, df, keys, order_by, keep, aggregates)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, limit: int
) -> DataFrame:
    """Return the first `limit` rows per group, with their 1-based row number in a new `place` column.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in every task
    before the shuffle, so a large group shuffles only `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def distinct_after_shuffle(df: DataFrame) -> DataFrame:
    """Deduplicate without map-side aggregation, for the output of a high fan-out join with few duplicates.

    `distinct` would first build a hash table of each join task's entire output. Here the rows stream into
    the shuffle and are deduplicated by the post-shuffle tasks, which Spark sizes from the shuffled data.
    """
    is_duplicate = lag(lit(True), default=False).over(
        Window.partitionBy(*df.columns).orderBy(df.columns[0])
    )
    return (
        df.withColumn("_is_copy", is_duplicate).filter("NOT _is_copy").drop("_is_copy")
    )


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    keep: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in keep or df.columns if name not in keys]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_chosen"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return aggregated_df.select(*keys, "_chosen.*", *aggregates)
