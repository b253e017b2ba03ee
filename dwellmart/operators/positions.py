"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from dwellmart.sources.workspace import checkpoint

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition ID in the upper bits.
PARTITION_SHIFT = 33


def with_global_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `position`, a zero-based global row number ordered by `order_by`, which must have no ties.

    Range partitioning keeps partitions balanced regardless of group skew. The partitions are checkpointed so
    their boundaries stay fixed in later steps, and only their row counts are collected to the driver.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_row_id", PARTITION_SHIFT).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = get(lit(np.fromiter(offsets, dtype=np.int64)), partition_id)
    row_index = col("_row_id").bitwiseAND((1 << PARTITION_SHIFT) - 1)
    return sorted_df.withColumn("position", partition_offset + row_index).drop(
        "_row_id"
    )
