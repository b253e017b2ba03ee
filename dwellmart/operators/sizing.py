"""Broadcast and partitioning decisions based on Spark's size estimates. None of them triggers a job."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

SMALLEST_SPLIT_BYTES = 4 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def fits_one_split(df: DataFrame) -> bool:
    """Return whether the sources of `df` are smaller than Spark's minimum file split size."""
    return _source_bytes(df) < SMALLEST_SPLIT_BYTES


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to give every core a split. Use before expensive per-row work.

    Larger inputs and streaming DataFrames are returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        _source_bytes(df) >= parallelism * SMALLEST_SPLIT_BYTES
        or len(df.inputFiles()) >= parallelism
    ):
        return df
    return df.repartition(parallelism)


def repartition_by_size(df: DataFrame, key: str, partition_bytes: int) -> DataFrame:
    """Repartition by `key`, with one partition per `partition_bytes` of source files and at least one per core.

    Spark sizes tasks by their shuffle input, which is too coarse before an operation with high fan-out.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, _source_bytes(df) // partition_bytes), key)


def _source_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(leaf_nodes.apply(i)) for i in range(leaf_nodes.size()))


def _estimated_bytes(plan: JavaObject) -> int:
    return int(plan.stats().sizeInBytes())
