"""Streaming ingestion of deliveries: directories of Parquet files published atomically to a landing directory.

Each streaming job processes all available data and then stops. Its offsets and state are checkpointed in its
working directory, so the next invocation, whether scheduled or after a crash, resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, percentile_approx
from pyspark.sql.types import StructType

from dwellmart.operators.sizing import repartition_if_small
from dwellmart.sources.tables import BatchTable, KeyedTable
from dwellmart.sources.workspace import scratch_scope

NUM_DELIVERIES = 3


def write_delivery(df: DataFrame, landing_dir: str) -> None:
    """Write `df` to the landing directory as one delivery."""
    BatchTable(df.sparkSession, landing_dir).append(df)


def read_deliveries(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Read the landing directory as a stream. A delivery is never split across micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def process_available(
    stream: DataFrame,
    work_dir: str,
    handler: Callable[[DataFrame], object],
    mode: str = "append",
) -> None:
    """Process all available data with `handler`, which must be idempotent as a batch is retried after a crash."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            handler(batch_df)

    (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def upsert_available(
    aggregation: DataFrame, work_dir: str, table: KeyedTable
) -> KeyedTable:
    """Run a streaming aggregation over all available data and upsert the updated groups."""
    process_available(aggregation, work_dir, table.upsert, mode="update")
    return table


def replay(
    sources: Mapping[str, DataFrame],
    arrival_col: str,
    num_deliveries: int = NUM_DELIVERIES,
) -> Iterator[None]:
    """Replay stored tables in arrival order, yielding after each delivery so the job can process it.

    `sources` maps landing directories to tables. Each table is split into `arrival_col` time ranges with
    roughly equal row counts; rows with the same arrival time go into the same delivery.
    """
    queues = []
    for landing_dir, df in sources.items():
        landing_table = BatchTable(df.sparkSession, landing_dir)
        batches = landing_table.stage_by(
            repartition_if_small(df), _delivery_number(df, arrival_col, num_deliveries)
        )
        queues.append((landing_table, batches or [landing_table.stage(df)]))
    for step in range(max(len(batches) for _, batches in queues)):
        for landing_table, batches in queues:
            landing_table.commit(batches[step : step + 1])
        yield


def _delivery_number(df: DataFrame, arrival_col: str, num_deliveries: int) -> Column:
    percentiles = [(i + 1) / num_deliveries for i in range(num_deliveries)]
    upper_bounds = (
        df.agg(
            percentile_approx(arrival_col, percentiles).cast("array<string>")
        ).first()[0]
        or []
    )
    bucket_expr = " + ".join(
        [
            "0",
            *[
                f"int({arrival_col} > TIMESTAMP_NTZ '{bound}')"
                for bound in upper_bounds[:-1]
            ],
        ]
    )
    return format_string("%06d", expr(bucket_expr))
