"""Helpers for running Python on Arrow batches where Spark has no built-in expression."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

import dwellmart

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(dwellmart)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def replace_column(
    df: DataFrame,
    column: str,
    batch_fn: Callable[[pa.Array], Sequence],
    output_types: Mapping[str, DataType],
    slice_bytes: int | None = None,
) -> DataFrame:
    """Replace `column` with the columns in `output_types`, computed by calling `batch_fn` on each Arrow batch of it.

    Unlike a UDF expression, which the optimizer duplicates into filters, this runs exactly once per row. Prune
    unused columns first, because all columns pass through Python. If `slice_bytes` is set, `batch_fn` receives each
    batch in slices of at most that size; an oversized row is passed as a single-row slice.
    """
    other_fields = [field for field in df.schema if field.name != column]
    schema = StructType(
        other_fields
        + [StructField(name, data_type) for name, data_type in output_types.items()]
    )
    arrow_types = {
        name: to_arrow_type(data_type) for name, data_type in output_types.items()
    }

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches, slice_bytes) if slice_bytes else batches:
            result = batch.drop_columns(column)
            for (name, arrow_type), values in zip(
                arrow_types.items(), batch_fn(batch[column]), strict=True
            ):
                result = result.append_column(name, pa.array(values, arrow_type))
            yield result

    return df.mapInArrow(transform_batches, schema)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side deduplication, so it would send all duplicates of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


@contextmanager
def limited_batches(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Limit the size of Arrow batches sent to Python by actions run in this context.

    A batch ends with the row that reaches `max_bytes`. The setting is session-wide, so it is restored on exit.
    An existing stricter limit is left unchanged.
    """
    with ExitStack() as stack:
        if (
            spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
            > max_bytes
        ):
            if (previous_limit := spark.conf.get(BATCH_BYTES_SETTING, None)) is None:
                stack.callback(spark.conf.unset, BATCH_BYTES_SETTING)
            else:
                stack.callback(spark.conf.set, BATCH_BYTES_SETTING, previous_limit)
            spark.conf.set(BATCH_BYTES_SETTING, max_bytes)
        yield


def _sliced(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.nbytes > max_bytes and (midpoint := batch.num_rows // 2):
            yield from _sliced(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        else:
            yield batch
