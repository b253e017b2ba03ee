"""Read input tables from a data directory containing one `NAME.parquet` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmart.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` with the declared schema of `table_name`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return read_path(spark, table_path(data_dir, table_name), table_name)


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table from `data_dir`, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, table_name))
