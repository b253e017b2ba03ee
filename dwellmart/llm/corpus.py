"""Read corpus tables, build document keys and join per-document decisions back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from dwellmart.operators.sizing import repartition_if_small
from dwellmart.sources.inputs import read_with_inferred_schema

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the data directory, with enough partitions for expensive per-row work."""
    return repartition_if_small(read_with_inferred_schema(spark, data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key(*extra_cols: Column) -> Column:
    """Build `document`, a compact non-null key made of the row's ID and a hash of its text and `extra_cols`."""
    variant = xxhash64(text_or_empty(), *extra_cols)
    return F.struct(
        col("doc_id").cast("bigint").alias("doc_id"), variant.alias("variant")
    ).alias("document")


def document_sort_key() -> Column:
    """Build a struct that sorts document keys by ID, nulls last. Its `document` field holds the original key."""
    return F.struct(col("document.doc_id").isNull().alias("unnamed"), "document")


def join_decisions(
    documents: DataFrame, join_key: Column, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the columns of `decisions` to `documents`, matching `join_key` to the decisions' `document` column.

    Materialize `decisions` first: accurate size statistics let Spark broadcast it, or else split the skewed
    partition of a heavily duplicated document.
    """
    key_col = unused_column_name(documents, "document")
    decision_cols = [column for column in decisions.columns if column != "document"]
    keyed_df = documents.withColumn(key_col, join_key).drop(*decision_cols)
    return keyed_df.join(
        decisions.withColumnRenamed("document", key_col), key_col, how
    ).drop(key_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns."""
    name = unused_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
