"""Quarantine missing required text fields and unparseable numeric values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellmart.operators.sizing import repartition_if_small
from dwellmart.records.parsing import AREA_LABELS, COUNT_LABELS, with_feature_columns
from dwellmart.records.rules import REQUIRED_TEXT_COLUMNS
from dwellmart.sources.inputs import read_table
from dwellmart.sources.tables import KeyedTable
from dwellmart.sources.workspace import new_work_dir


def find_validation_errors(records: DataFrame, id_column: str) -> DataFrame:
    """Return one row per record and invalid column, with the reason, raw value, run timestamp and URL."""

    def build_error_expr(condition: str, name: str, reason: str, raw_value: str) -> str:
        return f"if({condition}, struct('{name}' column_name, '{reason}' reason, {raw_value} raw_value), NULL)"

    error_exprs = [
        build_error_expr(f"{name} IS NULL", name, "missing", "string(NULL)")
        for name in REQUIRED_TEXT_COLUMNS
    ]
    numeric_columns = [*COUNT_LABELS, *AREA_LABELS]
    error_exprs += [
        build_error_expr(
            f"{name} IS NULL AND {name}_item IS NOT NULL",
            name,
            "unreadable",
            f"{name}_text",
        )
        for name in numeric_columns
    ]
    return (
        with_feature_columns(repartition_if_small(records), numeric_columns)
        .selectExpr(
            id_column,
            "run_ts",
            "listing_url",
            f"inline(array_compact(array({', '.join(error_exprs)})))",
        )
        .distinct()
    )


def quarantine_values(records: DataFrame, id_column: str, path: str) -> DataFrame:
    """Upsert the validation errors in `records` into the reject table at `path` and return the written rows."""
    table = KeyedTable(records.sparkSession, path, [id_column, "column_name"])
    return table.upsert(find_validation_errors(records, id_column))


def value_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine missing text fields and unparseable numbers in the scraped records, preserving the raw values."""
    records = read_table(spark, data_dir, "scraped_listings")
    rejects = quarantine_values(
        records, "record_id", new_work_dir(spark, "value_rejects")
    )
    return rejects.select("record_id", "column_name", "reason", "raw_value")
