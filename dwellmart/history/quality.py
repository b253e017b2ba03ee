"""Data quality checks and repairs for the history table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    startswith,
    struct,
    when,
)

from dwellmart.functions.numbers import PESO_CODE, PESO_SIGN, parse_money
from dwellmart.functions.urls import listing_id
from dwellmart.history.views import ROW_KEY
from dwellmart.operators.calendar import date_ordered_window
from dwellmart.operators.joins import lookup_join
from dwellmart.operators.profile import profile_columns
from dwellmart.operators.ranking import first_per_key
from dwellmart.records.rules import (
    HIDDEN_PRICE,
    TITLE_LIMITS,
    truncate_text_columns,
    is_too_long,
)
from dwellmart.sources.inputs import read_with_inferred_schema, read_table
from dwellmart.sources.tables import BatchTable
from dwellmart.sources.targets import FolderTarget
from dwellmart.sources.workspace import new_work_dir, materialize_for_broadcast

# Matches an unambiguous displayed price: a known currency, then digits with dots as thousands separators.
PLAIN_PRICE_PATTERN = r"(?U)\A(\$|USD|U\$S)\s*[0-9]{1,3}(\.[0-9]{3}){0,5}\z"


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each history column: row count, null count, distinct count and maximum string length."""
    return profile_columns(
        read_with_inferred_schema(spark, data_dir, "listing_history")
    ).drop("ordinal")


def repair_history(history: DataFrame) -> DataFrame:
    """Deduplicate to the earliest row per listing and truncate titles to the current limit. Idempotent."""
    return truncate_text_columns(
        first_per_key(history, ["listing_id"], ROW_KEY), TITLE_LIMITS
    ).select(*history.columns)


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired history to a new table; return each listing's retained row key and removed row count."""
    history = read_with_inferred_schema(spark, data_dir, "listing_history")
    repaired_table = FolderTarget(
        spark, new_work_dir(spark, "repaired_history")
    ).create(repair_history(history))
    removed_counts = history.groupBy("listing_id").agg(
        expr("count(*) - 1 AS n_removed")
    )
    return (
        repaired_table.read()
        .select("listing_id", *ROW_KEY)
        .join(removed_counts, "listing_id")
    )


def build_violation_conditions() -> dict[str, Column]:
    """Map each rule that the load should enforce to a predicate that is true for violating rows."""
    return {
        "text_too_long": is_too_long(),
        "id_mismatch": col("listing_id") != listing_id(),
        "date_mismatch": expr("process_dt != date(process_dttm)"),
        "price_flag": expr("informs_price_ind != isnotnull(price_amt)"),
        "expenses_flag": expr("expenses_ind != isnotnull(expenses_amt)"),
        "hidden_price": (col("listing_price") == HIDDEN_PRICE) & isnotnull("price_amt"),
        "appended_again": expr("process_dttm > first_dttm"),
    }


def find_violations(history: DataFrame) -> DataFrame:
    """Return each invalid history row once per violated rule, tagged with `rule_name`."""
    reloaded_listings = (
        history.groupBy("listing_id")
        .agg(
            F.min("process_dttm").alias("first_dttm"),
            F.max("process_dttm").alias("last_dttm"),
        )
        .filter("first_dttm < last_dttm")
        .drop("last_dttm")
    )
    violated_rules = array(
        *[
            when(condition, name)
            for name, condition in build_violation_conditions().items()
        ]
    )
    return (
        lookup_join(
            history,
            materialize_for_broadcast(reloaded_listings),
            ["listing_id"],
            "left",
        )
        .select(explode(violated_rules).alias("rule_name"), *history.columns)
        .filter("rule_name IS NOT NULL")
    )


def history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule and quarantine the failing rows with their source file path and row index."""
    history = read_table(spark, data_dir, "listing_history")
    with_metadata = history.select("*", "_metadata.file_path", "_metadata.row_index")
    quarantined = BatchTable(spark, new_work_dir(spark, "history_violations")).append(
        find_violations(with_metadata)
    )
    rules = list(build_violation_conditions())
    return (
        quarantined.select("rule_name")
        .unionByName(history.selectExpr("string(NULL) AS rule_name"))
        .selectExpr(
            "count_if(rule_name IS NULL) AS n_rows",
            *[f"count_if(rule_name = '{name}') AS {name}" for name in rules],
        )
        .unpivot("n_rows", rules, "rule_name", "n_failed")
        .select("rule_name", "n_rows", "n_failed")
    )


def missed_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps between load dates, with the row counts of the days before and after each gap."""
    daily_counts = (
        read_table(spark, data_dir, "listing_history")
        .groupBy("process_dt")
        .agg(count("*").alias("n"))
    )
    return (
        daily_counts.withColumn(
            "before",
            lag(struct("process_dt", "n")).over(date_ordered_window("process_dt")),
        )
        .selectExpr(
            "date_add(before.process_dt, 1) AS gap_start",
            "date_sub(process_dt, 1) AS gap_end",
            "datediff(process_dt, before.process_dt) - 1 AS n_days",
            "before.n AS rows_before",
            "n AS rows_after",
        )
        .filter("n_days > 0")
    )


def price_misread_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored prices with a truncated amount or wrong currency, plus values reparsed from the displayed price."""
    is_peso_price = startswith("listing_price", lit(PESO_SIGN))
    return (
        read_table(spark, data_dir, "listing_history")
        .filter(
            isnotnull("price_amt") & col("listing_price").rlike(PLAIN_PRICE_PATTERN)
        )
        .withColumns(
            {
                "full_amt": parse_money(col("listing_price"), full_amounts=True)[
                    "amount"
                ],
                "currency": when(is_peso_price, PESO_CODE).otherwise("USD"),
            }
        )
        .selectExpr(
            *ROW_KEY,
            "listing_id",
            "price_amt",
            "full_amt",
            "currency",
            "price_amt != full_amt AS amount_wrong",
            "price_amt_units IS DISTINCT FROM currency AS unit_wrong",
        )
        .filter("amount_wrong OR unit_wrong")
        .distinct()
    )
