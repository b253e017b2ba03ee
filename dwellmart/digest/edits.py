"""Validate manually entered preference edits and upsert them into the subscriber table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least

from dwellmart.digest.preferences import CRITERIA
from dwellmart.functions.strict_json import (
    has_member,
    is_one_object,
    get_non_negative_int,
    parse_members,
)
from dwellmart.operators.ranking import last_per_key
from dwellmart.sources.inputs import read_table
from dwellmart.sources.tables import KeyedTable
from dwellmart.sources.workspace import checkpoint, new_work_dir

MINIMUM_COLUMNS = [criterion.subscriber_column for criterion in CRITERIA]


def with_edit_verdict(edits: DataFrame) -> DataFrame:
    """Deduplicate the edits and add a validation `verdict` and the three parsed minimums.

    The verdict is the first failed check (`malformed`, `missing_key`, `bad_value`) or `ok`. The minimums are
    null for invalid edits.
    """
    members = col("members")
    validation_columns = {
        "well_formed": is_one_object(members, "settings"),
        "has_keys": least(
            *[has_member(members, criterion.setting) for criterion in CRITERIA]
        ),
        **{
            criterion.subscriber_column: get_non_negative_int(
                members, criterion.setting
            )
            for criterion in CRITERIA
        },
    }
    verdict_sql = f"""CASE WHEN NOT well_formed THEN 'malformed'
                       WHEN NOT has_keys THEN 'missing_key'
                       WHEN {" OR ".join(f"{name} IS NULL" for name in MINIMUM_COLUMNS)} THEN 'bad_value'
                       ELSE 'ok' END"""
    return (
        edits.distinct()
        .withColumn("members", parse_members("settings"))
        .withColumns(validation_columns)
        .withColumn("verdict", expr(verdict_sql))
        .selectExpr(
            *edits.columns,
            "verdict",
            *[
                f"if(verdict = 'ok', {name}, NULL) AS {name}"
                for name in MINIMUM_COLUMNS
            ],
        )
    )


def validate_edits(edits: DataFrame, reject_path: str) -> DataFrame:
    """Validate and checkpoint the edits, quarantine the invalid ones with their raw text, and return all edits."""
    validated_edits = checkpoint(with_edit_verdict(edits))
    invalid_edits = validated_edits.filter("verdict != 'ok'").drop(*MINIMUM_COLUMNS)
    KeyedTable(edits.sparkSession, reject_path, ["edit_id"]).upsert(invalid_edits)
    return validated_edits


def create_subscriber_table(subscribers: DataFrame, path: str) -> KeyedTable:
    """Create a writable copy of `subscribers`, with columns that track each subscriber's latest applied edit."""
    table = KeyedTable(subscribers.sparkSession, path, ["subscriber_id"])
    table.upsert(
        subscribers.selectExpr(
            "*",
            "bigint(NULL) AS last_edit_id",
            "cast(NULL AS timestamp_ntz) AS last_edited_at",
            "'kept' AS state",
        )
    )
    return table


def apply_edits(table: KeyedTable, edits: DataFrame, reject_path: str) -> DataFrame:
    """Upsert the valid edits into the subscriber table and return the changed rows.

    An edit is applied only if it is newer than the stored one, so late, duplicate or arbitrarily batched edits
    are safe.
    """
    valid_edits = validate_edits(edits, reject_path).filter("verdict = 'ok'")
    latest_edits = last_per_key(
        valid_edits.select("subscriber_id", "edited_at", "edit_id", *MINIMUM_COLUMNS),
        ["subscriber_id"],
        ["edited_at", "edit_id"],
    )
    updates = (
        latest_edits.join(
            table.read(latest_edits).drop(*MINIMUM_COLUMNS), "subscriber_id", "left"
        )
        .filter(
            "last_edit_id IS NULL OR (edited_at, edit_id) > (last_edited_at, last_edit_id)"
        )
        .withColumns(
            {
                "last_edit_id": col("edit_id"),
                "last_edited_at": col("edited_at"),
                "state": expr("if(state IN ('kept', 'edited'), 'edited', 'inserted')"),
            }
        )
    )
    return table.upsert(updates)


def preference_edits_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each preference edit's verdict and, if valid, its minimums. Invalid edits are quarantined."""
    validated_edits = validate_edits(
        read_table(spark, data_dir, "preference_edits"),
        new_work_dir(spark, "edit_rejects"),
    )
    return validated_edits.select("edit_id", "verdict", *MINIMUM_COLUMNS)


def preferences_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each subscriber's latest valid edit to a copy of the table and return all subscribers' minimums."""
    work_dir = new_work_dir(spark, "preferences")
    table = create_subscriber_table(
        read_table(spark, data_dir, "subscribers"), f"{work_dir}/subscribers"
    )
    apply_edits(
        table,
        read_table(spark, data_dir, "preference_edits"),
        f"{work_dir}/edit_rejects",
    )
    return table.read().select(
        "subscriber_id", *MINIMUM_COLUMNS, "last_edit_id", "state"
    )
