"""Add feature columns to the history and backfill them for re-scraped listings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, struct, transform

from dwellmart.functions.features import (
    find_first_item,
    is_offered,
    item_key,
    item_value,
    reverse_items,
)
from dwellmart.functions.urls import listing_id
from dwellmart.operators.joins import lookup_join
from dwellmart.operators.ranking import last_per_key
from dwellmart.plans.load import copy_history
from dwellmart.sources.inputs import read_table
from dwellmart.sources.schemas import LISTING_HISTORY
from dwellmart.sources.targets import FolderTarget
from dwellmart.sources.workspace import new_work_dir, scratch_scope, materialize


class FeatureColumn(NamedTuple):
    """A feature column definition: its name, source feature key and kind (`indicator` or `text`)."""

    name: str
    key: str
    kind: str


NEW_COLUMNS = (
    FeatureColumn("balcony_ind", "Balcón", "indicator"),
    FeatureColumn("orientation", "Orientación", "text"),
)


def add_feature_columns(
    target: FolderTarget, records: DataFrame, columns: Sequence[FeatureColumn]
) -> None:
    """Append or refresh feature columns from each listing's latest record with non-empty features.

    Rows without such a record get nulls, or keep their values from an earlier call. The rewrite is atomic,
    so a failure leaves the table unchanged.
    """
    feature_exprs = {
        column.name: _feature_value(column)
        for column in map(FeatureColumn._make, columns)
    }
    if conflicts := sorted(feature_exprs.keys() & set(LISTING_HISTORY.names)):
        raise ValueError(f"the load fills these columns itself: {', '.join(conflicts)}")
    feature_struct = struct(
        *[expr.alias(name) for name, expr in feature_exprs.items()]
    ).alias("_scraped")
    features_df = records.filter(size("features") > 0).select(
        listing_id(), "run_ts", "record_id", feature_struct
    )
    latest = last_per_key(
        features_df.filter("listing_id != ''"),
        ["listing_id"],
        ["run_ts", "record_id"],
        ["_scraped"],
    )
    history = target.read()
    backfill_exprs = {
        name: F.expr(
            f"if(_scraped IS NULL, {f'`{name}`' if name in history.columns else 'NULL'}, _scraped.`{name}`)"
        )
        for name in feature_exprs
    }
    with scratch_scope():
        backfilled = lookup_join(
            history, materialize(latest), ["listing_id"], "left"
        ).withColumns(backfill_exprs)
        target.rewrite(
            backfilled.select(*dict.fromkeys([*history.columns, *feature_exprs]))
        )


def history_feature_backfill(
    spark: SparkSession, data_dir: str, columns: Sequence[FeatureColumn] = NEW_COLUMNS
) -> DataFrame:
    """Backfill new feature columns in a copy of the history so they can be used as search criteria."""
    target = copy_history(
        spark, data_dir, new_work_dir(spark, "history_feature_backfill")
    )
    add_feature_columns(
        target, read_table(spark, data_dir, "scraped_listings"), columns
    )
    return target.read()


def _feature_value(column: FeatureColumn) -> Column:
    if column.kind not in ("indicator", "text"):
        raise ValueError(
            f"{column.name} must be an indicator or a text, not {column.kind}"
        )
    key = lit(column.key)
    items = reverse_items("features", [column.key])
    item = find_first_item(items, transform(items, item_key), key)
    return (
        item_value(item, key)
        if column.kind == "text"
        else is_offered(item, item_value(item, key))
    )
