"""Parse scraped text into the history table's typed columns using only built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, to_date, transform, when

from dwellmart.functions.features import (
    find_first_item,
    is_offered,
    item_key,
    item_value,
    reverse_items,
)
from dwellmart.functions.numbers import parse_area, parse_count, parse_money
from dwellmart.functions.urls import listing_id
from dwellmart.operators.copies import transform_and_deduplicate
from dwellmart.operators.sizing import repartition_if_small
from dwellmart.records.rules import (
    HIDDEN_PRICE,
    TEXT_LIMITS,
    filter_complete_records,
    truncate_text_columns,
    is_too_long,
)
from dwellmart.sources.inputs import read_table
from dwellmart.sources.schemas import LISTING_HISTORY

# Map each history column to its feature label on the site.
COUNT_LABELS = {
    "room_qty": "Cant. Ambientes",
    "dorms_qty": "Cant. Dormitorios",
    "baths_qty": "Cant. Baños",
    "parking_qty": "Cant. Cocheras",
    "property_age": "Antiguedad",
}
TEXT_LABELS = {
    "property_conditions": "Estado",
    "building_conditions": "Estado Edificio",
    "sell_or_rent_ind": "Tipo de operación",
    "unit_type": "Tipo de Unidad",
}
AREA_LABELS = {"area_built": "Sup. Cubierta", "area_not_built": "Sup. Descubierta"}
MONEY_LABELS = {"price_amt": "Precio", "expenses_amt": "Expensas"}
AMENITY_LABELS = {
    "elevator_ind": "Ascensor",
    "pets_ind": "Permite Mascotas",
    "gym_ind": "Gimnasio",
    "rooftop_ind": "Terraza",
    "pool_ind": "Pileta",
    "grill_ind": "Parrilla",
    "solarium_ind": "Solarium",
}
FEATURE_LABELS = {
    **COUNT_LABELS,
    **TEXT_LABELS,
    **AREA_LABELS,
    **MONEY_LABELS,
    **AMENITY_LABELS,
}
MONEY_INDICATORS = {"price_amt": "informs_price_ind", "expenses_amt": "expenses_ind"}
AMENITIES = tuple(name.removesuffix("_ind") for name in AMENITY_LABELS)


def with_feature_columns(
    records: DataFrame,
    names: Collection[str] = FEATURE_LABELS,
    full_amounts: bool = False,
) -> DataFrame:
    """Add the columns in `names`, parsed from `features`, along with their unit and indicator columns.

    The last item per label is used; `NAME_item` and `NAME_text` hold that item and its raw value. Unparseable
    values become null and never cause the record to be dropped.
    """
    for columns in _feature_projections(
        tuple(names), full_amounts, records.sparkSession.sparkContext.applicationId
    ):
        records = records.select("*", *columns)
    return records


def to_history_rows(
    records: DataFrame,
    *passthrough_columns: str,
    limits: Mapping[str, int] = TEXT_LIMITS,
    full_amounts: bool = False,
) -> DataFrame:
    """Convert complete records to the history schema, timestamped by run. Passthrough columns come first."""
    metadata_columns = {
        "listing_id": listing_id(),
        "process_dttm": col("run_ts"),
        "process_dt": to_date("run_ts"),
    }
    parsed = with_feature_columns(
        truncate_text_columns(records, limits).withColumns(metadata_columns),
        full_amounts=full_amounts,
    )
    return parsed.select(*passthrough_columns, *LISTING_HISTORY.names)


def typed_listing_records(
    spark: SparkSession, data_dir: str, full_amounts: bool = False
) -> DataFrame:
    """Parse each complete scraped record into the history table's 37 typed columns."""

    def parse_records(records: DataFrame) -> DataFrame:
        return to_history_rows(
            repartition_if_small(filter_complete_records(records)),
            "record_id",
            full_amounts=full_amounts,
        )

    return transform_and_deduplicate(
        parse_records, read_table(spark, data_dir, "scraped_listings"), "record_id"
    )


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven amenity flags for each scraped record."""
    return _read_parsed_records(spark, data_dir, *AMENITY_LABELS)


def count_fields_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's rooms, bedrooms, bathrooms, parking spaces and age; a bare label counts as 1."""
    return _read_parsed_records(spark, data_dir, *COUNT_LABELS)


def area_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped record's covered and uncovered areas into integers with units."""
    columns = (
        "area_built",
        "area_built_units",
        "area_not_built",
        "area_not_built_units",
    )
    return _read_parsed_records(spark, data_dir, *columns)


def price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped record's asking price and currency; both are null if the listing hides its price."""
    return _read_parsed_records(
        spark, data_dir, "price_amt", "price_amt_units", "informs_price_ind"
    )


def expenses_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped record's monthly building expenses and their currency."""
    return _read_parsed_records(
        spark, data_dir, "expenses_amt", "expenses_amt_units", "expenses_ind"
    )


def text_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate text columns to the history table's length limits and flag the affected records."""
    records = read_table(spark, data_dir, "scraped_listings")
    return truncate_text_columns(
        records.select("record_id", *TEXT_LIMITS, is_too_long().alias("was_cut"))
    ).distinct()


def _read_parsed_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Parse `columns` from the scraped records, deduplicating after parsing, when the rows are narrow."""
    records = repartition_if_small(read_table(spark, data_dir, "scraped_listings"))
    names = [name for name in columns if name in FEATURE_LABELS]
    return with_feature_columns(records, names).select("record_id", *columns).distinct()


@cache
def _feature_projections(
    names: tuple[str, ...], full_amounts: bool, _application: str
) -> list[list[Column]]:
    """Build chained projections, each reusing the previous one's output so that no step is computed twice.

    Building them takes hundreds of JVM calls, so they are cached for the lifetime of the Spark application.
    """
    reversed_items = {
        "items": reverse_items("features", [FEATURE_LABELS[name] for name in names])
    }
    # Spark evaluates this once per row for all lookups. Making it a separate column would let whole-stage code
    # generation fuse the lookup loops into one method that the JVM never optimizes, doubling the total cost.
    keys = transform("items", item_key)
    items, values, fields = {}, {}, {}
    for name in names:
        label = lit(FEATURE_LABELS[name])
        item = col(f"{name}_item")
        items[f"{name}_item"] = find_first_item(col("items"), keys, label)
        values[f"{name}_text"] = text = item_value(item, label)
        if name in COUNT_LABELS:
            values[name] = when(item == label, 1).otherwise(parse_count(text))
        elif name in AMENITY_LABELS:
            values[name] = is_offered(item, text)
        elif name in TEXT_LABELS:
            values[name] = text
        else:
            values[f"{name}_measure"] = (
                parse_area(text)
                if name in AREA_LABELS
                else parse_money(text, full_amounts)
            )
            fields |= {
                name: col(f"{name}_measure.amount"),
                f"{name}_units": col(f"{name}_measure.unit"),
            }
        if name in MONEY_INDICATORS:
            fields[MONEY_INDICATORS[name]] = isnotnull(f"{name}_measure")
    if "price_amt" in names:
        is_price_shown = ~col("listing_price").eqNullSafe(HIDDEN_PRICE)
        values["price_amt_measure"] = when(is_price_shown, values["price_amt_measure"])
    return [
        [column.alias(name) for name, column in step.items()]
        for step in (reversed_items, items, values, fields)
    ]
