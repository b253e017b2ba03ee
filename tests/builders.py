"""Test data builders for rows and pages. All listings, addresses and people are fictional."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dwellmart.functions.urls import DEFAULT_SITE
from dwellmart.operators import joins, quantiles
from dwellmart.records.parsing import AMENITY_LABELS
from dwellmart.sources.schemas import TABLE_SCHEMAS

Row = dict[str, object]


def run(day: int, hour: int = 8) -> datetime:
    """Return the start timestamp of a run `day` days after 2024-06-30."""
    return datetime(2024, 6, 30, hour) + timedelta(days=day)


def url(listing_id: object) -> str:
    return f"{DEFAULT_SITE}/casa--{listing_id}"


def make_record(record_id: int, listing_id: object = None, **overrides: object) -> Row:
    """Build a complete scraped record whose deduplication key is unique to its listing."""
    listing_id = record_id if listing_id is None else listing_id
    return {
        "record_id": record_id,
        "run_ts": run(1),
        "search_id": 1,
        "page_no": 1,
        "pos": record_id,
        "stored_at": run(1) + timedelta(seconds=record_id),
        "listing_url": url(listing_id),
        "title_address": f"Calle {listing_id}",
        "title_desc_short": "Casa",
        "description_title": "Linda",
        "listing_price": "$ 100.000",
        **overrides,
    }


def stored(listing_id: object, day: int = 0, **overrides: object) -> Row:
    """Build a history row for a rental priced in pesos that matches the default preferences."""
    return {
        "listing_id": str(listing_id),
        "process_dt": run(day).date(),
        "process_dttm": run(day),
        "listing_url": url(listing_id),
        "title_desc_short": "Casa",
        "title_address": f"Calle {listing_id}",
        "description_title": "Linda",
        "address_zone": "Centro",
        "sell_or_rent_ind": "Alquiler",
        "listing_price": "$ 100.000",
        "informs_price_ind": True,
        "price_amt": 100_000,
        "price_amt_units": "ARS",
        "expenses_ind": False,
        "room_qty": 3,
        "dorms_qty": 2,
        "baths_qty": 2,
        "area_built": 100,
        **dict.fromkeys(AMENITY_LABELS, False),
        **overrides,
    }


def make_results_html(*listing_ids: object) -> str:
    cards = [
        f'<div class="listing__item"><a class="card" href="/casa--{listing_id}">Ver</a></div>'
        for listing_id in listing_ids
    ]
    return f"<html><body>{''.join(cards)}</body></html>"


def make_listing_html(record: Row) -> str:
    """Render a scraped record as listing page HTML, omitting the elements for null fields."""

    def render_element(tag: str, css_class: str, name: str) -> str:
        text = record.get(name)
        return (
            ""
            if text is None
            else f'<{tag} class="{css_class}">{escape(text, quote=False)}</{tag}>'
        )

    features = [item for item in record.get("features") or [] if item is not None]
    items = "".join(f"<li>{escape(item, quote=False)}</li>" for item in features)
    location = "".join(
        f"<p>{record[name]}</p>"
        for name in ("address_detail", "address_zone")
        if record.get(name)
    )
    return (
        render_element("p", "titlebar__price", "listing_price")
        + render_element("h2", "titlebar__address", "title_address")
        + render_element("h1", "titlebar__title", "title_desc_short")
        + f'<ul class="property-features">{items}</ul><section>'
        + render_element("h2", "section-description--title", "description_title")
        + render_element("div", "section-description--content", "description_content")
        + f'</section><div class="location-container">{location}</div>'
    )


def make_result_page(
    fetch_id: int, listing_ids: Sequence[object], **overrides: object
) -> Row:
    return {
        "fetch_id": fetch_id,
        "run_ts": run(1),
        "search_id": 1,
        "page_no": 1,
        "url": f"{DEFAULT_SITE}/hoja-1",
        "fetched_at": run(1) + timedelta(seconds=fetch_id),
        "status": 200,
        "html": make_results_html(*listing_ids),
        **overrides,
    }


def make_listing_page(
    fetch_id: int,
    listing_id: object,
    record_overrides: Row | None = None,
    **overrides: object,
) -> Row:
    return {
        "fetch_id": fetch_id,
        "run_ts": run(1),
        "url": url(listing_id),
        "fetched_at": run(1) + timedelta(minutes=1, seconds=fetch_id),
        "status": 200,
        "html": make_listing_html(
            make_record(0, listing_id, **(record_overrides or {}))
        ),
        **overrides,
    }


def to_arrow(table_name: str, rows: Sequence[Row]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Row]
) -> DataFrame:
    """Create a DataFrame with the schema of input table `table_name`; omitted columns are null."""
    return spark.createDataFrame(to_arrow(table_name, rows), TABLE_SCHEMAS[table_name])


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Row]]) -> str:
    """Write all input tables to `data_dir` as Parquet; omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: disable auto-broadcast and lower the skew and group size thresholds to 10."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "LOOKUP_SLICE_ROWS", 10)
        patch.setattr(joins, "PAIR_SLICE_ROWS", 10)
        patch.setattr(quantiles, "SMALL_GROUP_VALUES", 10)
        yield
