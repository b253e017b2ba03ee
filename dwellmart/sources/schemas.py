"""Declared schemas of the input tables. All timestamps are UTC and stored without a time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SEARCHES = _schema(search_id=BIGINT, locality=STRING, search_path=STRING, max_pages=INT)

SEARCH_PAGES = _schema(
    fetch_id=BIGINT,
    run_ts=TIMESTAMP_NTZ,
    search_id=BIGINT,
    page_no=INT,
    url=STRING,
    fetched_at=TIMESTAMP_NTZ,
    status=INT,
    html=STRING,
)

LISTING_PAGES = _schema(
    fetch_id=BIGINT,
    run_ts=TIMESTAMP_NTZ,
    url=STRING,
    fetched_at=TIMESTAMP_NTZ,
    status=INT,
    html=STRING,
)

SCRAPED_LISTINGS = _schema(
    record_id=BIGINT,
    run_ts=TIMESTAMP_NTZ,
    search_id=BIGINT,
    page_no=INT,
    pos=INT,
    stored_at=TIMESTAMP_NTZ,
    listing_url=STRING,
    title_address=STRING,
    title_desc_short=STRING,
    description_title=STRING,
    listing_price=STRING,
    description_content=STRING,
    address_detail=STRING,
    address_zone=STRING,
    features=STRING_ARRAY,
)

LISTING_HISTORY = _schema(
    listing_id=STRING,
    process_dt=DATE,
    process_dttm=TIMESTAMP_NTZ,
    listing_url=STRING,
    title_desc_short=STRING,
    title_address=STRING,
    address_detail=STRING,
    address_zone=STRING,
    sell_or_rent_ind=STRING,
    unit_type=STRING,
    listing_price=STRING,
    informs_price_ind=BOOLEAN,
    price_amt=BIGINT,
    price_amt_units=STRING,
    expenses_ind=BOOLEAN,
    expenses_amt=BIGINT,
    expenses_amt_units=STRING,
    room_qty=INT,
    dorms_qty=INT,
    baths_qty=INT,
    parking_qty=INT,
    area_built=INT,
    area_built_units=STRING,
    area_not_built=INT,
    area_not_built_units=STRING,
    property_age=INT,
    property_conditions=STRING,
    building_conditions=STRING,
    elevator_ind=BOOLEAN,
    pets_ind=BOOLEAN,
    gym_ind=BOOLEAN,
    rooftop_ind=BOOLEAN,
    pool_ind=BOOLEAN,
    grill_ind=BOOLEAN,
    solarium_ind=BOOLEAN,
    description_title=STRING,
    description_content=STRING,
)

SUBSCRIBERS = _schema(
    subscriber_id=BIGINT,
    email=STRING,
    address_zone=STRING,
    min_baths=INT,
    min_dorms=INT,
    min_sup_m2=INT,
    max_price=BIGINT,
    price_units=STRING,
    amenities=STRING_ARRAY,
)

PREFERENCE_EDITS = _schema(
    edit_id=BIGINT, subscriber_id=BIGINT, edited_at=TIMESTAMP_NTZ, settings=STRING
)

REPOST_LABELS = _schema(
    pair_id=BIGINT,
    listing_id_a=STRING,
    listing_id_b=STRING,
    same_unit=BOOLEAN,
    is_holdout=BOOLEAN,
)

USD_RATES = _schema(rate_date=DATE, ars_per_usd=DoubleType())

TABLE_SCHEMAS = {
    "searches": SEARCHES,
    "search_pages": SEARCH_PAGES,
    "listing_pages": LISTING_PAGES,
    "scraped_listings": SCRAPED_LISTINGS,
    "listing_history": LISTING_HISTORY,
    "subscribers": SUBSCRIBERS,
    "preference_edits": PREFERENCE_EDITS,
    "repost_labels": REPOST_LABELS,
    "usd_rates": USD_RATES,
}
