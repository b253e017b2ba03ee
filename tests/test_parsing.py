"""Tests for parsing IDs, feature items, numbers, words and settings. Many inputs are intentionally malformed."""

from __future__ import annotations

import json
import unicodedata
from itertools import groupby, product
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col, struct

from dwellmart.digest.edits import MINIMUM_COLUMNS, with_edit_verdict
from dwellmart.functions.features import item_key, item_value
from dwellmart.functions.numbers import parse_area, parse_count, parse_money
from dwellmart.functions.text import WHITE_SPACE
from dwellmart.functions.urls import listing_id
from dwellmart.records.parsing import (
    FEATURE_LABELS,
    typed_listing_records,
    with_feature_columns,
)
from dwellmart.sources.schemas import LISTING_HISTORY
from tests.builders import make_dataframe, make_record, run
from tests.comparison import collect_sorted_rows


def evaluate_column(spark, column, texts) -> dict:
    return dict(
        spark.createDataFrame(pa.table({"text": pa.array(list(texts))}))
        .select("text", column)
        .collect()
    )


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_listing_id_is_last_token_of_left_to_right_split(spark):
    urls = generate_all_strings("a-ñ", 7)
    assert evaluate_column(spark, listing_id(col("text")), urls) == {
        url: url.split("--")[-1] for url in urls
    }


def test_single_colon_items_parse_as_key_value_pairs_and_others_as_flags(spark):
    items = [
        *generate_all_strings("a: \xa0\n", 5),
        f"{WHITE_SPACE}$1{WHITE_SPACE}:{WHITE_SPACE}🏠{WHITE_SPACE}",
    ]
    expected = {
        item: (
            tuple(part.strip() for part in item.split(":"))
            if item.count(":") == 1
            else (item, None)
        )
        for item in items
    }
    key = item_key(col("text"))
    assert (
        evaluate_column(spark, struct(key, item_value(col("text"), key)), items)
        == expected
    )


def test_parse_count(spark):
    expected = {"2": 2, "+2": 2, "-1": -1, "007": 7, "2147483647": 2147483647}
    expected |= dict.fromkeys(
        ["2.0", "A estrenar", "5 años", "", "1_000", "2147483648", "2\n", "٣", None]
    )
    assert evaluate_column(spark, parse_count(col("text")), expected) == expected


def test_parse_area(spark):
    expected = {
        "45 m2": (45, "m2"),
        "45m2": (45, "m2"),
        "45": (4, "5"),
        "1.234,50 m2": (1234, "m2"),
        "45.5m2 aprox": (455, "m2"),
        "45\xa0m²": (45, "m²"),
        ",5 ha": (0, "ha"),
        "5, m": (5, "m"),
        "2147483647,9 m": (2147483647, "m"),
    }
    expected |= dict.fromkeys(
        ["5", "", "m2 45", ".,", "., m2", "1,2,3 m", "2147483648 m", None]
    )
    assert evaluate_column(spark, parse_area(col("text")), expected) == expected


def test_parse_money(spark):
    expected = {
        "$ 150.000": (150000, "ARS"),
        "$150.000 por mes": (150000, "ARS"),
        "$ 1.200.000": (1200, "ARS"),
        "$ 150,50": (15050, "ARS"),
        "$ 12.345,67": (12345, "ARS"),
        "USD\xa0850": (850, "USD"),
        "U$S 850": (850, "UARSS"),
        "ARS -5": (5, "ARS -"),
    }
    expected |= dict.fromkeys(
        ["850", "Consultar", "$", "", "$ 9223372036854775808", None]
    )
    assert evaluate_column(spark, parse_money(col("text")), expected) == expected


def test_parse_money_full_amounts_reads_all_digit_groups_and_drops_cents(spark):
    expected = {
        "$ 1.200.000": (1200000, "ARS"),
        "$ 150,50": (150, "ARS"),
        "$ 12.345,67": (12345, "ARS"),
    }
    assert (
        evaluate_column(spark, parse_money(col("text"), full_amounts=True), expected)
        == expected
    )


def test_last_item_per_label_takes_precedence_regardless_of_requested_columns(spark):
    features = [
        "Pileta",
        "Pileta: NO",
        "Terraza:no",
        "Terraza",
        "Cant. Baños:3",
        "Cant. Baños",
        None,
    ]
    features += ["Precio:$ 5", "Precio:a las 9:30", "Precio anterior:$ 7", " Gimnasio"]
    rows = [
        make_record(1, features=features),
        make_record(2, features=features, listing_price="Consultar precio"),
        make_record(3),
    ]
    columns = ["pool_ind", "rooftop_ind", "gym_ind", "baths_qty", "price_amt"]
    for requested in (columns, FEATURE_LABELS):
        assert collect_sorted_rows(
            with_feature_columns(
                make_dataframe(spark, "scraped_listings", rows), requested
            ),
            "record_id",
            *columns,
        ) == [
            (1, False, True, False, 1, 5),
            (2, False, True, False, 1, None),
            (3, False, False, False, None, None),
        ]


def test_empty_batch_matches_history_schema(spark, make_data):
    batch = typed_listing_records(spark, make_data()).drop("record_id")
    assert batch.schema.toNullable() == LISTING_HISTORY


def parse_with_python(text: str) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text,
            parse_int=lambda digits: digits.encode(),
            parse_constant=reject_constant,
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "malformed", None, None, None
    if not {"MIN_BATHS", "MIN_DORMS", "MIN_SUP_M2"} <= parsed.keys():
        return "missing_key", None, None, None
    values = parsed["MIN_BATHS"], parsed["MIN_DORMS"], parsed["MIN_SUP_M2"]
    if not all(
        isinstance(value, bytes) and value.isdigit() and int(value) < 2**31
        for value in values
    ):
        return "bad_value", None, None, None
    return "ok", *map(int, values)


def test_edit_validation_matches_strict_json_parser(spark):
    values = '0|-0|-01|01|1e2|1e-0|2.0|"2"|null|true|NaN|[2]|{"a":1,"a":2}|2147483647|2147483648|+1|1,'.split(
        "|"
    )
    texts = [
        f'{{"MIN_DORMS": 9, "MIN_BATHS": 1, "MIN_DORMS": {value}, "MIN_SUP_M2": 30}}'
        for value in values
    ]
    valid_json = '{"MIN\\u005fBATHS": 1, "NOTA": "a \\"b\\" -0\\\\", "MIN_DORMS": 2,\n"MIN_SUP_M2": 30}'
    texts += [
        valid_json,
        f"[{valid_json}]",
        f"{valid_json}]",
        f"{valid_json},{valid_json}",
        f'{valid_json}, {{"end": "x"}}]',
        "null",
        "",
        "3",
        "{}",
    ]
    rng = Random(3)
    for _ in range(3000):
        position = rng.randrange(len(valid_json) + 1)
        typo = rng.choice(['"', "'", *"\\{}[],:-0. \t\xa0x/", ""])
        texts.append(
            valid_json[:position] + typo + valid_json[position + rng.randrange(2) :]
        )
    edits = [
        {"edit_id": n, "subscriber_id": 1, "edited_at": run(1), "settings": text}
        for n, text in enumerate(texts)
    ]
    results = collect_sorted_rows(
        with_edit_verdict(make_dataframe(spark, "preference_edits", edits)),
        "settings",
        "verdict",
        *MINIMUM_COLUMNS,
    )
    assert {text: tuple(rest) for text, *rest in results} == {
        text: parse_with_python(text) for text in texts
    }
