"""Small synthetic tables with deliberately malformed values, nulls, ties, duplicates and skewed keys."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from dwellmart.records.parsing import (
    AMENITY_LABELS,
    AREA_LABELS,
    COUNT_LABELS,
    MONEY_LABELS,
    TEXT_LABELS,
)
from tests.builders import (
    Row,
    make_listing_html,
    make_listing_page,
    make_record,
    make_result_page,
    run,
    stored,
    url,
)

INT_MAX, BIGINT_MAX = 2**31 - 1, 2**63 - 1
# The first timestamp falls in a daylight saving time gap in the tests' time zone.
RUNS = [
    datetime(2024, 3, 10, 2, 30),
    run(1),
    run(1, 23),
    run(2),
    run(2) + timedelta(microseconds=5),
    run(6),
]
ZONES = ["Centro", "Centro", "Centro", "centro", "Ñandú", "", None]
TITLES = [
    "Casa",
    "casa",
    "",
    "Dúplex",
    "Du\N{COMBINING ACUTE ACCENT}plex",
    "🏠" * 150 + "a",
    "🏠" * 150 + "b",
    "ｚ",
]
PRICES = [
    "$ 1.200.000",
    "$350.000",
    "U$S 900",
    "USD\xa01.500",
    "Consultar precio",
    "consultar precio",
    "",
    "$ 1.20",
]
DESCRIPTIONS = [
    None,
    "",
    "BALCÓN, luminoso y balcon",
    "balcones luminoso",
    "balcón luminoso; humedad",
    "é" * 5001,
]
FEATURE_VALUES = [
    (
        COUNT_LABELS,
        [
            "1",
            "2",
            " 3\xa0",
            "+2",
            "-1",
            "007",
            "2.0",
            "",
            "dos",
            "1_000",
            str(INT_MAX),
            str(INT_MAX + 1),
        ],
    ),
    (
        AREA_LABELS,
        [
            "120 m2",
            "100m2",
            "45",
            "5",
            "1.234,50 m²",
            ",5 ha",
            "., m2",
            "1,2,3 m",
            "m2 4",
            "9999999999 m",
        ],
    ),
    (
        MONEY_LABELS,
        [
            "$ 150.000",
            "$ 90",
            "$ 1.200.000",
            "U$S\xa0850",
            "ARS -5",
            "850",
            "$",
            "",
            f"$ {BIGINT_MAX + 1}",
        ],
    ),
    (TEXT_LABELS, ["Alquiler", "Bueno", "", "a:b"]),
    (AMENITY_LABELS, ["Si", "NO", "False", "0", "", "00"]),
]
SETTINGS = [
    '{"MIN_BATHS": %d, "MIN_DORMS": 2, "MIN_SUP_M2": 50}',
    '{"MIN_BATHS": "x", "MIN_DORMS": 0, "MIN_SUP_M2": 2147483647, "MIN_BATHS": %d}',
    '{"MIN_BATHS": %d, "MIN_DORMS": 2, "MIN_SUP_M2": 2147483648}',
    '{"MIN_BATHS": "%d", "MIN_DORMS": 2, "MIN_SUP_M2": 50}',
    '{"MIN_BATHS": %d, "MIN_DORMS": null, "MIN_SUP_M2": 50}',
    '{"NOTA": {"MIN_BATHS": %d}, "MIN_DORMS": 2, "MIN_SUP_M2": 50}',
    '{"MIN_BATHS": %d, "MIN_DORMS": 2, "MIN_SUP_M2": 50} y más',
]


def build_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate all input tables, satisfying only the data guarantees listed in the README."""
    rng = Random(seed)
    pick = rng.choice

    def random_id() -> str:
        return pick(
            [
                "7",
                pick(["", "007", "-b", "x?y=1", "🏠", "ｚ"]),
                *[str(rng.randrange(120))] * 2,
            ]
        )

    def random_timestamp() -> datetime:
        return pick(RUNS) + timedelta(
            minutes=rng.randrange(12), microseconds=pick([0, 1])
        )

    def random_status() -> int | None:
        return pick([200, 200, 200, 200, 200, 429, 500, None])

    def with_duplicates(rows: list[Row]) -> list[Row]:
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def random_record(record_id: int) -> Row:
        features = [
            pick(
                [
                    label,
                    f" {label}",
                    *[f"{label}{pick([':', ' : '])}{pick(values)}"] * 6,
                ]
            )
            for labels, values in FEATURE_VALUES
            for label in rng.choices(list(labels.values()), k=len(labels) + 1)
        ]
        return make_record(
            record_id,
            random_id(),
            run_ts=pick(RUNS),
            search_id=pick([1, 1, 2, 3]),
            page_no=pick([0, 1, 1, 2, 3, 25]),
            pos=rng.randrange(3),
            stored_at=random_timestamp(),
            title_address=pick([None, "", *[f"Calle {rng.randrange(4)}"] * 12]),
            title_desc_short=pick([None, *TITLES * 2]),
            description_title=pick([None, "", *["Linda"] * 12]),
            listing_price=pick([None, *PRICES * 2]),
            description_content=pick(DESCRIPTIONS),
            address_detail=pick([None, "Esquina"]),
            address_zone=pick(ZONES),
            features=pick(
                [None, [], *[[*features, pick([None, "", ":", "Visitas:9:30"])]] * 8]
            ),
        )

    def random_history_row() -> Row:
        listing_id = pick([random_id(), *[str(rng.randrange(80, 400))] * 4])
        day = pick([0, 0, -1, -3, -30, -45, -150])
        return stored(
            listing_id,
            day,
            process_dttm=run(day + pick([0] * 9 + [1]), pick([8, 23])),
            listing_url=pick([url(listing_id)] * 9 + ["sin-id"]),
            title_desc_short=pick(TITLES),
            title_address=pick(["", "Reservada", f"Calle {rng.randrange(40)}"]),
            listing_price=pick(PRICES),
            description_content=pick(
                [*DESCRIPTIONS, *[f"{rng.randrange(60):0>100}"] * 3]
            ),
            address_zone=pick(ZONES),
            sell_or_rent_ind=pick(["Alquiler"] * 6 + ["Venta", "Venta", None]),
            unit_type=pick(["Casa", "PH", None]),
            price_amt=pick(
                [None, 0, 1, -5, BIGINT_MAX - 1, *[rng.randrange(10, 30) * 10_000] * 30]
            ),
            price_amt_units=pick(["ARS"] * 12 + ["USD", "UARSS", "EUR", None]),
            expenses_amt=pick([None, 0, -1, 9000, 9000, BIGINT_MAX]),
            expenses_amt_units=pick(["ARS", "ARS", "USD", None]),
            room_qty=pick([None, 1, 2, 3, INT_MAX]),
            dorms_qty=pick([None, -INT_MAX - 1, 0, 2, 2, 2, 3, INT_MAX]),
            baths_qty=pick([None, -1, 1, 2, 2, 3]),
            area_built=pick([None, 0, -4, INT_MAX, *[rng.randrange(90, 115)] * 16]),
            property_conditions=pick([None, "Bueno", "Regular", ""]),
            **{name: pick([True, False]) for name in list(AMENITY_LABELS)[1:]},
        )

    def random_result_page(fetch_id: int) -> Row:
        search_id = pick([1, 1, 2, 3, 4, 9])
        page_no = pick([0, 1, 1, 2, 3, 19, 20])
        page = make_result_page(
            fetch_id,
            [random_id() for _ in range(rng.randrange(9))],
            run_ts=pick(RUNS),
            status=random_status(),
        )
        page |= {
            "search_id": search_id,
            "page_no": page_no,
            "url": f"{search_id}/{page_no}",
            "fetched_at": random_timestamp(),
        }
        return page | pick([{"html": None}, *[{}] * 9])

    def random_listing_page(fetch_id: int) -> Row:
        html = pick([None, "", *[make_listing_html(random_record(fetch_id))] * 12])
        return make_listing_page(
            fetch_id,
            random_id(),
            run_ts=pick(RUNS[:-1]),
            status=random_status(),
            fetched_at=random_timestamp(),
            html=html,
        )

    def random_subscriber(subscriber_id: int) -> Row:
        return {
            "subscriber_id": subscriber_id,
            "email": pick([None, *[f"lector{subscriber_id}@correo.example"] * 4]),
            "address_zone": pick(ZONES),
            "min_baths": pick([None, -1, 1, 2, 3]),
            "min_dorms": pick([None, -INT_MAX - 1, 0, 2, 3, INT_MAX]),
            "min_sup_m2": pick([None, 0, 100, 101, 113]),
            "max_price": pick([None, 200_000]),
            "price_units": pick([None, "ARS", "USD"]),
            "amenities": pick(
                [
                    None,
                    [],
                    ["pool", "pool"],
                    ["Pool", None],
                    ["gym", "pets", "sauna"],
                    ["elevator"],
                ]
            ),
        }

    history = [random_history_row() for _ in range(500)]
    dedup_key = ("process_dttm", "title_desc_short", "title_address", "listing_price")
    rates = [None, 0.0, -1.0, float("nan"), float("inf"), 900.0, 950.5, 1000.25]
    return {
        "searches": [
            {
                "search_id": search_id,
                "locality": "Villa",
                "search_path": "/hoja-",
                "max_pages": max_pages,
            }
            for search_id, max_pages in enumerate([3, 2, None, 0, 50])
        ],
        "search_pages": with_duplicates(
            [random_result_page(fetch_id) for fetch_id in range(120)]
        ),
        "listing_pages": with_duplicates(
            [random_listing_page(fetch_id) for fetch_id in range(600)]
        ),
        "scraped_listings": with_duplicates(
            [random_record(record_id) for record_id in range(400)]
        ),
        "listing_history": with_duplicates(
            list({tuple(map(row.get, dedup_key)): row for row in history}.values())
        ),
        "subscribers": [
            random_subscriber(subscriber_id) for subscriber_id in range(80)
        ],
        "preference_edits": with_duplicates(
            [
                {
                    "edit_id": edit_id,
                    "subscriber_id": pick([1, rng.randrange(100)]),
                    "edited_at": pick(RUNS),
                    "settings": pick([None, "", *[pick(SETTINGS) % edit_id] * 8]),
                }
                for edit_id in range(200)
            ]
        ),
        "repost_labels": [
            {
                "pair_id": pair_id,
                "listing_id_a": pick(history)["listing_id"],
                "listing_id_b": random_id(),
                "same_unit": pick([True, False, None]),
                "is_holdout": pick([True, False]),
            }
            for pair_id in range(100)
        ],
        "usd_rates": [
            {"rate_date": run(day).date(), "ars_per_usd": pick(rates)}
            for day in range(-60, -1, 2)
        ],
    }
