"""Tests for digests, subscriber preferences and preference edits."""

from __future__ import annotations

import pytest

from dwellmart.digest import matching
from dwellmart.digest.catch_up import (
    SUBSCRIBER_OUTBOX,
    catch_up_and_mail,
    digests_as_of_edits,
    get_preferences_by_day,
)
from dwellmart.digest.daily import daily_digest, digest_pages, rebuild_digests
from dwellmart.digest.edits import apply_edits, create_subscriber_table
from dwellmart.digest.latest import (
    LATEST_BATCH_VIEW,
    latest_batch_report,
    preference_match,
)
from dwellmart.digest.matching import write_subscriber_digests
from dwellmart.digest.preferences import minimums_from_json
from dwellmart.digest.search import description_search
from dwellmart.sources.tables import KeyedTable
from dwellmart.sources.targets import FolderTarget
from tests.builders import make_dataframe, make_record, run, stored, url
from tests.comparison import get_physical_plan, collect_sorted_rows


def test_latest_batch_report_registers_view_and_supports_as_of_date(spark, make_data):
    data_dir = make_data(
        listing_history=[stored("old", day=-5), stored("new"), stored("new")]
    )
    latest_batch_report(spark, data_dir)
    assert collect_sorted_rows(spark.table(LATEST_BATCH_VIEW), "listing_id") == [
        ("new",)
    ]
    assert collect_sorted_rows(
        latest_batch_report(spark, data_dir, as_of=run(-1).date()), "listing_id"
    ) == [("old",)]


def test_minimums_support_extra_columns_and_filter_only_latest_batch(spark, make_data):
    data_dir = make_data(
        listing_history=[
            stored(1, day=-1, parking_qty=5),
            stored(2, parking_qty=1),
            stored(3),
        ]
    )
    assert collect_sorted_rows(
        preference_match(spark, data_dir, {"parking_qty": 1}), "listing_id"
    ) == [("2",)]
    assert preference_match(spark, data_dir, {"parking_qty": 2}).isEmpty()


@pytest.mark.parametrize(
    "text",
    ["[]", '{"MIN_BATHS": 1}', '{"MIN_BATHS": 1, "MIN_DORMS": true, "MIN_SUP_M2": 1}'],
)
def test_invalid_preferences_are_rejected(text: str):
    with pytest.raises(ValueError, match="MIN_"):
        minimums_from_json(text)


def test_digest_body_includes_counts_minimums_and_links(spark, make_data):
    minimums = {"baths_qty": 5, "dorms_qty": 6, "area_built": 77}
    history = [
        stored("50%s", baths_qty=5, dorms_qty=6),
        stored("small"),
        stored("tiny"),
    ]
    digest = daily_digest(spark, make_data(listing_history=history), minimums).first()
    assert digest.links == f"<p><a href='{url('50%s')}'>{url('50%s')}</a></p>"
    assert all(
        part in digest.body
        for part in (
            "<b>3</b>",
            "<b>1</b>",
            digest.links,
            "least 5",
            "least 6",
            "least 77",
        )
    )

    empty_digest = daily_digest(spark, make_data(), minimums).first()
    assert empty_digest[:5] == (None, 0, 0, "", "empty")
    assert all(
        part in empty_digest.body
        for part in ("<b>0</b>", "least 77", "change your search criteria")
    )


def test_concatenated_pages_match_full_digest(spark, make_data):
    data_dir = make_data(
        listing_history=[stored(listing_id) for listing_id in range(23)]
    )
    pages = collect_sorted_rows(
        digest_pages(spark, data_dir, page_size=10), "page_no", "n_links", "links"
    )
    assert [page[:2] for page in pages] == [(1, 10), (2, 10), (3, 3)]
    assert (
        "\n".join(page[2] for page in pages)
        == daily_digest(spark, data_dir).first().links
    )


def test_rebuild_overwrites_only_affected_days(spark, tmp_path):
    rebuild_digests(
        make_dataframe(spark, "listing_history", [stored(1, day=-1), stored(2)]),
        tmp_path,
    )
    digests_df = rebuild_digests(
        make_dataframe(spark, "listing_history", [stored(2), stored(3)]), tmp_path
    )
    assert collect_sorted_rows(digests_df, "process_dt", "n_new") == [
        (run(-1).date(), 1),
        (run(0).date(), 2),
    ]


def test_outbox_upserts_one_digest_per_subscriber_and_day(spark, tmp_path):
    # Synthetic subscriber.
    subscriber = {
        "subscriber_id": 1,
        "email": "ana@correo.example",
        "address_zone": "Centro",
        "min_sup_m2": 64,
    }
    subscribers_df = make_dataframe(spark, "subscribers", [subscriber])
    for history in ([stored(1)], [stored(1), stored(2)], [stored(3, day=1)]):
        write_subscriber_digests(
            make_dataframe(spark, "listing_history", history), subscribers_df, tmp_path
        )
    outbox_df = KeyedTable(spark, tmp_path, ["subscriber_id", "process_dt"]).read()
    assert collect_sorted_rows(outbox_df, "process_dt", "recipient", "n_match") == [
        (run(0).date(), subscriber["email"], 2),
        (run(1).date(), subscriber["email"], 1),
    ]
    assert all(
        "at least 64" in body and "Bathrooms: any" in body
        for (body,) in collect_sorted_rows(outbox_df, "body")
    )


def test_apply_edits_handles_late_arriving_and_replayed_edits(spark, tmp_path):
    def make_edit(
        edit_id: int, subscriber_id: int, day: int, min_baths: object
    ) -> dict:
        settings = f'{{"MIN_BATHS": {min_baths}, "MIN_DORMS": 1, "MIN_SUP_M2": 1}}'
        return {
            "edit_id": edit_id,
            "subscriber_id": subscriber_id,
            "edited_at": run(day),
            "settings": settings,
        }

    subscribers = [
        {"subscriber_id": 1, "address_zone": "Centro"},
        {"subscriber_id": 2, "min_baths": 9},
    ]
    table = create_subscriber_table(
        make_dataframe(spark, "subscribers", subscribers), tmp_path / "subscribers"
    )
    on_time_edits = [make_edit(1, 1, 5, 5), make_edit(2, 3, 1, 1)]
    late_edits = [
        make_edit(3, 1, 2, 2),
        make_edit(4, 3, 1, 4),
        make_edit(5, 2, 9, "dos"),
    ]
    for batch in (on_time_edits, late_edits, on_time_edits):
        apply_edits(
            table,
            make_dataframe(spark, "preference_edits", batch),
            tmp_path / "rejects",
        )
    assert collect_sorted_rows(
        table.read(),
        "subscriber_id",
        "address_zone",
        "min_baths",
        "last_edit_id",
        "state",
    ) == [
        (1, "Centro", 5, 1, "edited"),
        (2, None, 9, None, "kept"),
        (3, None, 4, 4, "inserted"),
    ]
    rejects_df = KeyedTable(spark, tmp_path / "rejects", ["edit_id"]).read()
    assert collect_sorted_rows(rejects_df, "settings", "verdict") == [
        (late_edits[2]["settings"], "malformed")
    ]


def test_description_search_is_case_and_accent_insensitive(spark, make_data):
    history = [
        stored(1, description_content="x " * 5000 + "JARDIN, jardín"),
        stored(2, description_content="jardines"),
        stored(2, day=1, description_content="jardín"),
    ]
    matches_df = description_search(
        spark, make_data(listing_history=history), wanted=["Jardín"], unwanted=[]
    )
    assert collect_sorted_rows(matches_df, "listing_id", "n_hits") == [("1", 2)]


def test_backfill_uses_preferences_as_of_each_day(spark, tmp_path):
    def make_edit(edit_id: int, edited_at, min_area: object) -> dict:
        settings = f'{{"MIN_BATHS": 0, "MIN_DORMS": 0, "MIN_SUP_M2": {min_area}}}'
        return {
            "edit_id": edit_id,
            "subscriber_id": 1,
            "edited_at": edited_at,
            "settings": settings,
        }

    apartment_fields = {
        "address_zone": "Centro",
        "features": ["Cant. Baños:1", "Cant. Dormitorios:1", "Sup. Cubierta:50 m2"],
    }
    records_df = make_dataframe(
        spark,
        "scraped_listings",
        [make_record(day, run_ts=run(day), **apartment_fields) for day in (1, 2, 3, 4)],
    )
    # Synthetic subscriber.
    subscriber = {
        "subscriber_id": 1,
        "email": "ana@correo.example",
        "address_zone": "Centro",
        "min_sup_m2": 64,
    }
    subscribers_df = make_dataframe(
        spark, "subscribers", [subscriber, {"subscriber_id": 2}]
    )
    edits = [
        make_edit(7, run(2), 90),
        make_edit(8, run(2), 50),
        make_edit(9, run(3), '"big"'),
    ]
    edits += [make_edit(1, run(3, 9), 51), make_edit(2, run(5), 0)]
    target = FolderTarget(spark, tmp_path / "history").create(
        make_dataframe(spark, "listing_history", [stored("old", day=2)])
    )
    for _ in range(2):
        catch_up_and_mail(
            records_df,
            subscribers_df,
            make_dataframe(spark, "preference_edits", edits),
            target,
            str(tmp_path),
        )
    outbox_df = KeyedTable(
        spark, tmp_path / SUBSCRIBER_OUTBOX, ["process_dt", "subscriber_id"]
    ).read()
    digests = collect_sorted_rows(outbox_df, "process_dt", "edit_id", "n_match")
    assert [digest[1:] for digest in digests] == [(None, 0), (8, 1), (8, 1), (1, 0)]


def make_area_edit(
    edit_id: int, subscriber_id: int | None, day: int, min_area: int
) -> dict:
    settings = f'{{"MIN_BATHS": 0, "MIN_DORMS": 0, "MIN_SUP_M2": {min_area}}}'
    return {
        "edit_id": edit_id,
        "subscriber_id": subscriber_id,
        "edited_at": run(day),
        "settings": settings,
    }


def make_apartment_record(
    record_id: int, listing_id: object, day: int, area: int = 50, **overrides: object
) -> dict:
    features = ["Cant. Baños:1", "Cant. Dormitorios:1", f"Sup. Cubierta:{area} m2"]
    return make_record(
        record_id,
        listing_id,
        run_ts=run(day),
        address_zone="Centro",
        features=features,
        **overrides,
    )


def make_subscriber(subscriber_id: int | None, **overrides: object) -> dict:
    """Build a synthetic subscriber row."""
    return {
        "subscriber_id": subscriber_id,
        "email": "ana@correo.example",
        "address_zone": "Centro",
        **overrides,
    }


def test_preferences_are_exploded_by_day_after_last_shuffle(spark, as_if_large):
    subscribers_df = make_dataframe(spark, "subscribers", [make_subscriber(1)])
    edits_df = make_dataframe(spark, "preference_edits", [make_area_edit(1, 1, 2, 60)])
    plan = get_physical_plan(
        get_preferences_by_day(subscribers_df, edits_df, [str(run(1)), str(run(2))])
    )
    assert plan.index("Generate") < plan.index("Exchange")


def test_preferences_are_joined_once_per_edit_not_per_day(
    spark, make_data, as_if_large, monkeypatch
):
    original_join = matching.join_on_zone_and_minimums
    preference_counts = []

    def join_spy(listings_df, preferences_df, also_on):
        preference_counts.append(preferences_df.count())
        return original_join(listings_df, preferences_df, also_on)

    monkeypatch.setattr(matching, "join_on_zone_and_minimums", join_spy)
    data_dir = make_data(
        scraped_listings=[make_apartment_record(day, day, day) for day in range(1, 13)],
        subscribers=[make_subscriber(1)],
        preference_edits=[make_area_edit(1, 1, 5, 60)],
    )
    digests = collect_sorted_rows(
        digests_as_of_edits(spark, data_dir), "process_dt", "n_match"
    )
    assert digests == [(run(day).date(), int(day < 5)) for day in range(1, 13)]
    assert preference_counts == [2]


def test_date_range_matching_does_not_aggregate_after_join(spark, as_if_large):
    listings_df = make_dataframe(
        spark,
        "listing_history",
        [stored(day, day, price_amt=n) for day in range(4) for n in (1, 2)],
    )
    preferences_df = make_dataframe(
        spark, "subscribers", [make_subscriber(1)]
    ).selectExpr(
        "*",
        f"DATE '{run(1).date()}' AS first_day",
        f"DATE '{run(2).date()}' AS last_day",
    )
    matches_df = matching.match_subscribers(
        listings_df, preferences_df, period=("first_day", "last_day")
    )
    assert "Aggregate" not in get_physical_plan(matches_df).partition("Join")[0]
    assert collect_sorted_rows(matches_df) == [
        (run(day).date(), 1, str(day), url(day)) for day in (1, 2)
    ]


def test_backfill_handles_nulls_duplicates_and_orphaned_edits(spark, make_data):
    records = [
        make_apartment_record(1, "a", 1),
        make_apartment_record(2, "b", 2),
        make_apartment_record(3, "c", 5),
    ]
    records += [
        make_apartment_record(4, "c", 5, area=55, listing_price=""),
        make_apartment_record(5, "d", 6, title_address=None),
    ]
    subscribers = [
        make_subscriber(None),
        make_subscriber(1),
        make_subscriber(2, address_zone=None),
        make_subscriber(3, email=None),
    ]
    subscribers += [make_subscriber(4, min_sup_m2=60), make_subscriber(4)]
    edits = [
        make_area_edit(1, 1, -3, 60),
        make_area_edit(2, 1, 3, 40),
        make_area_edit(3, 1, 7, 60),
        make_area_edit(4, 4, 2, 60),
    ]
    edits += [
        make_area_edit(5, None, 1, 0),
        make_area_edit(6, 9, 1, 0),
        {**make_area_edit(7, 1, 2, 0), "settings": None},
    ]
    data_dir = make_data(
        scraped_listings=records * 2,
        subscribers=subscribers,
        preference_edits=edits * 2,
    )
    digests = collect_sorted_rows(
        digests_as_of_edits(spark, data_dir),
        "subscriber_id",
        "process_dt",
        "edit_id",
        "n_match",
    )
    assert {
        subscriber_id: [digest[2:] for digest in digests if digest[0] == subscriber_id]
        for subscriber_id, *_ in digests
    } == {
        None: [(None, 0)] * 4,
        1: [(1, 0), (1, 0), (2, 1), (2, 0)],
        2: [(None, 0)] * 4,
        4: [(None, 1)] * 2 + [(4, 0)] * 6,
    }
    assert digests_as_of_edits(
        spark, make_data(subscribers=subscribers, preference_edits=edits)
    ).isEmpty()
