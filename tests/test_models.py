"""Tests for the models: holdout accuracy, absence of target leakage and robustness to edge-case input."""

from __future__ import annotations

import numpy as np
import pytest

from dwellmart.models.condition import condition_from_description
from dwellmart.models.pairs import repost_pair_classifier
from dwellmart.models.regression import missing_area_imputation, rent_price_model
from dwellmart.models.segments import (
    assign_segments,
    build_dwelling_features,
    fit_segments,
    listing_segments,
)
from dwellmart.plain_sql import with_dependencies
from dwellmart.sources.inputs import read_table
from tests.builders import make_dataframe, stored
from tests.comparison import collect_sorted_rows, run_in_duckdb

IS_RECENT = "(SELECT max(process_dt) FROM listing_history) - process_dt < 30"
NULL_ATTRIBUTES = dict.fromkeys(["address_zone", "room_qty", "dorms_qty", "baths_qty"])
EXTREME_ATTRIBUTES = {
    "address_zone": "Nueva",
    "room_qty": 2**31 - 1,
    "dorms_qty": 2**31 - 1,
    "property_age": -(2**31),
}


def first_row_values(column: str, condition: str, data_dir: str) -> list:
    statement = f"-- uses: first_listing_rows\nSELECT {column} FROM first_listing_rows WHERE {condition}"
    return [
        value for (value,) in run_in_duckdb(with_dependencies(statement), data_dir)[1]
    ]


def held_out(result, label_filter: str, data_dir: str):
    test_pdf = result.where("role = 'test'").toPandas()
    assert sorted(test_pdf.listing_id) == sorted(
        first_row_values("listing_id", f"{label_filter} AND {IS_RECENT}", data_dir)
    )
    return test_pdf


def test_rent_model_outperforms_median_baseline(spark, sample_dir):
    label_filter = "sell_or_rent_ind = 'Alquiler' AND area_built > 0 AND price_amt_units = 'ARS' AND price_amt >= 10000"
    test_pdf = held_out(rent_price_model(spark, sample_dir), label_filter, sample_dir)
    median = np.median(
        first_row_values("price_amt", f"{label_filter} AND NOT {IS_RECENT}", sample_dir)
    )
    error, baseline = (
        np.median(abs(pred - test_pdf.price_amt) / test_pdf.price_amt)
        for pred in (test_pdf.predicted_amt, median)
    )
    assert error <= 0.5 * baseline


def test_area_model_outperforms_median_baseline(spark, sample_dir):
    test_pdf = held_out(
        missing_area_imputation(spark, sample_dir), "area_built > 0", sample_dir
    )
    median = np.median(
        first_row_values(
            "area_built", f"area_built > 0 AND NOT {IS_RECENT}", sample_dir
        )
    )
    error, baseline = (
        np.median(abs(pred - test_pdf.area_built))
        for pred in (test_pdf.predicted_area, median)
    )
    assert error <= 0.5 * baseline


def test_condition_model_outperforms_majority_class_baseline(spark, sample_dir):
    label_filter = "description_content != '' AND property_conditions IS NOT NULL"
    test_pdf = held_out(
        condition_from_description(spark, sample_dir), label_filter, sample_dir
    )
    (majority_class,) = first_row_values(
        "mode(property_conditions)", f"{label_filter} AND NOT {IS_RECENT}", sample_dir
    )
    accuracy, baseline = (
        (test_pdf.property_conditions == pred).mean()
        for pred in (test_pdf.predicted_condition, majority_class)
    )
    assert accuracy >= baseline + 0.3


def test_repost_classifier_meets_f1_threshold(spark, sample_dir):
    pairs = (
        repost_pair_classifier(spark, sample_dir)
        .where("same_unit IS NOT NULL")
        .toPandas()
    )
    true_positives = (pairs.same_unit & pairs.predicted_same).sum()
    assert (
        2 * true_positives / (pairs.same_unit.sum() + pairs.predicted_same.sum()) >= 0.9
    )


def test_rent_model_avoids_target_leakage_and_handles_edge_cases(spark, make_data):
    history = [
        stored(n, day=-60, area_built=40 + n, price_amt=(40 + n) * 1000)
        for n in range(60)
    ]
    history += [
        stored("cheap", area_built=70, price_amt=10_000, expenses_amt=5),
        stored(
            "hidden", area_built=70, price_amt=None, listing_price="Consultar precio"
        ),
        stored("unknown", **NULL_ATTRIBUTES),
        stored("extreme", area_built=2**31 - 1, **EXTREME_ATTRIBUTES),
    ]
    rents = dict(
        collect_sorted_rows(
            rent_price_model(spark, make_data(listing_history=history)),
            "listing_id",
            "predicted_amt",
        )
    )
    assert rents["cheap"] == rents["hidden"] == pytest.approx(70_000, rel=0.05)
    assert len(rents) == 4 and all(0 < rent < np.inf for rent in rents.values())


def test_area_model_avoids_target_leakage_and_handles_edge_cases(spark, make_data):
    history = [
        stored(n, day=-60, room_qty=n % 3 + 1, area_built=(n % 3 + 1) * 30)
        for n in range(30)
    ]
    history += [
        stored("stated", area_built=5),
        stored("omitted", day=-99, area_built=None),
    ]
    history += [
        stored("unknown", price_amt=None, **NULL_ATTRIBUTES),
        stored("extreme", price_amt=-1, **EXTREME_ATTRIBUTES),
    ]
    result = missing_area_imputation(spark, make_data(listing_history=history))
    areas = dict(collect_sorted_rows(result, "listing_id", "predicted_area"))
    assert areas["stated"] == areas["omitted"] == pytest.approx(90, rel=0.05)
    assert len(areas) == 4 and all(0 < area < np.inf for area in areas.values())


def test_condition_model_predicts_only_training_labels(spark, make_data):
    listings = [
        (-60, "Impecable", "Excelente"),
        (-60, "Con goteras", ""),
        (-60, "Goteras y grietas", ""),
    ]
    listings += [
        (0, "IMPECABLE", "Inédito"),
        (0, "goteras", None),
        (0, "🏠", None),
        (0, "", None),
        (0, None, "Bueno"),
    ]
    history = [
        stored(listing_id, day, description_content=text, property_conditions=label)
        for listing_id, (day, text, label) in enumerate(listings)
    ]
    assert collect_sorted_rows(
        condition_from_description(spark, make_data(listing_history=history))
    ) == [
        ("3", "test", "Inédito", "Excelente"),
        ("4", "missing", None, ""),
        ("5", "missing", None, ""),
    ]


def test_pair_score_is_symmetric_and_ignores_holdout_labels(spark, make_data):
    history = [
        stored(n, address_detail=f"Esquina {n // 2}", area_built=30 + n // 2 * 5)
        for n in range(20)
    ]
    history.append(stored("bare", price_amt=None, area_built=0, **NULL_ATTRIBUTES))
    pairs = [(n, n + 1, n % 2 == 0, False) for n in range(15)]
    pairs += [
        (18, 19, True, True),
        (19, 18, False, True),
        (1, "bare", None, True),
        ("bare", 1, True, True),
    ]
    pairs += [(1, "absent", True, True)]
    labels = [
        {
            "pair_id": pair_id,
            "listing_id_a": str(a),
            "listing_id_b": str(b),
            "same_unit": same_unit,
            "is_holdout": is_holdout,
        }
        for pair_id, (a, b, same_unit, is_holdout) in enumerate(pairs)
    ]
    result = repost_pair_classifier(
        spark, make_data(listing_history=history, repost_labels=labels)
    )
    scores = dict(collect_sorted_rows(result, "pair_id", "score"))
    assert list(scores) == [15, 16, 17, 18]
    assert 0 <= scores[17] == scores[18] < scores[15] == scores[16] <= 1


def test_segments_have_low_inertia_and_report_distances_to_centroids(spark, sample_dir):
    features = (
        build_dwelling_features(read_table(spark, sample_dir, "listing_history"))
        .toPandas()
        .set_index("listing_id")
    )
    features = (features - features.mean()) / features.std(ddof=0)
    result = (
        listing_segments(spark, sample_dir)
        .toPandas()
        .set_index("listing_id")
        .loc[features.index]
    )
    squared_distances = (
        (features - features.groupby(result.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert set(result.segment) == set(range(6))
    assert np.allclose(result.squared_distance, squared_distances)
    assert squared_distances.sum() <= 0.4 * (features**2).to_numpy().sum()


def test_saved_model_assigns_segments_to_new_listings(spark, tmp_path):
    def make_features(areas: dict[str, int]):
        return build_dwelling_features(
            make_dataframe(
                spark,
                "listing_history",
                [stored(n, area_built=a) for n, a in areas.items()],
            )
        )

    fit_segments(
        make_features({"a": 30, "b": 30, "c": 300}),
        str(tmp_path / "model"),
        n_segments=6,
        seed=1,
    )
    assignments = assign_segments(
        make_features({"small": 35, "tiny": 1, "large": 250}), str(tmp_path / "model")
    )
    segments = dict(collect_sorted_rows(assignments, "listing_id", "segment"))
    assert segments["small"] == segments["tiny"] != segments["large"]


def generate_numeric_corpus(spark, n_texts: int):
    words_expr = (
        "transform(sequence(0, id % 7), n -> string(pmod(hash(id, n), 24))) AS words"
    )
    return spark.range(0, n_texts, 1, 2).union(spark.range(0, 1, 1, 2)).selectExpr(
        words_expr
    ), list(map(str, range(20)))


def test_models_fall_back_to_priors_without_training_data(spark, make_data):
    history = [stored(1), stored(2, price_amt=None), stored(3, area_built=None)]
    pair = {
        "pair_id": 1,
        "listing_id_a": "1",
        "listing_id_b": "2",
        "same_unit": True,
        "is_holdout": True,
    }
    data_dir = make_data(listing_history=history, repost_labels=[pair])
    assert collect_sorted_rows(
        rent_price_model(spark, data_dir), "role", "predicted_amt"
    ) == [("test", 35e4), ("unpriced", 35e4)]
    assert (
        collect_sorted_rows(missing_area_imputation(spark, data_dir), "predicted_area")
        == [(60.0,)] * 3
    )
    assert collect_sorted_rows(repost_pair_classifier(spark, data_dir)) == [
        (1, True, 0.25, False)
    ]
