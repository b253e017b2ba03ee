"""Logistic regression classifier that predicts whether two listings describe the same dwelling."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from dwellmart.history.views import get_earliest_rows
from dwellmart.models.training import predict_with_prior
from dwellmart.operators.joins import lookup_join
from dwellmart.operators.sizing import repartition_if_small
from dwellmart.records.parsing import AMENITY_LABELS
from dwellmart.sources.inputs import read_table
from dwellmart.sources.workspace import checkpoint, new_work_dir

# Columns compared by exact match, token overlap and numeric ratio, respectively.
EXACT_MATCH_COLUMNS = (
    "address_detail",
    "address_zone",
    "unit_type",
    "sell_or_rent_ind",
    "room_qty",
    "dorms_qty",
    "baths_qty",
    "parking_qty",
    "area_built",
    "area_not_built",
    "property_age",
    "property_conditions",
)
TEXT_COLUMNS = ("title_address", "title_desc_short", "description_content")
AMOUNT_COLUMNS = ("area_built", "price_amt", "expenses_amt")
# Fallback score when there are no labelled pairs: assume a non-match is more likely than a match.
PRIOR_SCORE = 0.25


def build_pair_features(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Return the pairs whose `listing_id_a` and `listing_id_b` are both in `history`, with a `features` vector.

    Every feature is symmetric in the two listings and never null.
    """
    paired_ids = pairs.selectExpr(
        "stack(2, listing_id_a, listing_id_b) AS listing_id"
    ).distinct()
    listings = get_earliest_rows(
        history, *EXACT_MATCH_COLUMNS, *TEXT_COLUMNS, *AMOUNT_COLUMNS, *AMENITY_LABELS
    )
    listings = checkpoint(listings.join(paired_ids, "listing_id", "left_semi"))
    joined = repartition_if_small(pairs)
    for side in ("a", "b"):
        side_listings = listings.selectExpr(
            f"listing_id AS listing_id_{side}", f"struct(*) AS {side}"
        )
        joined = lookup_join(joined, side_listings, [f"listing_id_{side}"])
    comparisons = [
        *[
            f"a.{name} {operator} b.{name}"
            for name in EXACT_MATCH_COLUMNS
            for operator in ("=", "!=")
        ],
        *[_jaccard_similarity_sql(name) for name in TEXT_COLUMNS],
        *[f"exp(-5 * abs(ln(a.{name}) - ln(b.{name})))" for name in AMOUNT_COLUMNS],
        " + ".join(f"int(a.{name} != b.{name})" for name in AMENITY_LABELS),
    ]
    features = array(
        *[expr(f"coalesce(double({comparison}), 0)") for comparison in comparisons]
    )
    return joined.select(*pairs.columns, array_to_vector(features).alias("features"))


def fit_pair_model(pair_features: DataFrame, model_dir: str) -> None:
    """Train a `same_unit` classifier on `pair_features` and save it to the new directory `model_dir`."""
    train_df = pair_features.withColumn("label", expr("double(same_unit)"))
    LogisticRegression(family="binomial", regParam=0.01, maxIter=25, tol=1e-4).fit(
        train_df
    ).save(model_dir)


def score_pairs(pair_features: DataFrame, model_dir: str) -> DataFrame:
    """Add `score`, the saved model's probability that both listings describe the same dwelling."""
    scored = LogisticRegressionModel.load(model_dir).transform(pair_features)
    return scored.select(
        *pair_features.columns, vector_to_array("probability")[1].alias("score")
    )


def repost_pair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled pairs outside the holdout set and score every holdout pair."""
    pairs = read_table(spark, data_dir, "repost_labels")
    features = checkpoint(
        build_pair_features(pairs, read_table(spark, data_dir, "listing_history"))
    )
    train_df = features.filter("NOT is_holdout AND same_unit IS NOT NULL")
    holdout_df = features.filter("is_holdout")
    model_dir = new_work_dir(spark, "repost_model")
    if train_df.isEmpty():
        scored = predict_with_prior(holdout_df, "score", PRIOR_SCORE, model_dir)
    else:
        fit_pair_model(train_df, model_dir)
        scored = score_pairs(holdout_df, model_dir)
    return scored.selectExpr(
        "pair_id", "same_unit", "score", "score >= 0.5 AS predicted_same"
    )


def _jaccard_similarity_sql(column: str) -> str:
    """Build the SQL expression for the Jaccard similarity of the two listings' tokens in `column`."""
    a, b = (
        rf"regexp_extract_all({side}.{column}, r'[\p{{L}}\p{{Nd}}]+', 0)"
        for side in ("a", "b")
    )
    return f"try_divide(array_size(array_intersect({a}, {b})), array_size(array_union({a}, {b})))"
