"""Naive Bayes classifier that predicts a property's condition from its description."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession

from dwellmart.functions.words import with_words
from dwellmart.models.training import (
    get_listings_with_recency,
    assign_split_role,
    with_null_prediction,
)
from dwellmart.sources.inputs import read_table
from dwellmart.sources.workspace import checkpoint, new_work_dir

NUM_TEXT_FEATURES = 1 << 14


def with_word_features(listings: DataFrame) -> DataFrame:
    """Replace `description_content` with binary bag-of-words `features`, hashed to avoid storing a vocabulary."""
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_TEXT_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(with_words(listings, "description_content")).drop(
        "words"
    )


def fit_condition_model(examples: DataFrame, model_dir: str) -> None:
    """Train a `property_conditions` classifier on `features` and save it to `model_dir`, which must not exist."""
    stages = [
        StringIndexer(inputCol="property_conditions", outputCol="label"),
        NaiveBayes(),
    ]
    Pipeline(stages=stages).fit(examples).save(model_dir)


def predict_condition(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_condition` to `examples` using the model saved in `model_dir`."""
    label_indexer, classifier = PipelineModel.load(model_dir).stages
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_condition",
        labels=label_indexer.labels,
    )
    return label_converter.transform(classifier.transform(examples)).select(
        *examples.columns, "predicted_condition"
    )


def condition_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the condition of unlabelled listings with a description. Recent labelled listings are the test set."""
    history = read_table(spark, data_dir, "listing_history")
    listings = get_listings_with_recency(
        history, "description_content", "property_conditions"
    )
    listings = assign_split_role(
        listings,
        "property_conditions IS NOT NULL",
        "property_conditions IS NULL",
        "missing",
    )
    examples = checkpoint(
        with_word_features(listings.filter("description_content != ''"))
    )
    training_set = examples.filter("role = 'train'")
    scoring_set = examples.filter("role != 'train'")
    if training_set.isEmpty():
        predictions = with_null_prediction(scoring_set, "predicted_condition", "string")
    else:
        model_dir = new_work_dir(spark, "condition_model")
        fit_condition_model(training_set, model_dir)
        predictions = predict_condition(scoring_set, model_dir)
    return predictions.select(
        "listing_id", "role", "property_conditions", "predicted_condition"
    )
