"""Market segmentation using k-means on dwelling size and amenities."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    struct,
)

from dwellmart.history.views import get_earliest_rows
from dwellmart.records.parsing import AMENITY_LABELS
from dwellmart.sources.inputs import read_table
from dwellmart.sources.workspace import checkpoint, new_work_dir, create_small_dataframe

FEATURE_EXPRESSIONS = {
    "log_area": "ln(area_built)",
    "rooms": "room_qty",
    "baths": "baths_qty",
    "amenities": " + ".join(f"int({name})" for name in AMENITY_LABELS),
}
# One row per segment. The scaling parameters `mean` and `deviation` are the same in every row.
MODEL_SCHEMA = (
    "segment int, centre array<double>, mean array<double>, deviation array<double>"
)


def build_dwelling_features(history: DataFrame) -> DataFrame:
    """Build the clustering features for every listing that has an area, room count and bathroom count."""
    return (
        get_earliest_rows(
            history, "area_built", "room_qty", "baths_qty", *AMENITY_LABELS
        )
        .filter("area_built > 0 AND room_qty IS NOT NULL AND baths_qty IS NOT NULL")
        .selectExpr(
            "listing_id",
            *[f"double({sql}) AS {name}" for name, sql in FEATURE_EXPRESSIONS.items()],
        )
    )


def fit_segments(
    features: DataFrame, model_dir: str, n_segments: int, seed: int
) -> None:
    """Cluster `features` and save the scaling parameters and centroids to the new directory `model_dir`.

    K-means runs on the distinct points weighted by listing count, which are far fewer than the input rows.
    If there are at most `n_segments` distinct points, each becomes its own centroid.
    """
    weighted = checkpoint(
        features.groupBy(*FEATURE_EXPRESSIONS).agg(count("*").alias("weight"))
    )
    means, stddevs = features.agg(
        array(*[avg(name) for name in FEATURE_EXPRESSIONS]),
        array(
            *[
                expr(f"if(min({name}) < max({name}), stddev_pop({name}), 0)")
                for name in FEATURE_EXPRESSIONS
            ]
        ),
    ).first()
    scaled = weighted.select(
        array_to_vector(array(*_standardize(means, stddevs))).alias("features"),
        "weight",
    )
    centroids = [row.features.toArray() for row in scaled.take(n_segments + 1)]
    if len(centroids) > n_segments:
        # Each initialization step finds at least one new centroid, even when a few outliers dominate the variance.
        kmeans = KMeans(
            k=n_segments, initSteps=n_segments, seed=seed, weightCol="weight", tol=1e-2
        )
        centroids = kmeans.fit(scaled).clusterCenters()
    model_rows = [
        (segment, centroid.tolist(), means, stddevs)
        for segment, centroid in enumerate(centroids)
    ]
    create_small_dataframe(features.sparkSession, model_rows, MODEL_SCHEMA).coalesce(
        1
    ).write.parquet(model_dir)


def assign_segments(features: DataFrame, model_dir: str) -> DataFrame:
    """Standardize `features` using the saved model and add the `segment` of the nearest centroid."""
    model = features.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_dir).collect()
    if not model:
        return features.withColumn("segment", lit(None).cast("int"))
    scaled = features.withColumns(
        dict(zip(FEATURE_EXPRESSIONS, _standardize(model[0].mean, model[0].deviation)))
    )
    candidates = [
        struct(_squared_distance(row.centre), lit(row.segment).alias("segment"))
        for row in model
    ]
    return scaled.withColumn("segment", array_min(array(*candidates))["segment"])


def listing_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 6, seed: int = 42
) -> DataFrame:
    """Return each listing's segment and its squared distance from the mean of that segment's listings."""
    features = checkpoint(
        build_dwelling_features(read_table(spark, data_dir, "listing_history"))
    )
    model_dir = new_work_dir(spark, "segments")
    fit_segments(features, model_dir, n_segments, seed)
    assigned = assign_segments(features, model_dir)
    means = assigned.groupBy("segment").agg(
        *[avg(name).alias(f"mean_{name}") for name in FEATURE_EXPRESSIONS]
    )
    distance = _squared_distance(
        [col(f"mean_{name}") for name in FEATURE_EXPRESSIONS]
    ).alias("squared_distance")
    return assigned.join(broadcast(means), "segment").select(
        "listing_id", "segment", distance
    )


def _standardize(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURE_EXPRESSIONS, means, stddevs)
    ]


def _squared_distance(centroid: Sequence[float | Column]) -> Column:
    diffs = [col(name) - value for name, value in zip(FEATURE_EXPRESSIONS, centroid)]
    return reduce(add, [diff * diff for diff in diffs])
