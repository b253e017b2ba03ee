"""Extract and analyze all listing features, including those with no column in the history table."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
)

from dwellmart.functions.features import (
    find_first_item,
    item_key,
    item_value,
    reverse_items,
)
from dwellmart.operators.ranking import last_per_key
from dwellmart.operators.sizing import repartition_by_size, repartition_if_small
from dwellmart.sources.inputs import read_table
from dwellmart.sources.workspace import checkpoint

# Each task holds all (URL, feature key) pairs for its records, which take many times the records' stored size.
URL_TASK_BYTES = 4 << 20


def explode_features(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per distinct record and feature key, using the key's last item. Passthrough columns come first."""
    key = col("feature_key")
    return (
        repartition_if_small(
            records.select(*passthrough_columns, "features").distinct()
        )
        .withColumn("items", reverse_items("features"))
        .withColumn("item_keys", transform("items", item_key))
        .withColumn("feature_key", explode(array_distinct("item_keys")))
        .filter("feature_key IS NOT NULL")
        .withColumn("item", find_first_item(col("items"), col("item_keys"), key))
        .select(
            *passthrough_columns,
            key,
            item_value(col("item"), key).alias("feature_value"),
        )
        .withColumn("is_flag", isnull("feature_value"))
    )


def count_urls_per_key(records: DataFrame) -> DataFrame:
    """Count the distinct listing URLs per `feature_key` as `n_urls`.

    Each URL is shuffled once per distinct key set, and the keys are exploded only in the task that counts it.
    """
    keys = sort_array(array_distinct(transform("features", item_key)))
    key_sets = (
        repartition_if_small(records)
        .select("listing_url", keys.alias("keys"))
        .distinct()
    )
    return (
        repartition_by_size(key_sets, "listing_url", URL_TASK_BYTES)
        .select("listing_url", explode_outer("keys").alias("feature_key"))
        .filter("feature_key IS NOT NULL")
        .distinct()
        .groupBy("feature_key")
        .agg(count("listing_url").alias("n_urls"))
    )


def feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped record's features into key-value pairs or flags, keeping the last item per key."""
    return explode_features(
        read_table(spark, data_dir, "scraped_listings"), "record_id"
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts and the most frequent value for each feature key, to help choose new columns."""
    records = read_table(spark, data_dir, "scraped_listings")
    features = explode_features(records, "record_id", "listing_url")
    value_counts = features.groupBy("feature_key", "feature_value").agg(
        count("*").alias("n")
    )
    key_stats = value_counts.groupBy("feature_key").agg(
        F.sum("n").alias("n_records"),
        expr("sum(if(feature_value IS NULL, n, 0)) AS n_flags"),
        count("feature_value").alias("n_values"),
        expr(
            "min_by(feature_value, (feature_value IS NULL, -n, feature_value)) AS top_value"
        ),
    )
    return key_stats.join(count_urls_per_key(records), "feature_key").select(
        "feature_key", "n_records", "n_flags", "n_urls", "n_values", "top_value"
    )


def feature_bundles(
    spark: SparkSession, data_dir: str, min_support: float = 0.02
) -> DataFrame:
    """Find frequent itemsets of two or more flags that occur in at least two listings and meet `min_support`.

    Each listing URL is one basket, built from its latest record.
    """
    records = read_table(spark, data_dir, "scraped_listings").selectExpr(
        "listing_url",
        "run_ts",
        "record_id",
        "array_distinct(filter(features, item -> item != '' AND NOT contains(item, ':'))) AS flags",
    )
    latest = last_per_key(records, ["listing_url"], ["run_ts", "record_id"])
    baskets = checkpoint(
        repartition_if_small(latest.selectExpr("coalesce(flags, array()) AS items"))
    )
    total_baskets = baskets.count()
    min_count = max(2, math.ceil(Fraction(str(min_support)) * total_baskets))
    # Subtract 0.5 from the minimum count so floating-point rounding cannot shift the cutoff.
    support_threshold = min(1.0, (min_count - 0.5) / max(total_baskets, 1))
    return (
        FPGrowth(minSupport=support_threshold)
        .fit(baskets)
        .freqItemsets.filter(f"size(items) >= 2 AND freq >= {min_count}")
        .select(
            array_join(sort_array("items"), ":").alias("bundle"),
            size("items").alias("n_items"),
            col("freq").alias("n_baskets"),
            try_divide("freq", lit(total_baskets)).alias("support"),
        )
    )
