"""Detect properties reposted under a new listing ID, which per-run deduplication misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, size

from dwellmart.functions.words import with_words
from dwellmart.history.views import get_earliest_rows
from dwellmart.operators.components import connected_components
from dwellmart.operators.joins import lookup_join
from dwellmart.operators.positions import with_global_position
from dwellmart.operators.similarity import find_similar_pairs
from dwellmart.sources.inputs import read_table
from dwellmart.sources.workspace import checkpoint

TITLE_KEY = ("title_desc_short", "title_address")
# Shorter descriptions are boilerplate and do not identify a property.
MIN_DESCRIPTION_LENGTH = 100


def repriced_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with the same title and address as an earlier listing, along with the price change.

    Listings get a global row number and are self-joined to the previous row, so a skewed title is never
    sorted in a single task.
    """
    history = read_table(spark, data_dir, "listing_history")
    listings = get_earliest_rows(
        history,
        *TITLE_KEY,
        "process_dttm",
        "process_dt",
        "listing_price",
        "price_amt",
        "price_amt_units",
    )
    numbered = with_global_position(
        listings.filter("title_address != ''"),
        [*TITLE_KEY, "process_dttm", "listing_id"],
    )
    previous = numbered.withColumn("position", col("position") + 1)
    return (
        numbered.alias("own")
        .join(previous.alias("previous"), ["position", *TITLE_KEY])
        .selectExpr(
            "own.listing_id",
            "previous.listing_id AS previous_id",
            "datediff(own.process_dt, previous.process_dt) AS days_between",
            "own.listing_price != previous.listing_price AS repriced",
            """CASE WHEN own.price_amt > 0 AND previous.price_amt > 0
                         AND own.price_amt_units = previous.price_amt_units
                    THEN own.price_amt / previous.price_amt END AS price_ratio""",
        )
    )


def build_repost_edges(history: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) between listing IDs that share a title and address, or a sufficiently long description.

    Each ID links only to the minimum ID with the same match key, which gives the same connected components as
    linking all pairs.
    """
    titles = history.filter("title_address != ''").selectExpr(
        "listing_id",
        "concat_ws(':', 'title', length(title_address), title_address, title_desc_short) AS trait",
    )
    descriptions = history.filter(
        length("description_content") >= MIN_DESCRIPTION_LENGTH
    ).selectExpr("listing_id", "'description:' || description_content AS trait")
    # Use a SHA-256 digest as the join key to avoid shuffling full descriptions.
    match_keys = titles.unionByName(descriptions).selectExpr(
        "listing_id AS a", "unhex(sha2(trait, 256)) AS trait"
    )
    match_keys = checkpoint(match_keys.distinct())
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("a").alias("b"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return lookup_join(match_keys, shared_keys, ["trait"]).select("a", "b")


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listing IDs of each property using the connected components of the repost graph."""
    history = read_table(spark, data_dir, "listing_history").filter("listing_id != ''")
    members = connected_components(build_repost_edges(history)).withColumnRenamed(
        "node", "listing_id"
    )
    clusters = members.groupBy("component").agg(
        F.min("listing_id").alias("cluster_id"), count("*").alias("n")
    )
    return (
        history.select("listing_id")
        .distinct()
        .join(lookup_join(members, clusters, ["component"]), "listing_id", "left")
        .selectExpr(
            "listing_id",
            "coalesce(cluster_id, listing_id) AS cluster_id",
            "coalesce(n, 1) AS cluster_size",
        )
    )


def near_duplicate_descriptions(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_words: int = 20
) -> DataFrame:
    """Find pairs of near-duplicate descriptions by the Jaccard similarity of their word trigrams.

    Identical descriptions are deduplicated first and identified by their minimum listing ID.
    """
    descriptions = (
        get_earliest_rows(
            read_table(spark, data_dir, "listing_history"), "description_content"
        )
        .filter("description_content IS NOT NULL")
        .groupBy("description_content")
        .agg(F.min("listing_id").alias("id"))
    )
    trigrams = "transform(sequence(0, size(words) - 3), at -> xxhash64(words[at], words[at + 1], words[at + 2]))"
    trigram_sets = (
        with_words(descriptions, "description_content")
        .filter(size("words") >= max(min_words, 3))
        .selectExpr("id", f"array_distinct({trigrams}) AS members")
    )
    return find_similar_pairs(trigram_sets, threshold).toDF(
        "listing_id_a", "listing_id_b", "similarity"
    )
