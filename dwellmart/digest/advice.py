"""Diagnostics for subscribers with few matches: which criterion to relax, and streaks of days without a match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc_nulls_last,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from dwellmart.digest.matching import join_on_zone_and_minimums
from dwellmart.digest.preferences import CRITERIA, ROOM_THRESHOLDS, SUBSCRIBER_MINIMUMS
from dwellmart.history.views import ROW_KEY
from dwellmart.operators.calendar import date_ordered_window
from dwellmart.operators.joins import lookup_join
from dwellmart.operators.thresholds import (
    block_columns,
    exact_thresholds,
    expand_minimums,
    expand_values,
)
from dwellmart.sources.inputs import read_table
from dwellmart.sources.workspace import materialize

MINIMUMS = list(SUBSCRIBER_MINIMUMS.values())


def count_meeting_minimums(listings: DataFrame, preferences: DataFrame) -> DataFrame:
    """Count the listings that meet each distinct set of minimums in `preferences`, as column `n`.

    To avoid a pairwise join, both inputs are grouped into blocks by bathroom and bedroom count. A cumulative
    sum over each block's distinct areas, in descending order, gives each set of minimums its count for that block.
    """
    thresholds = exact_thresholds(
        preferences,
        {threshold.value: threshold.minimum for threshold in ROOM_THRESHOLDS},
    )
    block_keys = block_columns(thresholds)
    listing_counts = (
        expand_values(listings.groupBy(*SUBSCRIBER_MINIMUMS).count(), thresholds)
        .groupBy(*block_keys, col("area_built").alias("area"))
        .agg(F.sum("count").alias("n_adverts"))
    )
    probes = expand_minimums(
        preferences.select(*MINIMUMS).distinct(), thresholds
    ).withColumn("area", col("min_sup_m2"))
    # Rows with the same area share a window frame. Nulls sort last, so a null minimum counts the whole block.
    area_desc_window = Window.partitionBy(*block_keys).orderBy(desc_nulls_last("area"))
    return (
        probes.unionByName(listing_counts, allowMissingColumns=True)
        .withColumn("n", F.sum("n_adverts").over(area_desc_window))
        .filter("n_adverts IS NULL")
        .groupBy(*MINIMUMS)
        .agg(expr("coalesce(sum(n), 0) AS n"))
    )


def subscriber_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored listings that meet each subscriber's minimums and identify the most restrictive minimum."""
    listings = (
        read_table(spark, data_dir, "listing_history")
        .select(*ROW_KEY, *SUBSCRIBER_MINIMUMS)
        .distinct()
    )
    subscribers = _with_profile(read_table(spark, data_dir, "subscribers"), MINIMUMS)
    dropped_by_variant = {"n_match": None} | {
        f"n_without_{c.name}": c.subscriber_column for c in CRITERIA
    }
    variants = [
        struct(
            lit(variant).alias("variant"),
            *[
                expr(f"int(NULL) AS {name}" if name == dropped_column else name)
                for name in MINIMUMS
            ],
        )
        for variant, dropped_column in dropped_by_variant.items()
    ]
    preferences = (
        subscribers.select("profile", *MINIMUMS)
        .distinct()
        .select("profile", inline(array(*variants)))
    )
    counts = count_meeting_minimums(listings, preferences).select(
        struct(*MINIMUMS).alias("demand"), "n"
    )
    profile_counts = (
        preferences.withColumn("demand", struct(*MINIMUMS))
        .join(counts, "demand")
        .groupBy("profile")
        .agg(
            *[
                expr(f"max(if(variant = '{variant}', n, 0)) AS {variant}")
                for variant in dropped_by_variant
            ]
        )
    )
    max_count_sql = f"greatest({', '.join(dropped_by_variant)})"
    when_clauses = " ".join(
        f"WHEN n_without_{criterion.name} THEN '{criterion.name}'"
        for criterion in CRITERIA
    )
    return lookup_join(
        subscribers.select("subscriber_id", "profile"), profile_counts, ["profile"]
    ).selectExpr(
        "subscriber_id",
        *dropped_by_variant,
        f"CASE {max_count_sql} WHEN n_match THEN NULL {when_clauses} END AS loosen",
    )


def subscriber_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the load dates with a match for each subscriber's zone and minimums, and measure the gaps between them.

    Listings are pre-aggregated to the maximum area per date, zone, bathroom count and bedroom count, and subscribers
    are deduplicated by profile. Gaps are computed once per profile, from an array with at most one entry per load date.
    """
    history = read_table(spark, data_dir, "listing_history")
    subscribers = _with_profile(
        read_table(spark, data_dir, "subscribers"), ["address_zone", *MINIMUMS]
    )
    max_areas = history.groupBy(
        "address_zone", "process_dt", "baths_qty", "dorms_qty"
    ).agg(F.max("area_built").alias("area_built"))
    profiles = subscribers.select("profile").distinct().select("profile", "profile.*")
    days = history.select("process_dt").distinct()
    days = materialize(
        days.withColumn(
            "day_no",
            row_number().over(date_ordered_window("process_dt")).cast("bigint"),
        )
    )
    n_days_sql = f"{days.count()}L"
    gap_stats = (
        lookup_join(
            join_on_zone_and_minimums(max_areas, profiles), days, ["process_dt"]
        )
        .groupBy("profile")
        .agg(
            sort_array(collect_set("day_no")).alias("hits"),
            F.max("process_dt").alias("last_hit"),
        )
        .withColumn(
            "gaps",
            expr(
                f"zip_with(array(0L) || hits, hits || array({n_days_sql} + 1), (a, b) -> b - a - 1)"
            ),
        )
        .selectExpr(
            "profile",
            "size(hits) AS n",
            "last_hit",
            "gaps[size(hits)] AS last",
            "array_max(gaps) AS longest",
        )
    )
    return lookup_join(
        subscribers.select("subscriber_id", "profile"), gap_stats, ["profile"], "left"
    ).selectExpr(
        "subscriber_id",
        "coalesce(n, 0L) AS n_hit_days",
        "last_hit",
        f"coalesce(last, {n_days_sql}) AS current_dry",
        f"coalesce(longest, {n_days_sql}) AS longest_dry",
    )


def _with_profile(subscribers: DataFrame, columns: list[str]) -> DataFrame:
    """Add a `profile` struct of the preference columns. As a join key, the struct is null-safe on its fields."""
    return subscribers.withColumn("profile", struct(*columns))
