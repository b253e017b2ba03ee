"""Monthly rent index adjusted for changes in the mix of listed properties."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, ln, struct

from dwellmart.market.rentals import MIN_PLAUSIBLE_RENT, peso_rents_per_m2
from dwellmart.sources.inputs import read_table
from dwellmart.sources.workspace import create_small_dataframe


def mix_adjusted_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a mix-adjusted monthly index of peso rent per square metre (first month = 100).

    Log rents are fitted by least squares with segment (zone and room count) and month fixed effects. Spark
    absorbs the segment effects, regardless of their cardinality, leaving one linear equation per month to
    solve. The index is null for months not connected to the first through a chain of shared segments.
    """
    rents = peso_rents_per_m2(read_table(spark, data_dir, "listing_history")).filter(
        f"price_amt >= {MIN_PLAUSIBLE_RENT} AND room_qty IS NOT NULL"
    )
    terms = build_normal_equations(rents).collect()
    months = sorted({term.month for term in terms})
    month_to_idx = {month: idx for idx, month in enumerate(months)}
    n_rows = np.zeros(len(months), np.int64)
    residuals = np.zeros(len(months))
    overlap = np.zeros((len(months), len(months)))
    for term in terms:
        overlap[month_to_idx[term.month], month_to_idx[term.other_month]] = term.overlap
        if term.month == term.other_month:
            n_rows[month_to_idx[term.month]], residuals[month_to_idx[term.month]] = (
                term.n_rows,
                term.residual,
            )
    rent_index = 100 * np.exp(solve_month_effects(np.diag(n_rows) - overlap, residuals))
    rows = [
        (month, n, None if np.isnan(value) else value)
        for month, n, value in zip(months, n_rows, rent_index)
    ]
    return create_small_dataframe(
        spark, rows, "month_start date, n_rows bigint, rent_index double"
    )


def build_normal_equations(rents: DataFrame) -> DataFrame:
    """Return the terms of the normal equations, one row per pair of months that share a segment.

    `overlap` is the weight of the shared segments. On the diagonal (`month == other_month`), `n_rows` is the
    month's row count and `residual` is the sum of its log rents' deviations from their segment means.
    """
    segment_months = rents.groupBy(
        "address_zone", "room_qty", col("month_start").alias("month")
    ).agg(count("*").alias("n"), F.sum(ln("per_m2")).alias("total"))
    segments = segment_months.groupBy("address_zone", "room_qty").agg(
        F.sum("n").alias("size"),
        expr("sum(total) / sum(n) AS mean"),
        collect_list(struct("month", "n", "total")).alias("months"),
    )
    return (
        segments.withColumn("own", explode("months"))
        .withColumn("other", explode("months"))
        .groupBy(
            col("own.month").alias("month"), col("other.month").alias("other_month")
        )
        .agg(
            expr("sum(own.n / size * other.n) AS overlap"),
            expr("sum(own.n) AS n_rows"),
            expr("sum(own.total - own.n * mean) AS residual"),
        )
    )


def solve_month_effects(matrix: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve for the month effects with the first month fixed at 0. Months not connected to it get NaN."""
    effects = np.full(len(residuals), np.nan)
    is_connected = np.arange(len(residuals)) == 0
    for _ in residuals:
        is_connected |= (matrix[is_connected] != 0).any(axis=0)
    free_indices = np.flatnonzero(is_connected)[1:]
    effects[:1] = 0.0
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], residuals[free_indices]
    )
    return effects
