"""Iterative sigma clipping for groups of any size: remove outliers until none remain.

Each pass over the data aggregates a group into narrow histogram bins (bands), whose number is bounded by the
value range. Clipping runs on the band statistics and is exact as long as every threshold falls between bands.
A group needs another pass, over its remaining values, only when a threshold falls inside a band.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    max_by,
    sort_array,
)
from pyspark.sql.types import BooleanType, DoubleType, LongType

from dwellmart.operators.arrow import replace_column
from dwellmart.operators.joins import lookup_join
from dwellmart.sources.workspace import (
    checkpoint,
    materialize,
    materialize_for_broadcast,
)

# Prevents floating-point error from clipping anything when all values are equal.
TOLERANCE = 1e-9
# Per-band count, mean, variance, min and max. Offsets from the band start keep the variance numerically stable.
_OFFSET = "sum(n * (value - start)) / sum(n)"
_VARIANCE = f"greatest(sum(n * pow(value - start, 2)) / sum(n) - pow({_OFFSET}, 2), 0)"
_BAND_SUMMARY = f"array(sum(n), start + {_OFFSET}, {_VARIANCE}, min(value), max(value))"
_PASS_RESULT = {
    "n_before": LongType(),
    "n_cuts": LongType(),
    "low": DoubleType(),
    "high": DoubleType(),
    "settled": BooleanType(),
    "n_kept": LongType(),
    "mean": DoubleType(),
}


def sigma_clip(
    df: DataFrame, key: str, value_col: str, sigmas: float, band_width: float
) -> DataFrame:
    """Return `n_rows`, `n_kept`, `n_cuts` and the `mean` of the retained values for each non-null key.

    Each iteration removes all values more than `sigmas` sample standard deviations from the mean.
    `n_cuts` counts the iterations that removed at least one value.
    """
    value_counts = df.groupBy(key, col(value_col).alias("value")).agg(
        count("*").alias("n")
    )
    pass_results = []
    while True:
        bands = (
            value_counts.withColumn(
                "start", floor(col("value") / band_width) * band_width
            )
            .groupBy(key, "start")
            .agg(expr(_BAND_SUMMARY).alias("band"))
            .groupBy(key)
            .agg(sort_array(collect_list("band")).alias("bands"))
        )
        pass_results.append(
            checkpoint(
                replace_column(
                    bands, "bands", partial(_clip_groups, sigmas), _PASS_RESULT
                )
            )
        )
        pending = pass_results[-1].filter("NOT settled").select(key, "low", "high")
        if pending.isEmpty():
            break
        inliers = lookup_join(
            value_counts, materialize_for_broadcast(pending), [key]
        ).filter("value BETWEEN low AND high")
        value_counts = materialize(inliers.select(key, "value", "n"))
    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy(key)
        .agg(
            F.max("n_before").alias("n_rows"),
            max_by("n_kept", "settled").alias("n_kept"),
            F.sum("n_cuts").alias("n_cuts"),
            max_by("mean", "settled").alias("mean"),
        )
    )


def _clip_groups(sigmas: float, groups: pa.Array) -> list[list]:
    results = [
        _clip_bands(sigmas, bands.values.flatten().to_numpy().reshape(len(bands), -1))
        for bands in groups
    ]
    return [[result[i] for result in results] for i in range(len(_PASS_RESULT))]


def _clip_bands(sigmas: float, bands: np.ndarray) -> tuple:
    """Clip one group until it converges or a threshold splits a band, and return the `_PASS_RESULT` fields."""
    n_before = int(bands[:, 0].sum())
    n_cuts = 0
    low = -np.inf
    high = np.inf
    while True:
        counts, means, variances, mins, maxs = bands.T
        n = int(counts.sum())
        mean = np.average(means, weights=counts)
        stddev = np.sqrt(counts @ (variances + (means - mean) ** 2) / max(n - 1, 1))
        max_distance = sigmas * stddev + TOLERANCE
        low = max(low, mean - max_distance)
        high = min(high, mean + max_distance)
        in_bounds = (mins >= low) & (maxs <= high)
        if in_bounds.all():
            return n_before, n_cuts, low, high, True, n, mean
        n_cuts += 1
        if not (in_bounds | (maxs < low) | (mins > high)).all():
            return n_before, n_cuts, low, high, False, None, None
        bands = bands[in_bounds]
