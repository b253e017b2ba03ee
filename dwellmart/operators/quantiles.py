"""Exact quantiles for groups of any size.

The input is scanned once to build per-group value counts. Spark's `percentile` holds these in one task's memory, so
it is used only for low-cardinality groups. Other groups are counted in narrow logarithmic bins (bands). Cumulative
counts identify the bands containing the target ranks, and only the distinct values in those bands are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, percentile

from dwellmart.operators.joins import lookup_join
from dwellmart.sources.workspace import materialize

# Bands per factor of e: the values in a band differ by less than 0.2%.
BANDS = 512
SMALL_GROUP_VALUES = 5_000
MEDIAN = {"median": 0.5}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float] = MEDIAN,
    weight: str = "1",
) -> DataFrame:
    """Return each group's count `n` of positive values and one quantile column per entry in `fractions`.

    A quantile is the value at position `fraction * (n - 1)` of the sorted values, interpolated linearly.
    Keys must not be null. Null and non-positive values are ignored. Each row is counted `weight` times.
    """
    values = df.selectExpr(
        *keys, f"double({value_col}) AS value", f"{weight} AS copies"
    ).filter("value > 0")
    tallies = materialize(
        values.groupBy(*keys, "value").agg(F.sum("copies").alias("copies"))
    )
    groups = tallies.groupBy(*keys).agg(
        (count("*") > SMALL_GROUP_VALUES).alias("is_large")
    )
    any_large, all_large = groups.agg(bool_or("is_large"), bool_and("is_large")).first()
    if all_large or not any_large:
        return (_banded_quantiles if all_large else _small_group_quantiles)(
            tallies, keys, fractions
        )
    large_keys = materialize(groups.filter("is_large").select(*keys))
    small_df = _small_group_quantiles(
        lookup_join(tallies, large_keys, keys, "left_anti"), keys, fractions
    )
    return small_df.unionByName(
        _banded_quantiles(
            lookup_join(tallies, large_keys, keys, "left_semi"), keys, fractions
        )
    )


def _banded_quantiles(
    tallies: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    ranks = {name: f"({fraction}D * (n - 1))" for name, fraction in fractions.items()}
    tallies = tallies.withColumn("band", expr(f"floor(ln(value) * {BANDS})"))
    by_group = Window.partitionBy(*keys)
    target_bands = (
        tallies.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "n": F.sum("size").over(by_group),
                "band_end": F.sum("size").over(by_group.orderBy("band")),
            }
        )
        .filter(
            " OR ".join(
                f"floor({rank}) < band_end AND ceil({rank}) >= band_end - size"
                for rank in ranks.values()
            )
        )
    )
    by_band = Window.partitionBy(*keys, "band").orderBy("value")
    ranked = (
        tallies.join(target_bands, [*keys, "band"])
        .withColumn("through", F.sum("copies").over(by_band))
        .withColumn("below", expr("band_end - size + through - copies"))
    )
    quantiles = []
    for name, rank in ranks.items():
        lower, upper = (
            f"max(if(below <= {round_fn}({rank}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        quantiles.append(
            expr(f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower}) AS {name}")
        )
    return ranked.groupBy(*keys, "n").agg(*quantiles)


def _small_group_quantiles(
    tallies: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    percentiles = percentile("value", list(fractions.values()), col("copies"))
    return tallies.groupBy(*keys).agg(
        F.sum("copies").alias("n"),
        *[percentiles[i].alias(name) for i, name in enumerate(fractions)],
    )
