"""Column profiling: exact null and distinct counts for every column of a table in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, length, lit, when
from pyspark.sql.types import StringType

from dwellmart.operators.sizing import repartition_if_small


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: 1-based `ordinal`, `n_rows`, `n_null`, `n_distinct` and, for strings, `max_length`.

    Counts are partially aggregated by column and value before the shuffle, so a skewed value costs one row per task.
    An empty table yields counts of 0.
    """
    string_casts = ", ".join(f"string(`{name}`)" for name in df.columns)
    value_counts = (
        repartition_if_small(df)
        .selectExpr(f"posexplode(array({string_casts})) AS (place, value)")
        .groupBy("place", "value")
        .agg(count("*").alias("n"))
        .select("place", length("value").alias("length"), "n")
    )
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS place", "int(NULL) AS length", "0L AS n"
    )
    string_col_indices = [
        i for i, field in enumerate(df.schema) if isinstance(field.dataType, StringType)
    ]
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("place")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("sum(if(length IS NULL, n, 0)) AS n_null"),
            count("length").alias("n_distinct"),
            F.max("length").alias("max_length"),
        )
        .select(
            get(lit(df.columns), "place").alias("column_name"),
            (col("place") + 1).alias("ordinal"),
            "n_rows",
            "n_null",
            "n_distinct",
            when(col("place").isin(string_col_indices), col("max_length")).alias(
                "max_length"
            ),
        )
    )
