"""Rewrite a `value >= minimum` join as an equi-join, so that non-matching pairs are never generated.

Minimums are mapped to discrete steps. The steps at or below a value form a prefix range, which decomposes
into aligned power-of-two blocks, one per set bit of its length: 0..5 becomes 0..3 and 4..5. A value is exploded
to one row per block of its range, and a minimum to one row per block containing its step. The two share exactly
one block if the value is at or above that step, and none otherwise (Fenwick, 1994).

A null minimum matches every value; a null value matches only null minimums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


@dataclass(frozen=True)
class Threshold:
    """The predicate `value >= minimum` on two integer columns, discretized into steps from `lowest` to `highest`.

    A minimum that is not exactly on a step is rounded down. A shared block then only indicates a candidate
    match, which must be checked with `condition`. Limiting the number of steps bounds the fan-out per value
    or minimum, regardless of the data.
    """

    value: str
    minimum: str
    lowest: int
    highest: int
    step_size: int = 1

    @property
    def block(self) -> str:
        """The name of the join key column, which identifies a block by its exclusive upper bound."""
        return f"{self.value}_block"

    @property
    def condition(self) -> str:
        """The exact predicate, as a SQL expression."""
        return f"({self.minimum} IS NULL OR {self.value} >= {self.minimum})"

    def expand_value(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per block of its value's prefix range."""
        return self._expand(df, f"{self._step(self.value)} + 1", digit=1)

    def expand_minimum(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per block containing its minimum's step."""
        return self._expand(df, self._step(self.minimum), digit=0)

    def _step(self, column: str) -> str:
        """Return SQL for the step index of `column`. `lowest` maps to 1; nulls and lower values map to 0."""
        step_expr = f"(least(bigint({column}), {self.highest}) - ({self.lowest})) DIV {self.step_size} + 1"
        return f"if({column} >= {self.lowest}, {step_expr}, 0)"

    def _expand(self, df: DataFrame, step_expr: str, digit: int) -> DataFrame:
        n_steps = (self.highest - self.lowest) // self.step_size + 2
        block_exprs = [
            f"if(bit_get(_step, {level}) = {digit}, shiftleft(shiftright(_step, {level}) | 1, {level}), NULL)"
            for level in range(n_steps.bit_length())
        ]
        return (
            df.selectExpr("*", f"{step_expr} AS _step")
            .selectExpr(
                *df.columns, f"explode(array({', '.join(block_exprs)})) AS {self.block}"
            )
            .filter(f"{self.block} IS NOT NULL")
        )


def exact_thresholds(
    minimums_df: DataFrame, minimum_columns: Mapping[str, str]
) -> list[Threshold]:
    """Build a threshold for each value column in `minimum_columns`, with a step for every minimum in `minimums_df`."""
    bounds = minimums_df.agg(
        *[struct(F.min(name), F.max(name)) for name in minimum_columns.values()]
    ).first()
    return [
        Threshold(value_column, minimum_column, lowest or 0, highest or 0)
        for (value_column, minimum_column), (lowest, highest) in zip(
            minimum_columns.items(), bounds
        )
    ]


def expand_values(df: DataFrame, thresholds: Sequence[Threshold]) -> DataFrame:
    """Explode each row into one row per combination of its values' blocks."""
    for threshold in thresholds:
        df = threshold.expand_value(df)
    return df


def expand_minimums(df: DataFrame, thresholds: Sequence[Threshold]) -> DataFrame:
    """Explode each row into one row per combination of its minimums' blocks."""
    for threshold in thresholds:
        df = threshold.expand_minimum(df)
    return df


def block_columns(thresholds: Sequence[Threshold]) -> list[str]:
    """Return the join keys between expanded values and expanded minimums."""
    return [threshold.block for threshold in thresholds]
