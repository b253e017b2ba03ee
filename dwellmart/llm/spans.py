"""Sets of positions in a document, represented as sorted arrays of half-open spans `struct<start, end>`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    explode,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [`start`, `end`)."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge adjacent or overlapping ones. No span may be fully contained in another."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        first_spans = F.filter(
            sorted_spans,
            lambda current, idx: has_gap(get(sorted_spans, idx - 1), current),
        )
        last_spans = F.filter(
            sorted_spans,
            lambda current, idx: has_gap(current, get(sorted_spans, idx + 1)),
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["end"]),
        )

    return evaluate_once(sort_array(spans), merge_sorted)


def gaps(spans: Column, length: Column) -> Column:
    """Return the complement of the sorted spans within [0, `length`). Null `spans` is treated as empty."""

    def find_gaps(non_null_spans: Column) -> Column:
        starts = array_prepend(non_null_spans["end"], 0)
        ends = array_append(non_null_spans["start"], length.cast("int"))
        return F.filter(
            zip_with(starts, ends, span), lambda gap: gap["start"] < gap["end"]
        )

    return evaluate_once(coalesce(spans, array().cast(SPANS_TYPE)), find_gaps)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if lambdas in `func` reference it per element."""
    return transform(array(value), lambda x: func(x))[0]


def settled(value: Column) -> Column:
    """Prevent the optimizer from inlining `value`, since Spark fails on nested lambdas in a Python UDF's arguments."""
    return explode(array(value))
