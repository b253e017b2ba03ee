"""Parse counts, areas and monetary amounts from trimmed text. Invalid input returns null instead of raising."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    transform,
    when,
)

from dwellmart.functions.text import trim_white_space

# The site uses a dot as the thousands separator and a comma as the decimal separator.
COUNT_PATTERN = r"\A[+-]?[0-9]+\z"
AREA_PATTERN = r"(?U)\A([0-9,.]+)\s*(\S+)"
MONEY_PATTERN = r"\A([^0-9]+)([0-9]+(?:[,.][0-9]+)?)"
FULL_MONEY_PATTERN = r"\A([^0-9]+)([0-9]+(?:\.[0-9]{3}|,[0-9]{3}(?![0-9]))*+)"
PESO_SIGN, PESO_CODE = "$", "ARS"


def parse_count(text: Column) -> Column:
    """Parse an optionally signed integer, returning null if it is invalid or overflows an int."""
    return _evaluate_once(
        text, lambda text: when(text.rlike(COUNT_PATTERN), text.try_cast("int"))
    )


def parse_area(text: Column) -> Column:
    """Parse an area into a struct of integer `amount` and `unit`: `1.234,50 m2` gives 1234 and `m2`.

    A unit is required, so the last digit of a bare number is parsed as the unit (`45` gives 4 and `5`). This is
    consistent with the existing history rows.
    """

    def parse_integer_part(number: Column) -> Column:
        digits = concat(lit("0"), substring_index(number, ",", 1))
        return when(
            number.rlike(r"\A(?=,?[0-9])[0-9]*+,?[0-9]*+\z"), digits.try_cast("int")
        )

    def parse_measure(text: Column) -> Column:
        amount = _evaluate_once(
            replace(regexp_extract(text, AREA_PATTERN, 1), lit(".")), parse_integer_part
        )
        return _measure(amount, regexp_extract(text, AREA_PATTERN, 2))

    return _evaluate_once(text, parse_measure)


def parse_money(text: Column, full_amounts: bool = False) -> Column:
    """Parse a monetary value into a struct of `amount` and currency `unit`: `$ 150.000` gives 150000 and `ARS`.

    For consistency with the existing history rows, every `$` becomes `ARS` (so `U$S` gives `UARSS`), and only the
    first two digit groups are concatenated (so `$ 1.200.000` gives 1200). With `full_amounts`, all thousands
    groups are parsed, including comma-separated ones, and the cents are dropped.
    """
    pattern = FULL_MONEY_PATTERN if full_amounts else MONEY_PATTERN

    def parse_measure(text: Column) -> Column:
        digits = replace(replace(regexp_extract(text, pattern, 2), lit(".")), lit(","))
        amount = _evaluate_once(
            digits, lambda digits: when(digits != "", digits.try_cast("bigint"))
        )
        currency = trim_white_space(regexp_extract(text, pattern, 1))
        return _measure(amount, replace(currency, lit(PESO_SIGN), lit(PESO_CODE)))

    return _evaluate_once(text, parse_measure)


def _measure(amount: Column, unit: Column) -> Column:
    return _evaluate_once(
        amount,
        lambda value: when(
            isnotnull(value), struct(value.alias("amount"), unit.alias("unit"))
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it.

    This also excludes the parsers from whole-stage code generation, where a dozen of them produce a method
    too large for the JVM to compile.
    """
    return get(transform(array(value), func), 0)
