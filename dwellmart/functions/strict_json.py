"""Strict parsing of manually entered JSON objects using Spark's built-in parser.

By default, Spark accepts trailing text after the object and treats `"2"` like `2`. These helpers prevent both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    md5,
    regexp_replace,
    reverse,
    when,
)

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+)"'
STRING_MARKER = "#"


def parse_members(text: Column | str) -> Column:
    """Parse the top-level members of the single JSON object in `text`, for use with the functions below.

    Strings are prefixed with a marker to distinguish quoted numbers from numeric literals, and `-0` is replaced
    with `-1` so that it stays negative. The object is wrapped in an array and followed by a sentinel holding a
    hash of the text. The sentinel is parsed as the second element only if the object has no trailing content.
    """
    marked_json = regexp_replace(text, STRING_LITERAL, f'"{STRING_MARKER}$1"')
    marked_json = regexp_replace(marked_json, "-0(?![0-9])", "-1")
    wrapped_json = concat(
        lit("["), marked_json, lit(', {"end": "'), md5(text), lit('"}]')
    )
    return from_json(wrapped_json, "array<map<string, string>>", STRICT_OPTIONS)


def is_one_object(members: Column, text: Column | str) -> Column:
    """Return whether `text`, from which `members` was parsed, is exactly one valid JSON object. Never null."""
    has_sentinel = get(members, 1)["end"] == md5(text)
    return coalesce(has_sentinel & isnotnull(get(members, 0)), lit(False))


def has_member(members: Column, key: str) -> Column:
    """Return whether the object contains `key`, regardless of its value."""
    return map_contains_key(get(members, 0), STRING_MARKER + key)


def get_non_negative_int(members: Column, key: str) -> Column:
    """Return the last value for `key` if it is a digits-only number that fits in an int, otherwise null."""
    keys = map_keys(get(members, 0))
    values = map_values(get(members, 0))
    position_from_end = array_position(reverse(keys), STRING_MARKER + key).cast("int")
    value = get(reverse(values), position_from_end - 1)
    return when(value.rlike(r"\A[0-9]+\z"), value.try_cast("int"))
