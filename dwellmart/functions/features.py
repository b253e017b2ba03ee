"""Feature items of an advert: `key:value` pairs such as `Estado:Bueno`, and flags such as `Pileta`.

An item with exactly one colon is a key and a value, both trimmed. Any other is a flag named by all its text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    contains,
    get,
    isnotnull,
    lit,
    regexp_replace,
    reverse,
    substring_index,
    when,
)

from dwellmart.functions.text import trim_white_space

# Matches a whole item with exactly one colon, and captures its trimmed key.
KEY_VALUE_PATTERN = r"(?U)\A\s*+((?>[^:]*[^:\s])?+)\s*+:[^:]*+\z"
# Values that mark an amenity as absent: an empty string, "no", "false" or "0" (case-insensitive).
FALSE_VALUE_PATTERN = r"(?i)\A(no|false|0)?\z"
# Up to this many keys, filtering out the items that contain none of them is cheaper than splitting those items.
KEY_COUNT_THRESHOLD = 7


def item_key(item: Column) -> Column:
    """Return the key of a key-value pair, or the full text of a flag."""
    return when(
        contains(item, lit(":")), regexp_replace(item, KEY_VALUE_PATTERN, "$1")
    ).otherwise(item)


def item_value(item: Column, key: Column) -> Column:
    """Return the value of an item given its parsed `key`, or null for a flag."""
    return when(item != key, trim_white_space(substring_index(item, ":", -1)))


def find_first_item(items: Column, item_keys: Column, key: Column) -> Column:
    """Return the first item whose entry in the parallel array `item_keys` equals `key`, or null if there is none."""
    return get(items, array_position(item_keys, key).cast("int") - 1)


def reverse_items(items: Column | str, keys: Sequence[str] | None = None) -> Column:
    """Reverse the items so lookups find a key's last occurrence. Items that do not match `keys` may be dropped."""
    if keys and len(keys) <= KEY_COUNT_THRESHOLD:
        items = F.filter(
            items, lambda item: reduce(or_, [contains(item, lit(key)) for key in keys])
        )
    return reverse(items)


def is_offered(item: Column, value: Column) -> Column:
    """Return whether an amenity's item is a flag or has a value not matching `FALSE_VALUE_PATTERN`. Never null."""
    return coalesce(~value.rlike(FALSE_VALUE_PATTERN), isnotnull(item))
