"""Search preferences: a subscriber's minimum bathrooms, bedrooms and covered area."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from dwellmart.operators.thresholds import Threshold


class Criterion(NamedTuple):
    """A minimum-value criterion with its history column, JSON settings key, subscriber column and digest label."""

    name: str
    column: str
    setting: str
    subscriber_column: str
    label: str


CRITERIA = (
    Criterion("baths", "baths_qty", "MIN_BATHS", "min_baths", "Bathrooms"),
    Criterion("dorms", "dorms_qty", "MIN_DORMS", "min_dorms", "Bedrooms"),
    Criterion(
        "area",
        "area_built",
        "MIN_SUP_M2",
        "min_sup_m2",
        "Covered area in square metres",
    ),
)
# Maps each history column to the subscriber column that holds its minimum.
SUBSCRIBER_MINIMUMS = {
    criterion.column: criterion.subscriber_column for criterion in CRITERIA
}
# Bucket ranges for joining listings to subscribers. Other minimums still work, but the join is less selective.
ROOM_THRESHOLDS = (
    Threshold("baths_qty", "min_baths", 1, 6),
    Threshold("dorms_qty", "min_dorms", 1, 6),
)
AREA_THRESHOLD = Threshold("area_built", "min_sup_m2", 25, 150, step_size=25)
DEFAULT_PREFERENCES = '{"MIN_BATHS": 2, "MIN_DORMS": 2, "MIN_SUP_M2": 100}'


def minimums_from_json(text: str) -> dict[str, int]:
    """Parse a JSON object into minimums keyed by history column. Each criterion requires a non-negative integer."""
    settings = json.loads(text)
    minimums = {}
    for criterion in CRITERIA:
        value = settings.get(criterion.setting) if isinstance(settings, dict) else None
        if type(value) is not int or value < 0:
            raise ValueError(
                f"the preferences need {criterion.setting} as a whole number of 0 or more"
            )
        minimums[criterion.column] = value
    return minimums


DEFAULT_MINIMUMS = minimums_from_json(DEFAULT_PREFERENCES)


def meets_minimums(minimums: Mapping[str, int]) -> Column:
    """Return a predicate requiring each named column to be at least its minimum. Null values do not pass."""
    return reduce(
        and_, [col(name) >= minimum for name, minimum in minimums.items()], lit(True)
    )
