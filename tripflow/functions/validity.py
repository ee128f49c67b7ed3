"""Validation predicates that route a trip to the clean table, to quarantine or to neither.

A null measure is neither positive nor a violation, so quarantine is not the complement of the clean
table. NaN passes validation because Spark orders it above every number.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.features import trip_seconds
from tripflow.schema import MEASURES

# The shortest duration that rounds to one minute.
MIN_TRIP_SECONDS = 30


def all_positive(measures: Sequence[str] = MEASURES) -> Column:
    """Return whether every measure is positive. Supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"`{measure}` > 0" for measure in measures))


def any_non_positive(measures: Sequence[str] = MEASURES) -> Column:
    """Return whether any measure is zero or negative, which routes the trip to quarantine."""
    return F.expr(" OR ".join(f"`{measure}` <= 0" for measure in measures))


def any_missing(measures: Sequence[str] = MEASURES) -> Column:
    """Return whether any measure is null."""
    return F.expr(" OR ".join(f"`{measure}` IS NULL" for measure in measures))


def meets_min_duration() -> Column:
    """Return whether the duration rounds to at least one minute."""
    return trip_seconds() >= MIN_TRIP_SECONDS


def is_valid(measures: Sequence[str] = MEASURES) -> Column:
    """Return whether a trip qualifies for the clean table. Requires decoded timestamps."""
    return all_positive(measures) & meets_min_duration()
