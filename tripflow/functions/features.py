"""Per-trip features that require decoded timestamps. Flags are false, never null, for missing input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column
from tripflow.functions.numbers import round_to_hundredths
from tripflow.functions.times import hour_of, seconds_between, weekday_of
from tripflow.schema import DESTINATION, DROPOFF, ORIGIN, PICKUP

INTRA_ZONE = "IntraZone"
INTER_ZONE = "InterZone"


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def trip_type(origin: ColumnOrName, destination: ColumnOrName) -> Column:
    """Return ``IntraZone`` if origin and destination are non-null and equal, otherwise ``InterZone``."""
    return F.when(as_column(origin) == as_column(destination), INTRA_ZONE).otherwise(
        INTER_ZONE
    )


def starts_or_ends_at(location_ids: Sequence[int]) -> Column:
    """Return whether the trip starts or ends at one of the given locations."""
    return null_as_false(
        F.col(ORIGIN).isin(*location_ids) | F.col(DESTINATION).isin(*location_ids)
    )


def starts_in_hours(hours: Sequence[int]) -> Column:
    """Return whether the pickup falls in one of the given hours of the day."""
    return null_as_false(hour_of(PICKUP).isin(*hours))


def starts_on_weekdays(weekdays: Sequence[int]) -> Column:
    """Return whether the pickup falls on one of the given days of the week (1 is Sunday)."""
    return null_as_false(weekday_of(PICKUP).isin(*weekdays))


def is_zero_distance() -> Column:
    """Return whether the recorded trip distance is exactly zero."""
    return F.col("trip_distance").eqNullSafe(0)


def trip_seconds() -> Column:
    """Return the duration from pickup to dropoff in seconds."""
    return seconds_between(PICKUP, DROPOFF)


def trip_minutes() -> Column:
    """Return the duration in whole minutes as a double, rounding half away from zero."""
    seconds = trip_seconds()
    # Round with an integer cast, since Spark's round() allocates a BigDecimal for every row.
    return ((seconds + F.signum(seconds) * 30) / 60).cast("bigint").cast("double")


def miles_per_hour(miles: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Return the speed in mph rounded to two decimals, or null if the duration is zero."""
    return round_to_hundredths(F.try_divide(miles, as_column(minutes) / 60))
