"""Numeric expressions that handle the NaN and infinite values found in meter data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column


def is_finite(col: ColumnOrName) -> Column:
    """Return whether the value is finite, or null for null. NaN gives false because Spark orders it above infinity."""
    return F.abs(col) < float("inf")


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    col = as_column(col)
    return F.when(is_finite(col), col)


def finite_sum(col: ColumnOrName) -> Column:
    """Return the sum of the finite values, or null if there are none."""
    return F.sum(finite_or_null(col))


def finite_mean(col: ColumnOrName) -> Column:
    """Return the mean of the finite values, or null if there are none."""
    return F.avg(finite_or_null(col))


def round_to_hundredths(col: ColumnOrName) -> Column:
    """Round like ``round(col, 2)``, avoiding its BigDecimal allocation except for near ties and large values."""
    scaled = as_column(col) * 100
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled) < 1e9) & (F.abs(scaled - rounded) < 0.499)
    return F.when(use_fast_path, rounded / 100 + 0.0).otherwise(F.round(col, 2))


def null_as_zero(col: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(col, F.lit(0))
