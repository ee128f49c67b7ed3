"""Exact quantiles per group, computed from a histogram so that no task holds all of a group's values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.positions import add_position_ranges

# Builds the aggregate expression for one quantile from the value column.
Quantile = Callable[[Column], Column]


def _value_at(value: Column, position: Column) -> Column:
    return F.max(
        F.when(position.between(F.col("first_position"), F.col("last_position")), value)
    )


def nearest_rank(percent: int) -> Quantile:
    """Build a quantile that selects the value at position ceil(n * percent / 100). 50 gives the lower median."""
    return lambda value: _value_at(
        value, F.expr(f"greatest((group_size * {percent} + 99) div 100, 1)")
    )


def interpolated(percent: int) -> Quantile:
    """Build a quantile that linearly interpolates the value at 0-based position (n - 1) * percent / 100."""
    scaled_position = f"(group_size - 1) * {percent}"

    def interpolate(value: Column) -> Column:
        lower = _value_at(value, F.expr(f"{scaled_position} div 100 + 1"))
        upper = _value_at(value, F.expr(f"({scaled_position} + 99) div 100 + 1"))
        return lower + (upper - lower) * F.expr(f"max({scaled_position} % 100) / 100")

    return interpolate


def histogram_quantiles(
    histogram: DataFrame, value: str, group: Sequence[str], **quantiles: Quantile
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the named quantiles.

    ``histogram`` has one row per group and value, with a ``count`` column.
    """
    return (
        add_position_ranges(histogram, value, group)
        .groupBy(*group, "group_size")
        .agg(
            *(
                quantile(F.col(value)).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )


def exact_quantiles(
    df: DataFrame, value: str, group: Sequence[str], **quantiles: Quantile
) -> DataFrame:
    """Compute ``histogram_quantiles`` from unaggregated rows, ignoring null and NaN values."""
    histogram = df.dropna(subset=[value]).groupBy(*group, value).count()
    return histogram_quantiles(histogram, value, group, **quantiles)
