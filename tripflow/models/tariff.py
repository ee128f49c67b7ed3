"""Estimation of each vendor's meter tariff from its trip fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.codes import STANDARD_RATE
from tripflow.schema import MONTH, VENDOR

# Distance and duration are treated as collinear when 1 - r**2 is within floating-point error of zero.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(
    trips: DataFrame,
    max_miles: float = 100,
    max_minutes: float = 180,
    max_fare: float = 1000,
    min_trips: int = 30,
) -> DataFrame:
    """Fit fare = base + per_mile * miles + per_minute * minutes by least squares, per monthly file and vendor.

    Only standard-rate trips within the limits are used. The fit is solved in closed form from means and
    covariances, which Spark aggregates in one pass. It is null where there is no unique solution.
    """
    metered_trips = trips.where(
        (F.col("RatecodeID") == STANDARD_RATE)
        & F.isnotnull(VENDOR)
        & (F.col("trip_distance") <= max_miles)
        & (F.col("trip_duration") <= max_minutes)
        & (F.col("fare_amount") <= max_fare)
    ).selectExpr(
        MONTH, VENDOR, "trip_distance AS d", "trip_duration AS t", "fare_amount AS f"
    )
    moments = metered_trips.groupBy(MONTH, VENDOR).agg(
        F.count("*").alias("trips"),
        *(F.avg(name).alias(f"mean_{name}") for name in "dtf"),
        *(
            F.covar_pop(*pair).alias(pair)
            for pair in ("dd", "dt", "df", "tt", "tf", "ff")
        ),
    )
    return (
        moments.where(F.col("trips") >= min_trips)
        .selectExpr(
            "*",
            f"if(dd * tt - dt * dt > {_COLLINEARITY_TOLERANCE} * dd * tt, dd * tt - dt * dt, NULL) AS determinant",
        )
        .selectExpr(
            "*",
            "(df * tt - tf * dt) / determinant AS per_mile",
            "(tf * dd - df * dt) / determinant AS per_minute",
        )
        .selectExpr(
            MONTH,
            VENDOR,
            "trips",
            "mean_f - per_mile * mean_d - per_minute * mean_t AS base_fare",
            "per_mile",
            "per_minute",
            "sqrt(abs(ff - per_mile * df - per_minute * tf)) AS rmse",
        )
    )
