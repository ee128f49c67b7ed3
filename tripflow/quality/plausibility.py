"""Outlier detection and imputation based on per-route statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numbers import is_finite
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.quantiles import (
    exact_quantiles,
    histogram_quantiles,
    nearest_rank,
)
from tripflow.schema import DESTINATION, ORIGIN, ROUTE, TRIP_KEY
from tripflow.scratch import materialize


def route_outliers(
    trips: DataFrame, min_trips: int = 8, fence: float = 3.0
) -> DataFrame:
    """Find clean trips whose duration is more than ``fence`` interquartile ranges outside their route's quartiles."""
    durations = trips.dropna(subset=ROUTE).select(*TRIP_KEY, "trip_duration")
    quartiles = exact_quantiles(
        durations, "trip_duration", ROUTE, q1=nearest_rank(25), q3=nearest_rank(75)
    )
    eligible_routes = materialize(quartiles.where(F.col("group_size") >= min_trips))
    duration = F.col("trip_duration")
    margin = F.expr("q3 - q1") * fence
    side = F.when(duration > F.col("q3") + margin, "high").when(
        duration < F.col("q1") - margin, "low"
    )
    return (
        durations.join(broadcast_if_small(eligible_routes), list(ROUTE))
        .select(
            *durations.columns,
            F.col("group_size").alias("route_trips"),
            "q1",
            "q3",
            side.alias("side"),
        )
        .where("side IS NOT NULL")
    )


def impute_distances(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each raw row lacking a positive distance, with the lower median distance of comparable clean trips.

    ``basis`` is the first fallback level that has donor trips: the same ``route``, the same ``pickup``
    location, then all trips ``overall``.
    """
    distance_col = "trip_distance"
    histogram = (
        trips.where(is_finite(distance_col))
        .groupBy(*ROUTE, distance_col)
        .count()
        .groupingSets(
            [(*ROUTE, distance_col), (ORIGIN, distance_col), (distance_col,)],
            *ROUTE,
            distance_col,
        )
        .agg(
            F.expr(f"grouping({ORIGIN}) + grouping({DESTINATION}) AS ends_ignored"),
            F.sum("count").alias("count"),
        )
    )
    medians = materialize(
        histogram_quantiles(
            histogram, distance_col, ["ends_ignored", *ROUTE], median=nearest_rank(50)
        )
    )

    def select_medians(basis: str, *join_keys: str) -> DataFrame:
        estimate_sql = f"struct(median AS imputed_distance, '{basis}' AS basis, group_size AS donor_trips) AS {basis}"
        return medians.where(
            F.col("ends_ignored") == len(ROUTE) - len(join_keys)
        ).selectExpr(*join_keys, estimate_sql)

    rows_to_impute = raw.where("trip_distance IS NULL OR trip_distance <= 0").select(
        *TRIP_KEY, "trip_distance"
    )
    return (
        rows_to_impute.join(
            broadcast_if_small(select_medians("route", *ROUTE)), list(ROUTE), "left"
        )
        .join(broadcast_if_small(select_medians("pickup", ORIGIN)), ORIGIN, "left")
        .withColumn(
            "chosen", F.coalesce("route", "pickup", select_medians("overall").scalar())
        )
        .select(*rows_to_impute.columns, "chosen.*")
    )
