"""Proportional allocation of trips with an unknown origin or destination to candidate routes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.network.iteration import converge
from tripflow.operators.joins import look_up_zone
from tripflow.schema import DESTINATION, ORIGIN, ROUTE
from tripflow.scratch import materialize

# Location ids that the zone lookup lists as "unknown".
UNKNOWN_LOCATIONS = (264, 265)


def _known_routes(
    trips: DataFrame, zones: DataFrame, unknown_ids: Sequence[int]
) -> DataFrame:
    """Count each fully known route's trips, and the trips that share one endpoint and are missing the other."""
    known_zones = zones.where(~F.col("LocationID").isin(list(unknown_ids)))
    routes = look_up_zone(
        trips.groupBy(*ROUTE).count(), known_zones, ORIGIN, origin="LocationID"
    )
    routes = look_up_zone(routes, known_zones, DESTINATION, destination="LocationID")
    # After this aggregation, each window partition has at most one row per zone.
    return (
        routes.groupBy("origin", "destination")
        .agg(F.sum("count").alias("observed"))
        .selectExpr(
            "*",
            "sum(if(destination IS NULL, observed, 0)) OVER (PARTITION BY origin) AS open_ended",
            "sum(if(origin IS NULL, observed, 0)) OVER (PARTITION BY destination) AS open_started",
        )
        .dropna()
    )


def _allocation_step(routes: DataFrame) -> DataFrame:
    def allocate(unallocated: str, weight: str, endpoint: str) -> str:
        return (
            f"{unallocated} * ({weight}) / sum({weight}) OVER (PARTITION BY {endpoint})"
        )

    return (
        routes.withColumn("before", F.expr("from_origin + from_destination"))
        .withColumn(
            "from_origin",
            F.expr(allocate("open_ended", "observed + from_destination", "origin")),
        )
        .withColumn(
            "from_destination",
            F.expr(allocate("open_started", "observed + from_origin", "destination")),
        )
    )


def _allocation_residual(routes: DataFrame) -> DataFrame:
    return routes.selectExpr(
        "max(abs(from_origin + from_destination - before) / (observed + before))"
    )


def allocate_unknown(
    trips: DataFrame,
    zones: DataFrame,
    unknown_ids: Sequence[int] = UNKNOWN_LOCATIONS,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Return observed and estimated trips per route, allocating trips with one unknown endpoint proportionally.

    Allocating an origin's unknown-destination trips in proportion to the estimates is equivalent to using
    the estimates without those trips. The algorithm therefore alternates between origins and destinations,
    solving each exactly, which converges much faster than plain expectation-maximization.
    """
    routes = materialize(_known_routes(trips, zones, unknown_ids)).selectExpr(
        "*", "0d AS from_origin", "0d AS from_destination"
    )
    return converge(
        routes, _allocation_step, _allocation_residual, tolerance, steps_per_check=4
    ).selectExpr(
        f"int(origin) AS {ORIGIN}",
        f"int(destination) AS {DESTINATION}",
        "observed AS observed_trips",
        "observed + from_origin + from_destination AS estimated_trips",
    )
