"""All-pairs shortest travel times over routes with enough observed trips."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.quantiles import exact_quantiles, nearest_rank
from tripflow.schema import DESTINATION, ORIGIN, ROUTE
from tripflow.scratch import materialize


def route_minutes(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the lower median ``minutes`` of each route with at least ``min_trips`` trips, excluding self-loops."""
    inter_zone_trips = trips.where(F.col(ORIGIN) != F.col(DESTINATION))
    medians = exact_quantiles(
        inter_zone_trips, "trip_duration", ROUTE, minutes=nearest_rank(50)
    )
    return medians.where(F.col("group_size") >= min_trips).drop("group_size")


def fastest_paths(edges: DataFrame) -> DataFrame:
    """Find the shortest travel time for each reachable pair of distinct locations, breaking ties by fewest legs.

    Runs Bellman-Ford from all origins at once. Iteration k extends only the best paths with exactly
    k legs, since all other paths have already been extended.
    """
    edges = materialize(edges)
    next_legs = edges.selectExpr(
        f"{ORIGIN} AS via", DESTINATION, "minutes AS leg_minutes"
    )
    best_paths = edges.withColumn("legs", F.lit(1))
    n_partitions = edges.sparkSession.sparkContext.defaultParallelism
    for n_legs in count(1):
        frontier = best_paths.where(F.col("legs") == n_legs)
        if frontier.isEmpty():
            break
        # A small frontier fans out into many candidates, so repartition before the join.
        candidates = (
            frontier.repartition(n_partitions, ORIGIN)
            .withColumnRenamed(DESTINATION, "via")
            .join(next_legs, "via")
            .where(F.col(ORIGIN) != F.col(DESTINATION))
            .groupBy(*ROUTE)
            .agg(F.expr("min(minutes + leg_minutes) AS candidate"))
        )
        is_faster = "minutes IS NULL OR candidate < minutes"
        best_paths = materialize(
            best_paths.join(candidates, list(ROUTE), "full").selectExpr(
                *ROUTE,
                "least(minutes, candidate) AS minutes",
                f"if({is_faster}, {n_legs + 1}, legs) AS legs",
            )
        )
    direct_routes = edges.withColumnRenamed("minutes", "direct_minutes")
    return best_paths.withColumnRenamed("minutes", "path_minutes").join(
        direct_routes, list(ROUTE), "left"
    )


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest travel times over routes with at least ``min_trips`` trips."""
    return fastest_paths(route_minutes(trips, min_trips))
