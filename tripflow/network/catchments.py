"""Catchment areas: connected components of the graph linking each location to its most frequent destination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schema import DESTINATION, ORIGIN, ROUTE
from tripflow.scratch import materialize


def top_destinations(trips: DataFrame) -> DataFrame:
    """Return each location's most frequent destination, excluding self-loops; null if it only has arrivals."""
    routes = trips.where(F.col(ORIGIN) != F.col(DESTINATION)).groupBy(*ROUTE).count()
    endpoints = routes.select("*", F.explode(F.array(*ROUTE)).alias("LocationID"))
    top_destination_sql = f"min(if(LocationID = {ORIGIN}, struct(-count, {DESTINATION}), NULL)).{DESTINATION}"
    return endpoints.groupBy("LocationID").agg(
        F.expr(top_destination_sql).alias("top_destination")
    )


def catchments(trips: DataFrame) -> DataFrame:
    """Return each location's top destination, catchment id (the minimum location id) and catchment size.

    Each location has at most one outgoing edge, so all walks within a catchment end in the same
    cycle. Pointer jumping doubles the length of each walk until it has traversed that cycle,
    which takes a logarithmic number of iterations even for long chains.
    """
    edges = materialize(top_destinations(trips))
    walks = edges.selectExpr(
        "LocationID",
        "ifnull(top_destination, LocationID) AS reached",
        "LocationID AS least_seen",
    )

    def extend_walks(walks: DataFrame) -> DataFrame:
        return walks.join(
            walks.toDF("reached", "reached_next", "least_next"), "reached"
        )

    for _ in range(edges.count().bit_length()):
        doubled_walks = extend_walks(walks).selectExpr(
            "LocationID",
            "reached_next AS reached",
            "least(least_seen, least_next) AS least_seen",
        )
        walks = materialize(doubled_walks)

    cycles = extend_walks(walks).selectExpr("LocationID", "least_next AS cycle")
    components = cycles.groupBy("cycle").agg(
        F.min("LocationID").alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    return edges.join(cycles.join(components, "cycle").drop("cycle"), "LocationID")
