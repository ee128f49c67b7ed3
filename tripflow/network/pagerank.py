"""PageRank of locations: the stationary distribution of a random walk over the observed trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.network.iteration import converge
from tripflow.operators.reshaping import explode_variants
from tripflow.schema import DESTINATION, ORIGIN, ROUTE
from tripflow.scratch import materialize
from tripflow.session import literal_table

# A virtual node whose id cannot collide with any location id.
_TELEPORT_NODE_ID = 2**32


def _build_transitions(
    routes: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) from each ``node`` to each ``target``.

    Teleportation goes through a virtual node, which needs two rows per node instead of one per
    node pair. Dropping the virtual node and renormalizing the scores gives the exact PageRank.
    """
    route_edges = routes.join(nodes, F.col(ORIGIN) == F.col("node")).selectExpr(
        "node", DESTINATION, f"{damping}d * count / out_trips"
    )
    to_teleport = nodes.select(
        "node",
        F.lit(_TELEPORT_NODE_ID),
        F.when(F.col("out_trips") > 0, 1 - damping).otherwise(1.0),
    )
    from_teleport = nodes.select(
        F.lit(_TELEPORT_NODE_ID), "node", damping / nodes.agg(F.count("*")).scalar()
    )
    schema = {"node": "bigint", "target": "bigint", "chance": "double"}
    self_loop = literal_table(
        routes.sparkSession,
        [(_TELEPORT_NODE_ID, _TELEPORT_NODE_ID, 1 - damping)],
        schema,
    )
    return self_loop.union(route_edges).union(to_teleport).union(from_teleport)


def pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each location's trip-weighted PageRank. Dangling nodes distribute their score uniformly."""
    routes = materialize(trips.dropna(subset=ROUTE).groupBy(*ROUTE).count())
    zero = F.lit(0)
    endpoints = explode_variants(
        routes,
        [],
        [
            {"node": ORIGIN, "out": "count", "in": zero},
            {"node": DESTINATION, "out": zero, "in": "count"},
        ],
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("out").alias("out_trips"), F.sum("in").alias("in_trips")
        )
    )
    transitions = materialize(
        _build_transitions(routes, nodes, damping).hint("rebalance")
    )

    def propagate_scores(scores: DataFrame) -> DataFrame:
        return (
            scores.join(transitions, "node")
            .groupBy(F.expr("target AS node"))
            .agg(F.expr("sum(score * chance) AS score"))
        )

    def compute_residual(scores: DataFrame) -> DataFrame:
        return (
            propagate_scores(scores)
            .join(scores.toDF("node", "before"), "node")
            .agg(F.expr("sum(abs(score - before))"))
        )

    initial_scores = nodes.select(
        "node",
        (F.col("in_trips") / nodes.agg(F.sum("in_trips")).scalar()).alias("score"),
    )
    scored = converge(
        initial_scores, propagate_scores, compute_residual, tolerance
    ).join(nodes, "node")
    normalized_score = F.col("score") / scored.agg(F.sum("score")).scalar()
    return scored.select(
        F.col("node").cast("int").alias("LocationID"),
        normalized_score.alias("score"),
        "out_trips",
        "in_trips",
    )
