"""Community detection that groups zones into service areas by optimizing Newman's modularity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import look_up_zone
from tripflow.operators.reshaping import explode_variants
from tripflow.schema import DESTINATION, ORIGIN, ROUTE
from tripflow.scratch import materialize


@dataclass(frozen=True)
class _CommunityAssignment:
    """A community assignment, with each node's ``degree``, best ``target`` community and modularity ``gain``."""

    nodes: DataFrame
    modularity: float
    movers: int


def _build_undirected_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a symmetric edge list between known zones, weighted by the total trips in both directions."""
    routes = trips.where(F.col(ORIGIN) != F.col(DESTINATION)).groupBy(*ROUTE).count()
    for endpoint in ROUTE:
        routes = routes.join(
            zones.selectExpr(f"LocationID AS {endpoint}"), endpoint, "left_semi"
        )
    edges = explode_variants(
        routes,
        ["count"],
        [
            {"node": ORIGIN, "other": DESTINATION},
            {"node": DESTINATION, "other": ORIGIN},
        ],
    )
    return edges.groupBy("node", "other").agg(F.sum("count").alias("weight"))


def _evaluate_communities(
    edges: DataFrame, members: DataFrame, total_weight: float, min_gain: float
) -> _CommunityAssignment:
    """Compute the modularity of a community assignment and each node's best move."""
    volumes = members.groupBy(F.col("community").alias("target")).agg(
        F.sum("degree").alias("volume")
    )
    node_community_weights = (
        edges.join(members.selectExpr("node AS other", "community AS target"), "other")
        .select("node", "target", "weight")
        .union(members.selectExpr("node", "community", "0"))
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    # Affinity is a node's edge weight to a community's other members, minus that expected under the null model.
    others_volume = F.expr("volume - if(target = community, degree, 0)")
    affinity = F.col("weight") / total_weight - (F.col("degree") / total_weight) * (
        others_volume / total_weight
    )
    nodes = materialize(
        node_community_weights.join(members, "node")
        .join(volumes, "target")
        .withColumn("pull", affinity)
        .groupBy("node", "community", "degree")
        .agg(
            F.expr("max(if(target = community, pull, NULL)) AS own_pull"),
            F.expr("max(pull) AS best_pull"),
            F.expr("min(struct(-pull, target)).target AS target"),
        )
        .withColumn("gain", F.expr("2 * (best_pull - own_pull)"))
    )
    modularity = F.sum(F.col("own_pull") - (F.col("degree") / total_weight) ** 2)
    return _CommunityAssignment(
        nodes, *nodes.agg(modularity, F.count_if(F.col("gain") > min_gain)).first()
    )


def _apply_best_moves(assignment: _CommunityAssignment, n_moves: int) -> DataFrame:
    moves = (
        assignment.nodes.orderBy(F.desc("gain"), "node")
        .limit(n_moves)
        .selectExpr("node", "target AS moved_to")
    )
    nodes = assignment.nodes.join(moves, "node", "left")
    return nodes.selectExpr(
        "node", "degree", "ifnull(moved_to, community) AS community"
    )


def _label_by_min_node(members: DataFrame, group_col: str) -> DataFrame:
    # Every node is a zone, so a window partition is never larger than the zone lookup.
    return members.withColumn(
        "community", F.min("node").over(Window.partitionBy(group_col))
    )


def communities(
    trips: DataFrame, zones: DataFrame, min_gain: float = 1e-5
) -> DataFrame:
    """Assign each zone with inter-zone traffic to a community, identified by its minimum location id.

    Communities are initialized from boroughs, then all zones with a modularity gain move in parallel.
    Parallel moves can conflict, so a step that does not improve modularity is retried with the top
    half of its moves by gain; a single move always succeeds. The search stops when no move gains
    more than ``min_gain``. The algorithm is deterministic.
    """
    edges = materialize(_build_undirected_edges(trips, zones))
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    initial_members = _label_by_min_node(
        look_up_zone(degrees, zones, "node", Borough="Borough"), "Borough"
    )
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)

    best = _evaluate_communities(
        edges, materialize(initial_members.drop("Borough")), total_weight, min_gain
    )
    n_moves = best.movers
    while n_moves:
        candidate = _evaluate_communities(
            edges, _apply_best_moves(best, n_moves), total_weight, min_gain
        )
        if candidate.modularity > best.modularity + min_gain / 2:
            best = candidate
            n_moves = min(candidate.movers, 2 * n_moves)
        else:
            n_moves //= 2

    labeled_nodes = look_up_zone(
        _label_by_min_node(best.nodes, "community"), zones, "node", Borough="Borough"
    )
    return labeled_nodes.selectExpr(
        "node AS LocationID", "Borough", "degree AS trips", "community AS community_id"
    )
