"""Graph algorithms are checked against dense, brute-force reference implementations."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tripflow.network import queries
from tripflow.network.catchments import catchments
from tripflow.network.iteration import ConvergenceError, converge
from tripflow.network.paths import fastest_paths
from tripflow.schema import ROUTE
from tripflow.session import literal_table
from tripflow.sources.dataset import Dataset

ROUTE_SCHEMA = dict.fromkeys(ROUTE, "int")


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data(request, spark) -> Dataset:
    return Dataset(spark, request.getfixturevalue(request.param))


def route_counts(data: Dataset) -> Counter:
    return Counter(collect_rows(data.clean_trips(*ROUTE)))


def to_adjacency_matrix(
    weights: dict[tuple[int, int], float], absent: float = 0.0
) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for route in weights for node in route})
    return nodes, np.array(
        [[weights.get((src, dst), absent) for dst in nodes] for src in nodes],
        dtype=float,
    )


def test_pagerank_matches_linear_system_solution(spark, data):
    nodes, adjacency = to_adjacency_matrix(
        {
            route: count
            for route, count in route_counts(data).items()
            if None not in route
        }
    )
    num_nodes = len(nodes)
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    totals = (adjacency.sum(axis=axis).astype(int).tolist() for axis in (1, 0))
    assert_same_rows(
        collect_rows(queries.zone_pagerank(spark, data.folder)),
        zip(nodes, scores, *totals, strict=True),
    )


def test_fastest_paths_match_floyd_warshall(spark, data):
    durations = (
        data.clean_trips(*ROUTE, "trip_duration")
        .dropna()
        .toPandas()
        .groupby(list(ROUTE))
        .trip_duration
    )
    edges = {
        (int(src), int(dst)): sorted(minutes)[(len(minutes) - 1) // 2]
        for (src, dst), minutes in durations
        if src != dst and len(minutes) >= 3
    }
    # Durations are whole minutes, so the last three digits of the cost can encode the hop count.
    nodes, cost = to_adjacency_matrix(
        {route: 1000 * minutes + 1 for route, minutes in edges.items()}, absent=np.inf
    )
    for via in range(len(nodes)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    expected = [
        (src, dst, cost[i, j] // 1000, int(cost[i, j] % 1000), edges.get((src, dst)))
        for (i, src), (j, dst) in product(enumerate(nodes), repeat=2)
        if src != dst and cost[i, j] < np.inf
    ]
    assert_same_rows(
        collect_rows(queries.fastest_zone_paths(spark, data.folder)), expected
    )


def test_fastest_paths_break_ties_by_fewest_hops(spark):
    edges = [(1, 2, 1.0), (2, 3, 1.0), (3, 4, 1.0), (1, 3, 2.0), (1, 4, 9.0)]
    paths_df = fastest_paths(
        literal_table(spark, edges, {**ROUTE_SCHEMA, "minutes": "double"})
    )
    assert sorted(collect_rows(paths_df))[:3] == [
        (1, 2, 1.0, 1, 1.0),
        (1, 3, 2.0, 1, 2.0),
        (1, 4, 3.0, 2, 9.0),
    ]


def test_catchments_follow_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(1, 20)]
    cycle = [(31, 32), (32, 33), (33, 31), (30, 32)]
    catchments_df = catchments(literal_table(spark, chain + cycle, ROUTE_SCHEMA))
    assert Counter(
        collect_sorted_values(catchments_df, "catchment_id", "catchment_size")
    ) == {(1, 20): 20, (30, 4): 4}


def test_community_modularity_beats_boroughs_and_is_locally_optimal(spark, data):
    boroughs = dict(collect_rows(data.zones.select("LocationID", "Borough")))
    edge_counts = {
        (src, dst): n
        for (src, dst), n in route_counts(data).items()
        if src != dst and {src, dst} <= boroughs.keys()
    }
    nodes, adjacency = to_adjacency_matrix(edge_counts)
    weights = adjacency + adjacency.T
    degrees = weights.sum(axis=1)
    total_weight = weights.sum()
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / total_weight
    ) / total_weight

    def compute_modularity(labels: np.ndarray) -> float:
        return modularity_matrix[labels[:, None] == labels].sum()

    actual = collect_sorted_values(
        queries.zone_communities(spark, data.folder),
        "LocationID",
        "trips",
        "community_id",
    )
    assert [row[:2] for row in actual] == list(zip(nodes, degrees, strict=True))
    labels = np.array([row[2] for row in actual])
    assert all(label == min(np.array(nodes)[labels == label]) for label in set(labels))
    assert compute_modularity(labels) >= compute_modularity(
        np.array([boroughs[node] for node in nodes])
    )
    single_node_moves = (
        np.where(np.array(nodes) == node, label, labels)
        for node, label in product(nodes, set(labels))
    )
    assert (
        max(map(compute_modularity, single_node_moves))
        <= compute_modularity(labels) + 1e-4
    )


def test_proportional_allocation_reaches_fixed_point(spark, data):
    known_ids = set(collect_sorted_values(data.zones, "LocationID")) - {264, 265}
    counts = Counter()
    for route, count in route_counts(data).items():
        counts[
            tuple(endpoint if endpoint in known_ids else None for endpoint in route)
        ] += count
    actual = collect_rows(queries.allocate_unknown_locations(spark, data.folder))
    assert {row[:2]: row[2] for row in actual} == {
        route: n for route, n in counts.items() if None not in route
    }

    outflow, inflow = Counter(), Counter()
    for src, dst, _, estimate in actual:
        outflow[src] += estimate
        inflow[dst] += estimate
    for src, dst, observed, estimate in actual:
        allocated = estimate * (
            counts[src, None] / outflow[src] + counts[None, dst] / inflow[dst]
        )
        assert estimate == pytest.approx(observed + allocated, rel=1e-9)


def test_non_converging_iteration_raises(spark):
    with pytest.raises(ConvergenceError):
        converge(
            spark.range(1),
            lambda state: state.selectExpr("id + 1 AS id"),
            lambda state: state,
            0.1,
            max_steps=16,
        )
