"""Connected components of a document graph, computed by alternating small-star and large-star steps."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.shuffles import salted_join, store


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, for a graph that fits in memory."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Contract each component to a star, with one edge from every other node to its smallest node."""
    nodes, node_indices = np.unique(
        [edges["doc_id"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    parents = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
    return pa.table({"doc_id": nodes, "parent": parents}).filter(nodes != parents)


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children."""
    outgoing = edges.select(
        F.col("doc_id").alias("node"), F.col("parent").alias("above")
    )
    incoming = edges.select(
        F.col("parent").alias("node"), F.lit(None).cast("bigint").alias("above")
    )
    degrees = (
        outgoing.union(incoming)
        .groupBy(F.col("node").alias("parent"))
        .agg(F.min("above").alias("grandparent"), F.count("*").alias("degree"))
    )
    return degrees.where("grandparent IS NOT NULL AND degree > 1")


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Map each ``doc_id`` that has an edge to its ``root``, the smallest id in its component.

    Edges must point from a ``doc_id`` to a smaller ``parent``. Each iteration contracts every task's edges to stars
    and then repoints each edge to its grandparent, so even a chain converges in a logarithmic number of iterations.
    Edges are hash-partitioned by their larger endpoint, which spreads a very large star across all tasks.
    """
    edges = store(edges.where("doc_id > parent").select("doc_id", "parent").distinct())
    task_id = F.pmod(
        F.xxhash64("doc_id"), F.lit(max(1, math.ceil(edges.count() / edges_per_task)))
    )
    while True:
        edges = store(
            edges.withColumn("task", task_id)
            .groupBy("task")
            .applyInArrow(_to_star_edges, "doc_id long, parent long")
        )
        unconverged = store(_unconverged_nodes(edges))
        if unconverged.isEmpty():
            break
        with_grandparents = salted_join(
            edges, unconverged, "parent", "degree", how="left"
        )
        edges = with_grandparents.select(
            "doc_id", F.coalesce("grandparent", "parent").alias("parent")
        )
    roots = edges.select(F.col("parent").alias("doc_id"), "parent").distinct()
    return edges.union(roots).withColumnRenamed("parent", "root")
