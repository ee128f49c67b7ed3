"""Compute node sizes for tries represented as sorted leaves.

After sorting, the leaves under a node are contiguous, so the node's size is a run length. Leaves are split into
*pages*. Only a page's *boundary nodes* (the ``rim`` column), those on the paths of its first and last leaf, can span
pages, so only they are aggregated across pages. No task has to hold all the leaves of a large node, and leaves are
never joined to their nodes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import arrays
from tripflow.llm.shuffles import salted_join, store, no_broadcast

PAGE_LEAVES = 512

_PAGE_COLUMNS = ("doc_ids", "nodes", "counts", "leasts", "rim")
_NODE_SCHEMA = "doc_id bigint, level bigint, node bigint, size bigint, least bigint, size_above bigint"


def _build_page(doc_ids: np.ndarray, paths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return a page's doc ids, nodes in level order, leaf count and minimum id per node, and boundary node indices."""
    nodes = paths.T.ravel()
    levels, leaves = np.divmod(np.arange(len(nodes)), len(doc_ids))
    starts = arrays.run_starts(levels, nodes)
    counts = np.diff(starts, append=len(nodes))
    boundary_indices = np.flatnonzero(
        (leaves[starts] == 0) | (leaves[starts] + counts == len(doc_ids))
    )
    return (
        doc_ids,
        nodes[starts],
        counts,
        np.minimum.reduceat(doc_ids[leaves], starts),
        boundary_indices,
    )


def _build_pages(
    batches: Iterable[pa.RecordBatch], page_leaves: int
) -> Iterator[pa.RecordBatch]:
    """Build pages of leaves that may share a node: those with a neighbour's top-level node or at a batch boundary."""
    for batch in batches:
        doc_ids, paths = batch["doc_id"].to_numpy(), batch[
            "path"
        ].flatten().to_numpy().reshape(len(batch), -1)
        same_root = np.concatenate([[True], paths[1:, 0] == paths[:-1, 0], [True]])
        candidates = np.flatnonzero(same_root[:-1] | same_root[1:])
        chunks = np.split(candidates, range(page_leaves, len(candidates), page_leaves))
        columns = zip(
            *(_build_page(doc_ids[chunk], paths[chunk]) for chunk in chunks),
            strict=True,
        )
        yield pa.record_batch(
            [pa.array(column, pa.list_(pa.int64())) for column in columns],
            list(_PAGE_COLUMNS),
        )


def _boundary_node_totals(pages: DataFrame) -> DataFrame:
    """Return the cross-page ``totals`` for each page's boundary nodes (at most two per level)."""
    boundary_nodes = pages.withColumn("place", F.explode("rim")).selectExpr(
        "page",
        "place",
        "nodes[place] AS node",
        "counts[place] AS size",
        "leasts[place] AS least",
    )
    totals = boundary_nodes.groupBy("node").agg(
        F.sum("size").alias("size"),
        F.min("least").alias("least"),
        F.count("*").alias("n_pages"),
    )
    joined = salted_join(
        boundary_nodes.select("page", "place", "node"),
        store(totals),
        "node",
        "n_pages",
        spread_by="page",
    )
    return joined.groupBy("page").agg(
        F.collect_list(F.struct("place", "size", "least")).alias("totals")
    )


def _expand_node_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *page, totals in zip(*batch.columns, strict=True):
            doc_ids, nodes, counts, min_doc_ids = (
                column.values.to_numpy() for column in page
            )
            boundary_indices, *boundary_totals = (
                field.to_numpy() for field in totals.values.flatten()
            )
            node_stats = np.stack([nodes, counts, min_doc_ids])
            node_stats[1:, boundary_indices] = boundary_totals
            nodes, sizes, min_doc_ids = node_stats.repeat(counts, axis=1).reshape(
                3, -1, len(doc_ids)
            )
            is_shared = sizes > 1
            levels, leaves = np.nonzero(is_shared)
            parent_sizes = pa.array(sizes[levels - 1, leaves], mask=levels == 0)
            yield pa.record_batch(
                [
                    doc_ids[leaves],
                    levels,
                    nodes[is_shared],
                    sizes[is_shared],
                    min_doc_ids[is_shared],
                    parent_sizes,
                ],
                ["doc_id", "level", "node", "size", "least", "size_above"],
            )


def find_shared_nodes(leaves: DataFrame, page_leaves: int = PAGE_LEAVES) -> DataFrame:
    """Return one row for each leaf and each ``node`` on its path that is shared with another leaf.

    Each leaf has a ``doc_id`` and a ``path`` listing its nodes top-down; all paths must have the same length. Leaves
    must be range-partitioned and sorted so that those under a node are contiguous. The output includes the node's
    0-based ``level``, ``size``, minimum doc_id (``least``) and parent size (``size_above``, null at level 0).
    """
    schema = ", ".join(f"{name} array<bigint>" for name in _PAGE_COLUMNS)
    raw_pages = leaves.mapInArrow(
        partial(_build_pages, page_leaves=page_leaves), schema
    )
    pages = store(raw_pages.withColumn("page", F.monotonically_increasing_id()))
    joined = pages.join(no_broadcast(_boundary_node_totals(pages)), "page")
    return joined.select("doc_ids", "nodes", "counts", "leasts", "totals").mapInArrow(
        _expand_node_members, _NODE_SCHEMA
    )
