"""A MinHash LSH forest for generating near-duplicate candidates.

Each tree labels a document with a band of its MinHash signature and sorts the labels, so a trie node is a contiguous
range of rows. Two documents with similarity ``s`` share a prefix of ``d`` MinHash values with probability
``s ** d``. Each document starts from its full labels and shortens one prefix at a time, always choosing the one that
adds the fewest candidates. It visits oversized nodes only until it reaches the target recall. This separates documents
that only share boilerplate, while a large group of true near-duplicates has no smaller nodes to use and stays connected.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrays import mix64
from tripflow.llm.shuffles import store
from tripflow.llm.sorted_tries import find_shared_nodes

_SYMBOL_BYTES = 2

# The shortest prefix must provide this multiple of the required gain, leaving slack to skip oversized nodes.
_SAFETY_FACTOR = 1.5


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters. ``recall`` is the target for pairs at the threshold; more similar pairs have higher recall."""

    trees: int = 32
    depth: int = 8
    recall: float = 0.999
    crowd: int = 64

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of ``trees * depth`` 16-bit MinHash values for each non-empty set of hashed shingles."""
        multipliers = mix64(np.arange(1, self.trees * self.depth + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        values = shingles.astype(np.uint32)
        min_hashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, offsets[:-1])
                for multiplier in multipliers
            ],
            1,
        )
        return (min_hashes ^ (min_hashes >> 16)).astype(np.uint16)

    def gain(self, threshold: float, prefix: int) -> float:
        """Return the negative log probability that one tree misses a pair at the threshold. Gains sum across trees."""
        return (
            -math.log1p(-min(threshold, 0.99) ** prefix)
            if prefix <= self.depth
            else 0.0
        )

    @property
    def needed_gain(self) -> float:
        """The total gain required to reach the target recall."""
        return -math.log1p(-self.recall)

    def shortest_prefix(self, threshold: float) -> int:
        """Return the shortest prefix length the search needs to reach the target recall with the safety factor."""
        for prefix in range(self.depth, 0, -1):
            if (
                self.trees * self.gain(threshold, prefix)
                >= _SAFETY_FACTOR * self.needed_gain
            ):
                return prefix
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at similarity {threshold}"
        )


def _node_hash(prefix: int) -> Column:
    return F.xxhash64("tree", F.substring("label", 1, prefix * _SYMBOL_BYTES))


def _sorted_leaves(
    signatures: DataFrame, forest: LSHForest, min_prefix: int
) -> DataFrame:
    """Return the sorted leaves of all tries, each with its ``path`` of node hashes from ``min_prefix`` to full depth."""
    label_bytes = forest.depth * _SYMBOL_BYTES
    trees = signatures.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    )
    label = F.substr("signature", F.col("tree") * label_bytes + 1, F.lit(label_bytes))
    leaves = trees.select(label.alias("label"), "tree", "doc_id").withColumn(
        "top", _node_hash(min_prefix)
    )
    sorted_leaves = leaves.repartitionByRange(
        "top", "label", "doc_id"
    ).sortWithinPartitions("top", "label")
    return sorted_leaves.select(
        "doc_id",
        F.array(*map(_node_hash, range(min_prefix, forest.depth + 1))).alias("path"),
    )


def _visited_nodes(
    leaves: DataFrame, forest: LSHForest, threshold: float, min_prefix: int
) -> DataFrame:
    """Return the trie nodes that each document visits as its prefixes are shortened."""
    gains = [
        forest.gain(threshold, prefix) for prefix in range(min_prefix, forest.depth + 2)
    ]
    marginal_gain = F.lit([gain - child_gain for gain, child_gain in pairwise(gains)])[
        F.col("level")
    ]
    # A pair is only found in nodes that both documents visit, so each may skip half of the surplus gain.
    skip_budget = (
        forest.trees * forest.gain(threshold, min_prefix) - forest.needed_gain
    ) / 2
    size_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("size"), "level", "node"
    )
    return (
        find_shared_nodes(leaves)
        # A small node is visited by all of its documents, so its descendants add no candidates.
        .where(F.col("size_above").isNull() | (F.col("size_above") > forest.crowd))
        .withColumn("forgone", F.sum(marginal_gain).over(size_desc_window))
        .where((F.col("size") <= forest.crowd) | (F.col("forgone") > skip_budget))
        .select("doc_id", "node")
    )


def candidate_edges(
    signatures: DataFrame, forest: LSHForest, threshold: float
) -> DataFrame:
    """Return an edge from each ``doc_id`` in a node to the node's smallest id (``parent``), with the node's ``size``.

    Candidate pairs are never enumerated.
    """
    min_prefix = forest.shortest_prefix(threshold)
    visits = store(
        _visited_nodes(
            _sorted_leaves(signatures, forest, min_prefix),
            forest,
            threshold,
            min_prefix,
        )
    )
    sorted_visits = visits.repartitionByRange("node", "doc_id").sortWithinPartitions(
        "node"
    )
    shared_nodes = find_shared_nodes(
        sorted_visits.select("doc_id", F.array("node").alias("path"))
    )
    return shared_nodes.select("doc_id", F.col("least").alias("parent"), "size")
