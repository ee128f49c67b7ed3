"""Self-join of documents on the Jaccard similarity of their word shingles.

Documents are deduplicated by shingle set, an LSH forest groups the rest into candidate clusters, and each cluster
is verified exactly. A cluster is split into blocks, and each task multiplies the incidence matrices of one pair of
blocks (a *tile*). It returns each document's link count and a spanning forest, so pairs are never emitted as rows.

A multi-block cluster is first compared with its most central member only. Jaccard distance is a metric, so by the
triangle inequality the members close to that center (the *core*) are all linked and need no pairwise comparison. A
large group of near-duplicates therefore takes linear time; only its outliers are compared with every member.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm import arrays
from tripflow.llm.components import connected_components, find_component_roots
from tripflow.llm.corpus import select_texts, dedup_by_doc_id
from tripflow.llm.lsh_forest import LSHForest, candidate_edges
from tripflow.llm.shuffles import salted_join, store

BLOCK_DOCUMENTS = 1024
_BLOCK_SHINGLES = 500_000
_MAX_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class Similarity:
    """Matching criteria: documents are linked if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased if ``fold_case`` is set. A shorter
    text, including a null or empty one, forms a single shingle and is only linked to its duplicates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    fold_case: bool = True

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets."""
        words, word_offsets = arrays.split_words(
            pc.ascii_lower(texts) if self.fold_case else texts
        )
        widths = np.minimum(np.diff(word_offsets), self.shingle_words)
        counts = np.diff(word_offsets) - widths + 1
        starts = arrays.concat_ranges(word_offsets[:-1], counts)
        shingles = arrays.rolling_hashes(
            arrays.hash_strings(words), starts, widths.repeat(counts)
        )
        shingle_offsets = arrays.lengths_to_offsets(counts)
        for start, end in pairwise(shingle_offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = arrays.run_starts(
            arrays.lengths_to_row_indices(counts), shingles
        )
        return shingles[distinct_indices], np.searchsorted(
            distinct_indices, shingle_offsets
        )


def _compute_sketches(
    texts: DataFrame, similarity: Similarity, forest: LSHForest
) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "n_shingles": np.diff(offsets),
                    "signature": [
                        row.tobytes() for row in forest.signatures(shingles, offsets)
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, set_digest binary, n_shingles bigint, signature binary",
    )


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of ``left`` and ``right`` sets. Counts for self-pairs are not valid."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.run_starts(shingles[order]), append=len(order))
    rows = arrays.lengths_to_row_indices(sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = arrays.lengths_to_offsets(doc_freqs)
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sizes))
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(sizes), len(chunk)), np.float32)
        incidence[
            rows[offsets[start] : offsets[start + len(chunk)]],
            arrays.lengths_to_row_indices(chunk),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def _verified(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute exact similarities within each tile.

    Returns each linked document's ``n_links`` in the tile and its ``parent``, the smallest id in its component there.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids, copy_counts, block_ids = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "block")
        )
        left, right = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        shingles, offsets = similarity.shingle_sets(tile["text"].combine_chunks())
        sizes = np.diff(offsets)
        intersections = _intersection_sizes(shingles, sizes, left, right)
        jaccard = intersections / (sizes[left, None] + sizes[right] - intersections)
        adjacency = (jaccard >= similarity.threshold) & (left[:, None] != right)
        n_links = np.zeros(len(tile), np.int64)
        n_links[left], n_links[right] = (
            adjacency @ copy_counts[right],
            copy_counts[left] @ adjacency,
        )
        rows, columns = np.nonzero(adjacency)
        parents = doc_ids[find_component_roots(len(tile), left[rows], right[columns])]
        return pa.table(
            {"doc_id": doc_ids, "parent": parents, "n_links": n_links}
        ).filter(n_links > 0)

    by_tile = tiles.select(
        "root", "low", "high", "block", "doc_id", "copies", "text"
    ).groupBy("root", "low", "high")
    return by_tile.applyInArrow(
        verify_tile, "doc_id bigint, parent bigint, n_links bigint"
    )


def _block_count(condition: Column, block_documents: int) -> Column:
    total_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    return F.ceil(
        F.greatest(
            F.count_if(condition) / block_documents, total_shingles / _BLOCK_SHINGLES
        )
    )


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks_col)


def _flag_core_members(
    members: DataFrame,
    texts: DataFrame,
    core_similarity: Similarity,
    block_documents: int,
) -> DataFrame:
    """Add ``in_core``, true for members of a multi-block cluster that match its center under ``core_similarity``."""
    clusters = members.groupBy("root").agg(
        F.count("*").alias("size"),
        _block_count(F.lit(True), block_documents).alias("n_blocks"),
        F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("centre"),
    )
    large_clusters = store(clusters.where("n_blocks > 1"))
    if large_clusters.isEmpty():
        return members.withColumn("in_core", F.lit(False))
    # Assign the center to block -1, which forms a tile with every other block.
    tiles = (
        salted_join(members, large_clusters, "root", "size")
        .join(texts, "doc_id")
        .withColumn(
            "block",
            F.when(F.col("doc_id") == F.col("centre"), -1).otherwise(
                _assign_block("n_blocks")
            ),
        )
        .selectExpr(
            "*",
            "-1 AS low",
            "explode(IF(block < 0, sequence(0, n_blocks - 1), array(block))) AS high",
        )
    )
    core = (
        _verified(tiles, core_similarity)
        .select("doc_id", F.lit(True).alias("in_core"))
        .distinct()
    )
    return store(members.join(core, "doc_id", "left").fillna({"in_core": False}))


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_documents: int
) -> DataFrame:
    """Return edges in the ``_verified`` schema, inferred within each core and verified for all other block pairs."""
    in_core = F.col("in_core")
    clusters = members.groupBy("root").agg(
        F.count("*").alias("size"),
        _block_count(~in_core, block_documents).alias("n_outer"),
        _block_count(in_core, block_documents).alias("n_inner"),
        F.min(F.when(in_core, F.col("doc_id"))).alias("core_first"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
    )
    members_with_stats = salted_join(members, store(clusters), "root", "size")
    block_id = F.when(in_core, F.col("n_outer") + _assign_block("n_inner")).otherwise(
        _assign_block("n_outer")
    )
    tiles = (
        members_with_stats.where("n_outer > 0")
        .withColumn("block", block_id)
        .join(texts, "doc_id")
        .selectExpr(
            "*", "explode(sequence(0, n_outer + IF(in_core, 0, n_inner) - 1)) AS other"
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    core_edges = members_with_stats.where(in_core).selectExpr(
        "doc_id", "core_first AS parent", "core_copies - copies AS n_links"
    )
    return _verified(tiles, similarity).union(core_edges)


def _compute_classes(
    docs: DataFrame,
    similarity: Similarity,
    forest: LSHForest,
    block_documents: int,
    core: float,
) -> DataFrame:
    texts = select_texts(docs)
    sketches = store(_compute_sketches(texts, similarity, forest))
    distinct_sets = store(
        sketches.groupBy("set_digest").agg(
            *(
                F.min(name).alias(name)
                for name in ("doc_id", "n_shingles", "signature")
            ),
            F.count("*").alias("copies"),
        )
    )
    edges = store(candidate_edges(distinct_sets, forest, similarity.threshold))
    # Use the total size of a member's LSH nodes as its centrality: the highest is the most representative.
    candidates = connected_components(edges).join(
        edges.groupBy("doc_id").agg(F.sum("size").alias("centrality")), "doc_id"
    )
    members = store(
        candidates.join(
            distinct_sets.select("doc_id", "copies", "n_shingles"), "doc_id"
        ).join(texts, "doc_id")
    )
    member_texts = members.select("doc_id", "text")
    members = _flag_core_members(
        members.drop("text"),
        member_texts,
        replace(similarity, threshold=core),
        block_documents,
    )
    verified_edges = store(
        _find_similarity_edges(members, member_texts, similarity, block_documents)
    )

    links = (
        verified_edges.groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(connected_components(verified_edges), "doc_id")
    )
    classes = distinct_sets.join(links, "doc_id", "left").select(
        "set_digest",
        "copies",
        F.coalesce("root", "doc_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    doc_classes = salted_join(
        sketches.select("doc_id", "set_digest"), store(classes), "set_digest", "copies"
    )
    return doc_classes.select("doc_id", "class_id", "n_links")


def jaccard_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LSHForest = LSHForest(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and ``n_links``, the number of other documents similar to it.

    A class is a connected component of the similarity graph, identified by its smallest ``doc_id``. Links have no
    false positives, and LSH nodes and clusters are never truncated. Null and empty texts form one class.
    A duplicate ``doc_id`` counts as one document and is not linked to itself.
    """
    return _compute_classes(
        docs, similarity, forest, block_documents, core=(1 + similarity.threshold) / 2
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    forest: LSHForest = LSHForest(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Keep only the document with the smallest ``doc_id`` in each class found by ``jaccard_classes``."""
    # Link counts are not needed here, so the core can include every member linked to the center.
    classes = _compute_classes(
        docs, similarity, forest, block_documents, core=similarity.threshold
    )
    all_docs = dedup_by_doc_id(docs)
    duplicate_ids = store(classes.where("doc_id != class_id").select("doc_id"))
    return all_docs.join(
        duplicate_ids, all_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
