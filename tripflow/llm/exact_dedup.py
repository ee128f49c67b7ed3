"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition sorts its digests into a run. In every round of a binomial tree, ``fan_in``
adjacent runs are merged into one, which keeps a single entry per text: its smallest id and its count.
Duplicates are therefore pre-aggregated within each partition before the shuffle. The merged run is
range-partitioned by digest across the tasks that held its inputs, so the load per task is the same at the
root as at the leaves.
"""

from collections.abc import Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrays import to_binary_array, get_bytes_and_offsets, run_starts
from tripflow.llm.corpus import ascii_lower, select_texts
from tripflow.llm.shuffles import salted_join, store, no_broadcast

_ENTRY_DTYPE = np.dtype(
    [("digest", "S32"), ("n_bytes", "<i8"), ("rank", "<i8"), ("copies", "<i8")]
)
_BLOCK_SCHEMA = "run bigint, slice bigint, entries binary"


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Aggregate to one entry per digest, sorted by digest. NumPy's stable sort detects and merges presorted runs."""
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    starts = run_starts(entries["digest"])
    if len(run_starts(entries["digest"], entries["n_bytes"])) != len(starts):
        raise ValueError("texts of different lengths share a SHA-256 digest")
    merged = entries[starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], starts)
    merged["copies"] = np.add.reduceat(entries["copies"], starts)
    return merged


def _split_into_blocks(
    entries: np.ndarray, run_id: int, n_slices: int
) -> pa.RecordBatch:
    """Partition sorted entries into ``n_slices`` equal digest ranges and tag each block with its target run."""
    digest_prefixes = entries["digest"].astype("S4").view(">u4").astype(np.int64)
    slice_ids = digest_prefixes * n_slices >> 32
    starts = run_starts(slice_ids)
    blocks = to_binary_array(
        entries.view(np.uint8), np.append(starts, len(entries)) * _ENTRY_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "run": np.full(len(starts), run_id, np.int64),
            "slice": slice_ids[starts],
            "entries": blocks,
        }
    )


def _build_leaf_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    def sort_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.ones(len(batch), _ENTRY_DTYPE)
            entries["digest"] = get_bytes_and_offsets(batch["digest"])[0].view("S32")
            entries["n_bytes"], entries["rank"] = (
                batch["n_bytes"].to_numpy(),
                batch["rank"].to_numpy(),
            )
            leaf_ids = batch["leaf"].to_numpy()
            for leaf_id in np.unique(leaf_ids):
                yield _split_into_blocks(
                    _merge_entries(entries[leaf_ids == leaf_id]),
                    leaf_id // fan_in,
                    fan_in,
                )

    return digests.select("leaf", "digest", "n_bytes", "rank").mapInArrow(
        sort_batches, _BLOCK_SCHEMA
    )


def _merge_round(blocks: DataFrame, fan_in: int, next_slices: int) -> DataFrame:
    def merge_blocks(partners: pa.Table) -> pa.Table:
        entries = get_bytes_and_offsets(partners["entries"].combine_chunks())[0].view(
            _ENTRY_DTYPE
        )
        return pa.table(
            _split_into_blocks(
                _merge_entries(entries),
                partners["run"][0].as_py() // fan_in,
                next_slices,
            )
        )

    return blocks.groupBy("run", "slice").applyInArrow(merge_blocks, _BLOCK_SCHEMA)


def _root_entries(partners: pa.Table) -> pa.Table:
    entries = _merge_entries(
        get_bytes_and_offsets(partners["entries"].combine_chunks())[0].view(
            _ENTRY_DTYPE
        )
    )
    digests = to_binary_array(
        entries["digest"].copy().view(np.uint8), 32 * np.arange(len(entries) + 1)
    )
    return pa.table(
        {
            "digest": digests,
            "least_rank": entries["rank"].copy(),
            "group_size": entries["copies"].copy(),
        }
    )


def _tree_merge(digests: DataFrame, fan_in: int) -> DataFrame:
    """Compute ``least_rank`` and ``group_size`` for each ``digest``."""
    n_leaves = (digests.agg(F.max("leaf")).first()[0] or 0) + 1
    blocks = _build_leaf_runs(digests, fan_in)
    leaves_per_run = fan_in
    while leaves_per_run < n_leaves:
        leaves_per_run *= fan_in
        blocks = _merge_round(blocks, fan_in, next_slices=leaves_per_run)
    return blocks.groupBy("slice").applyInArrow(
        _root_entries, "digest binary, least_rank bigint, group_size bigint"
    )


def _require_equal_texts(members: DataFrame, texts: DataFrame, fold_case: bool) -> None:
    """Raise unless each group's texts are byte-identical. Partial aggregation shuffles two texts per group and task."""
    duplicates = texts.join(
        no_broadcast(members.where("group_size > 1").select("doc_id", "keep_id")),
        "doc_id",
    )
    if fold_case:
        duplicates = duplicates.withColumn("text", ascii_lower(F.col("text")))
    collision = (
        duplicates.groupBy("keep_id")
        .agg((F.min("text") != F.max("text")).alias("differ"))
        .where("differ")
        .first()
    )
    if collision:
        raise ValueError(
            f"document {collision.keep_id} shares its SHA-256 digest with a different text"
        )


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_case: bool = False,
    fan_in: int = 4,
    compare_texts: bool = True,
) -> DataFrame:
    """Group documents with identical text and choose one to keep from each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every document.
    ``fold_case`` lowercases ASCII letters first. Null and empty texts form one group. A duplicate ``doc_id``
    counts once, and rows with a null ``doc_id`` are dropped.

    Every merge checks the full SHA-256 digest and the text length before discarding an id. ``compare_texts``
    also compares the members of each group byte for byte, which is the only step that shuffles texts.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # Bitwise NOT reverses the sort order of ids, cannot overflow, and is its own inverse.
    rank_fn = F.col if keep == "smallest" else F.bitwise_not
    texts = select_texts(docs)
    digests = store(
        texts.select(
            "doc_id",
            rank_fn("doc_id").alias("rank"),
            F.unhex(
                F.sha2(ascii_lower(F.col("text")) if fold_case else "text", 256)
            ).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            F.spark_partition_id().alias("leaf"),
        )
    )
    groups = store(_tree_merge(digests, fan_in))
    members = salted_join(digests, groups, "digest", "group_size").select(
        "doc_id",
        rank_fn("least_rank").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("least_rank")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    if compare_texts:
        members = store(members)
        _require_equal_texts(members, texts, fold_case)
    return members
