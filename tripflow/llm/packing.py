"""Sequence packing for training data, using best-fit decreasing with variable bin capacities.

Only token counts are shuffled. They are hash-partitioned into groups of bounded size, each a representative sample
of the length distribution, and every group is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import arrays
from tripflow.llm.corpus import select_texts
from tripflow.llm.shuffles import store
from tripflow.llm.subwords import BATCH_BYTES, Subwords

# Training cost per sequence length: fixed overhead + linear token cost + quadratic attention cost.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_SCHEMA = "doc_id bigint, piece int, n_tokens bigint, sequence_id bigint, position bigint, capacity bigint"


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return the bin id, offset and final bin capacity for each item. ``sizes`` must be sorted in descending order.

    Each item goes into the open bin with the tightest fit. If none fits, a new bin is opened with the capacity that
    has the lowest cost per expected token, based on the tokens that exceed the open bins' free space. Finally, each
    bin is resized to the cheapest capacity that holds its contents.
    """
    open_bins: list[tuple[int, int]] = []
    loads = []
    assignments = []
    overflow_tokens = sum(sizes)
    for size in sizes:
        best_idx = bisect_left(open_bins, (size, 0))
        if best_idx < len(open_bins):
            free, bin_id = open_bins.pop(best_idx)
        else:
            expected = max(size, overflow_tokens)
            _, free = min(
                (cost / min(length, expected), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_id, overflow_tokens = len(loads), overflow_tokens - free
            loads.append(0)
        assignments.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        if free - size >= sizes[-1]:
            insort(open_bins, (free - size, bin_id))
        else:
            overflow_tokens += free - size
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in loads
    ]
    return [(bin_id, position, capacities[bin_id]) for bin_id, position in assignments]


def token_counts(docs: DataFrame, subwords: Subwords) -> DataFrame:
    """Return ``n_tokens`` per ``doc_id``, including the end token. A null or empty text counts as one token."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": subwords.count(batch["text"]) + 1,
                }
            )

    return select_texts(docs).mapInArrow(count_tokens, "doc_id bigint, n_tokens bigint")


def pack_token_counts(
    counts: DataFrame, costs: Mapping[int, float], group_pieces: int
) -> DataFrame:
    """Pack like ``pack_documents``, given a materialized table of positive ``n_tokens`` per ``doc_id``."""
    if not costs or min(costs) < 1:
        raise ValueError("at least one positive sequence length is needed")
    costs, max_length = dict(costs), max(costs)
    piece_indices = F.sequence(
        F.lit(0), ((F.col("n_tokens") - 1) / max_length).cast("int")
    )
    pieces = counts.select(
        "doc_id", F.explode(piece_indices).alias("piece"), "n_tokens"
    ).withColumn(
        "n_tokens",
        F.least(
            F.col("n_tokens") - F.col("piece").cast("bigint") * max_length,
            F.lit(max_length),
        ),
    )
    group_id = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.lit(max(1, math.ceil(pieces.count() / group_pieces))),
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece", "ascending"),
            ]
        )
        bins, positions, capacities = np.array(
            best_fit_decreasing(table["n_tokens"].to_pylist(), costs)
        ).T
        cols = {
            "sequence_id": (table["group"].to_numpy() << 32) + bins,
            "position": positions,
            "capacity": capacities,
        }
        return pa.table(
            {name: table[name] for name in ("doc_id", "piece", "n_tokens")} | cols
        )

    return (
        pieces.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def pack_documents(
    docs: DataFrame,
    subwords: Subwords,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    group_pieces: int = 20_000,
) -> DataFrame:
    """Assign every document token to exactly one sequence. ``costs`` maps each allowed length to its cost.

    Only documents that exceed the maximum length are split, into full-length pieces and a remainder. Returns
    ``doc_id``, ``piece``, ``n_tokens``, ``sequence_id``, the ``position`` in that sequence and its ``capacity``.
    A null or empty text takes one token, and a duplicate ``doc_id`` is packed once. Ties between pieces of equal
    size are broken by id, so the result does not depend on partitioning.
    """
    return pack_token_counts(store(token_counts(docs, subwords)), costs, group_pieces)


def assemble_sequences(
    docs: DataFrame,
    placements: DataFrame,
    subwords: Subwords,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Build one row per ``sequence_id`` with ``token_ids`` (padded with end tokens), ``doc_ids`` and ``lengths``.

    ``placements`` must come from ``pack_documents`` called with the same arguments.
    """
    max_length = max(costs)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, BATCH_BYTES):
            ids, offsets = subwords.encode(batch["text"])
            tokens = np.insert(ids, offsets[1:], subwords.end_id).astype(np.int32)
            n_pieces = np.diff(offsets) // max_length + 1
            rows = arrays.lengths_to_row_indices(n_pieces)
            piece_idx = arrays.concat_ranges(0, n_pieces)
            bounds = np.append(
                offsets[rows] + rows + piece_idx * max_length, len(tokens)
            )
            columns = [
                batch["doc_id"].take(rows),
                piece_idx.astype(np.int32),
                pa.ListArray.from_arrays(bounds, tokens),
            ]
            yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    pieces = select_texts(docs).mapInArrow(
        tokenize_and_split, "doc_id bigint, piece int, ids array<int>"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("position", "doc_id", "n_tokens", "ids"))
    ).alias("pieces")
    sequences = pieces.join(placements, ["doc_id", "piece"]).groupBy(
        "sequence_id", "capacity"
    )
    padding = F.array_repeat(
        F.lit(subwords.end_id), (F.col("capacity") - F.col("load")).cast("int")
    )
    return sequences.agg(sorted_pieces, F.sum("n_tokens").alias("load")).select(
        "sequence_id",
        F.concat(F.flatten("pieces.ids"), padding).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.n_tokens").alias("lengths"),
    )
