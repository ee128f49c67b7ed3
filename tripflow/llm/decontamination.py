"""Detect and drop documents that contain benchmark passages, verbatim or lightly edited.

The search never shuffles documents. Whole benchmark items are sent to every task in blocks of roughly
``index_passages`` passages' worth of text, and are indexed only on the executors. Each additional block requires
another pass over the documents, and each pass is materialized before the next block is loaded.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripflow.llm.arrays import slice_by_text_bytes
from tripflow.llm.corpus import (
    WHITE_SPACE,
    select_texts,
    dedup_by_doc_id,
    text_or_empty,
)
from tripflow.llm.qgram_filter import PassageIndex, MatchTolerance
from tripflow.llm.shuffles import store

# About 4 million characters per block at the default passage length.
MAX_INDEX_PASSAGES = 40_000

_LEAKS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "start", "end", "edits")])
)


def prepare_benchmark_items(
    benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Normalize whitespace, drop items that are too short, and return distinct ``item_id`` and ``text`` rows."""
    text = F.trim(F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", " "))
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), text.alias("text")
    )
    return items.where(F.length("text") >= tolerance.min_chars).distinct()


def _find_leaks_in_texts(
    texts: pa.Array, index: PassageIndex, item_ids: list[int | None]
) -> list[list[dict]]:
    """Return the spans of each text that match a benchmark item."""
    leaks = [[] for _ in range(len(texts))]
    for text_idx, item_idx, start, end, edits in index.search(texts).tolist():
        leaks[text_idx].append(
            {"item_id": item_ids[item_idx], "start": start, "end": end, "edits": edits}
        )
    return leaks


def _partition_benchmark(
    benchmark: DataFrame, tolerance: MatchTolerance, index_passages: int
) -> list[DataFrame]:
    """Hash-partition the benchmark items into one or more lazily loaded blocks, any of which may be empty."""
    items = store(prepare_benchmark_items(benchmark, tolerance))
    n_chars = items.agg(F.sum(F.length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_chars / (index_passages * tolerance.passage_chars))
    block_expr = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.where(block_expr == block_id) for block_id in range(n_blocks)]


def _leak_search_expr(block: DataFrame, tolerance: MatchTolerance) -> Column:
    """Build an expression that lists the spans of a row's text that match the block's items.

    The items are shipped in the UDF closure and indexed once per task.
    """
    items = block.toArrow()
    if not len(items):
        return F.array().cast(from_arrow_type(_LEAKS_TYPE))

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(items["text"].combine_chunks(), tolerance)
        item_ids = items["item_id"].to_pylist()
        for texts in batches:
            leaks = [
                spans
                for chunk in slice_by_text_bytes(texts)
                for spans in _find_leaks_in_texts(texts[chunk], index, item_ids)
            ]
            yield pa.array(leaks, _LEAKS_TYPE)

    return find_leaks_udf(text_or_empty())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_passages: int = MAX_INDEX_PASSAGES,
) -> DataFrame:
    """Find every document span that matches a benchmark item.

    Returns ``doc_id``, ``item_id``, ``start`` and exclusive ``end`` in code points, and ``edits``, the edit distance
    of the span's closest passage. Null and empty texts are ignored on both sides. Duplicate rows count once, and an
    item without an id is reported with a null ``item_id``.
    """
    texts = select_texts(docs)
    blocks = _partition_benchmark(benchmark, tolerance, index_passages)

    def search_block(block: DataFrame) -> DataFrame:
        return texts.select("doc_id", F.inline(_leak_search_expr(block, tolerance)))

    return reduce(
        DataFrame.union,
        [
            *(store(search_block(block)) for block in blocks[:-1]),
            search_block(blocks[-1]),
        ],
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_passages: int = MAX_INDEX_PASSAGES,
) -> DataFrame:
    """Return the documents for which ``find_leaks`` reports no matches."""
    clean_docs = dedup_by_doc_id(docs)
    for block_id, block in enumerate(
        _partition_benchmark(benchmark, tolerance, index_passages)
    ):
        clean_docs = store(clean_docs) if block_id else clean_docs
        clean_docs = clean_docs.where(F.size(_leak_search_expr(block, tolerance)) == 0)
    return clean_docs
