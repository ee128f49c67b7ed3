"""Substring deduplication: remove long passages that appear in an earlier document, using Aho-Corasick automata.

The dictionary of repeated passages grows with the corpus, so it cannot fit in one task, and scanning every document
against every part of it would take quadratic time. Instead, documents are hash-partitioned into shards. Each shard
builds automata from its candidate passages and scans all its documents with them. Hashes are used only to select
candidates; words are removed only after an exact match by an automaton.
"""

import math
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import arrays
from tripflow.llm.corpus import select_texts
from tripflow.llm.passages import PassageDictionary

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "kept_text string"
)


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each id as two characters from disjoint alphabets. The first is small because edge lookup is linear."""
    code_points = np.column_stack([1 + word_ids % 64, 0x10000 + word_ids // 64])
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _find_occurrences(
    words: pa.Array, sections: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and ``first_doc_id`` of every occurrence of the sections' passages in ``words``."""
    section_words, offsets = arrays.split_words(sections["text"])
    encoded = section_words.dictionary_encode()
    passages = sections["passages"].flatten()
    section_indices = arrays.lengths_to_row_indices(
        pc.list_value_length(sections["passages"]).to_numpy()
    )
    starts = (
        offsets[section_indices]
        + passages.field("start").to_numpy()
        - sections["start"].to_numpy()[section_indices]
    )
    lengths = passages.field("n_words").to_numpy()

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    section_chars = _encode_word_ids(encoded.indices.to_numpy())
    for passage_id, (start, length) in enumerate(
        zip(starts.tolist(), lengths.tolist(), strict=True)
    ):
        automaton.add_word(section_chars[2 * start : 2 * (start + length)], passage_id)
    automaton.make_automaton()

    word_ids = (
        pc.index_in(words, encoded.dictionary)
        .fill_null(len(encoded.dictionary))
        .to_numpy()
    )
    last_char_pos, passage_ids = (
        np.fromiter(
            chain.from_iterable(automaton.iter(_encode_word_ids(word_ids))), np.int64
        )
        .reshape(-1, 2)
        .T
    )
    ends = last_char_pos // 2 + 1
    return (
        ends - lengths[passage_ids],
        ends,
        sections["first_doc_id"].to_numpy()[section_indices[passage_ids]],
    )


def _build_result_table(
    doc_ids: np.ndarray, words: pa.Array, offsets: np.ndarray, is_removed: np.ndarray
) -> pa.Table:
    n_words = np.diff(offsets)
    n_removed = arrays.row_sums(is_removed, offsets)
    doc_indices = arrays.lengths_to_row_indices(n_words)
    run_bounds = np.append(arrays.run_starts(doc_indices, is_removed), len(is_removed))
    removed_runs = np.flatnonzero(is_removed[run_bounds[:-1]])
    span_docs = doc_indices[run_bounds[removed_runs]]
    spans = [
        run_bounds[removed_runs] - offsets[span_docs],
        run_bounds[removed_runs + 1] - offsets[span_docs],
    ]
    span_offsets = np.searchsorted(span_docs, np.arange(len(offsets)))
    kept_words = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(n_words - n_removed), words.filter(~is_removed)
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": n_words,
            "n_removed": n_removed,
            "removed": pa.ListArray.from_arrays(
                span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
            ),
            "kept_text": pc.binary_join(kept_words, " "),
        }
    )


def _dedup_shard(
    documents: pa.Table, sections: pa.Table, automaton_words: int
) -> pa.Table:
    doc_ids = documents["doc_id"].to_numpy()
    words, offsets = arrays.split_words(documents["text"].combine_chunks())
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    for batch in sections.combine_chunks().to_batches():
        passages = batch["passages"]
        section_offsets = arrays.lengths_to_offsets(
            pc.list_value_length(passages).to_numpy()
        )
        sizes = arrays.row_sums(
            passages.flatten().field("n_words").to_numpy(), section_offsets
        )
        for chunk in arrays.slice_by_size(sizes, automaton_words):
            starts, ends, first_doc_ids = _find_occurrences(words, batch[chunk])
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            is_duplicate = (ends <= offsets[doc_indices + 1]) & (
                first_doc_ids < doc_ids[doc_indices]
            )
            np.add.at(coverage_deltas, starts[is_duplicate], 1)
            np.add.at(coverage_deltas, ends[is_duplicate], -1)
    return _build_result_table(
        doc_ids, words, offsets, np.cumsum(coverage_deltas[:-1]) > 0
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    shard_bytes: int = 4 << 20,
    automaton_words: int = 300_000,
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and repeats within a single document are kept. Returns ``doc_id``, ``n_words``, ``n_removed``, the
    ``removed`` word ranges and ``kept_text`` (the remaining words joined by single spaces). Null or empty texts have
    no words. Rows with the same ``doc_id`` count as one document, which is never deduplicated against itself.

    Each task holds about ``shard_bytes`` of text and one automaton of about ``automaton_words`` words at a time.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = select_texts(docs)
    corpus_bytes = (
        texts.agg(F.sum(F.octet_length("text") + arrays.ROW_BYTES)).first()[0] or 1
    )
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(corpus_bytes / shard_bytes)))
    sections = PassageDictionary(texts, window_words).sharded(shard)

    def deduplicate(documents: pa.Table, shard_sections: pa.Table) -> pa.Table:
        return _dedup_shard(documents, shard_sections, automaton_words)

    by_shard = sections.select(
        "shard", "first_doc_id", "start", "passages", "text"
    ).groupBy("shard")
    return (
        texts.withColumn("shard", shard)
        .groupBy("shard")
        .cogroup(by_shard)
        .applyInArrow(deduplicate, _RESULT_SCHEMA)
    )
