"""Dictionary of passages that are duplicated across documents.

A *window* is a fixed number of consecutive words. Its *anchor* (minimizer) is the minimum hash of its half-length
n-grams, so identical windows have the same anchor, and about a dozen adjacent windows share one. Only anchors are
shuffled for the whole corpus. Individual windows are then counted only for anchors found in multiple documents.

A *passage* is a run of duplicated windows that always occur together. Each duplicated window belongs to exactly one
passage, and every occurrence of the window is part of an occurrence of the whole passage.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm import arrays
from tripflow.llm.corpus import WHITE_SPACE
from tripflow.llm.shuffles import salted_join, store, no_broadcast

# Adjacent passages overlap in all but a few words, so those that start in the same section share one copy of its text.
_SECTION_WINDOWS = 128


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchor_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's runs of consecutive windows with the same ``anchor``, as ``start`` and ``n_windows``."""
    ngram_size = (width + 1) // 2

    def compute_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words, offsets = arrays.split_words(batch["text"])
            n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
            if not n_windows.any():
                continue
            hashes = arrays.rolling_hashes(
                arrays.hash_strings(words),
                np.arange(len(words) - ngram_size + 1),
                ngram_size,
            )
            anchors = _sliding_min(hashes, width - ngram_size + 1)[
                arrays.concat_ranges(offsets[:-1], n_windows)
            ]
            rows = arrays.lengths_to_row_indices(n_windows)
            run_starts = arrays.run_starts(rows, anchors)
            yield pa.record_batch(
                {
                    "anchor": anchors[run_starts].view(np.int64),
                    "doc_id": batch["doc_id"].take(rows[run_starts]),
                    "start": (
                        run_starts
                        - arrays.lengths_to_offsets(n_windows)[rows[run_starts]]
                    ).astype(np.int32),
                    "n_windows": np.diff(run_starts, append=len(anchors)).astype(
                        np.int32
                    ),
                }
            )

    return texts.mapInArrow(
        compute_anchors, "anchor bigint, doc_id bigint, start int, n_windows int"
    )


def _in_multiple_documents() -> Column:
    return (F.min("doc_id") < F.max("doc_id")).alias("recurs")


def _candidate_documents(texts: DataFrame, width: int) -> DataFrame:
    """Return documents that share an anchor with another document, with the matching spans in ``stretches``."""
    spans = store(_anchor_spans(texts, width))
    anchors = spans.groupBy("anchor").agg(
        F.count("*").alias("n_stretches"), _in_multiple_documents()
    )
    shared_spans = salted_join(
        spans, store(anchors.where("recurs")), "anchor", "n_stretches", how="left_semi"
    )
    spans_by_doc = shared_spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n_windows")).alias("stretches")
    )
    return texts.join(no_broadcast(store(spans_by_doc)), "doc_id")


def _candidate_windows(candidate_docs: DataFrame, width: int) -> DataFrame:
    """Hash each ``window`` in the candidate spans and its ``next_word``, which is 0 at the end of a text."""

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words, offsets = arrays.split_words(batch["text"])
            hashes = arrays.hash_strings(words)
            spans = batch["stretches"].flatten()
            n_windows = spans.field("n_windows").to_numpy()
            span_rows = arrays.lengths_to_row_indices(
                pc.list_value_length(batch["stretches"]).to_numpy()
            )
            rows = span_rows.repeat(n_windows)
            starts = arrays.concat_ranges(spans.field("start").to_numpy(), n_windows)
            flat_starts = offsets[rows] + starts
            next_word_hashes = hashes.take(flat_starts + width, mode="clip").view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "window": arrays.rolling_hashes(hashes, flat_starts, width).view(
                        np.int64
                    ),
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts.astype(np.int32),
                    "next_word": np.where(
                        flat_starts + width < offsets[rows + 1], next_word_hashes, 0
                    ),
                }
            )

    return candidate_docs.mapInArrow(
        hash_windows, "window bigint, doc_id bigint, start int, next_word bigint"
    )


def _passages(windows: DataFrame, width: int) -> DataFrame:
    """Return each passage's position in the first document that contains it, and the hash of its first ``window``."""
    window_stats = windows.groupBy("window").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.min_by("start", "doc_id").alias("start"),
        F.count("*").alias("n_occurrences"),
        (F.min("next_word") != F.max("next_word")).alias("forks"),
        _in_multiple_documents(),
    )
    window_spec = Window.partitionBy("first_doc_id").orderBy("start")
    # If the previous window is always followed by this one and their counts match, the two always occur together.
    continues_passage = (
        (F.lag("start").over(window_spec) == F.col("start") - 1)
        & ~F.lag("forks").over(window_spec)
        & (F.lag("n_occurrences").over(window_spec) == F.col("n_occurrences"))
        & (F.col("start") % _SECTION_WINDOWS != 0)
    )
    return (
        window_stats.where("recurs")
        .withColumn("opens", F.when(continues_passage, 0).otherwise(1))
        .withColumn(
            "passage",
            F.sum("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("first_doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            (F.count("*") + width - 1).cast("int").alias("n_words"),
            F.min_by("window", "start").alias("window"),
            F.max("n_occurrences").alias("n_occurrences"),
        )
        .withColumn(
            "section",
            F.xxhash64("first_doc_id", F.floor(F.col("start") / _SECTION_WINDOWS)),
        )
    )


def _extract_sections(passages: DataFrame, candidate_docs: DataFrame) -> DataFrame:
    sections = passages.groupBy("first_doc_id", "section").agg(
        F.min("start").alias("start"),
        F.max(F.col("start") + F.col("n_words")).alias("end"),
        F.sum("n_occurrences").alias("n_occurrences"),
        F.collect_list(F.struct("start", "n_words")).alias("passages"),
    )
    sections_by_doc = sections.groupBy(F.col("first_doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct(*sections.columns)).alias("sections")
    )
    words = F.regexp_extract_all("text", F.lit(f"[^{WHITE_SPACE}]+"), 0)

    def add_section_texts(words: Column) -> Column:
        def add_text(section: Column) -> Column:
            section_words = F.slice(
                words, section.start + 1, section.end - section.start
            )
            return section.withField("text", F.array_join(section_words, " "))

        return F.transform("sections", add_text)

    # Bind the words to a lambda argument so the text is split once per document instead of once per section.
    sections_with_text = F.flatten(F.transform(F.array(words), add_section_texts))
    return candidate_docs.join(no_broadcast(sections_by_doc), "doc_id").select(
        F.inline(sections_with_text)
    )


class PassageDictionary:
    """The duplicated passages in ``texts``, materialized in the checkpoint directory.

    ``passages`` has one row per passage. ``sections`` holds their text: each row has the ``first_doc_id``, the
    section's ``start`` and ``text``, and the ``start`` and ``n_words`` of the ``passages`` that begin in it.
    """

    def __init__(self, texts: DataFrame, window_words: int):
        candidate_docs = store(_candidate_documents(texts, window_words))
        self._windows = _candidate_windows(candidate_docs, window_words)
        self.passages = store(_passages(self._windows, window_words))
        self.sections = store(_extract_sections(self.passages, candidate_docs))

    def sharded(self, shard_expr: Column) -> DataFrame:
        """Replicate each section to every document ``shard`` in which one of its passages can begin."""
        windows = self._windows.select("window", shard_expr.alias("shard"))
        first_windows = self.passages.select("window", "section", "n_occurrences")
        matches = salted_join(
            windows, first_windows, "window", "n_occurrences", spread_by="shard"
        )
        section_shards = store(matches.select("section", "shard").distinct())
        return salted_join(
            section_shards, self.sections, "section", "n_occurrences", spread_by="shard"
        )
