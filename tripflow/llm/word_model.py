"""A word-level unigram model with add-one smoothing, used as a baseline for language model scores.

A text is tokenized into its ASCII-lowercased words, followed by one end token.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import arrays
from tripflow.llm.corpus import select_texts
from tripflow.llm.shuffles import salted_join, store

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""

_BATCH_BYTES = 8 << 20
# Each lookup rebuilds the hash table of common words, so use larger batches to amortize the cost.
_LOOKUP_BYTES = 32 << 20
_MAX_COMMON_WORD_LENGTH = 32


def count_words(docs: DataFrame) -> DataFrame:
    """Compute and materialize the corpus-wide ``frequency`` of each ``word``, including ``END_TOKEN``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            word_counts = arrays.split_words(pc.ascii_lower(batch["text"]))[
                0
            ].value_counts()
            yield pa.record_batch(word_counts.flatten(), ["word", "frequency"])
            yield pa.record_batch({"word": [END_TOKEN], "frequency": [len(batch)]})

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition, "word string, frequency bigint")
    )
    return store(
        partial_counts.groupBy("word").agg(F.sum("frequency").alias("frequency"))
    )


def _common_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` of the most frequent short words, using a histogram cutoff to avoid a sort."""
    short_words = counts.where(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    frequency_bucket = F.floor(F.log2("frequency"))
    selected_buckets, n_words = [], 0
    for bucket, size in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        n_words += size
        if n_words <= max_words:
            selected_buckets.append(bucket)
    return (
        short_words.where(frequency_bucket.isin(selected_buckets))
        .toArrow()
        .combine_chunks()
    )


def _score_common_words(texts: DataFrame, common_words: pa.Table) -> DataFrame:
    """Return each document's ``n_words``, the ``log_sum`` over its common words, and its list of ``rare`` words."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(common_words)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(
            np.log10(broadcast_vocab.value["frequency"].to_numpy() + 1), 0
        )
        for batch in arrays.rechunk_batches(batches, _LOOKUP_BYTES):
            words, offsets = arrays.split_words(pc.ascii_lower(batch["text"]))
            vocab_indices = (
                pc.index_in(words, broadcast_vocab.value["word"])
                .fill_null(-1)
                .to_numpy()
            )
            rare_indices = np.flatnonzero(vocab_indices < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets),
                    "log_sum": arrays.row_sums(
                        log_counts[vocab_indices], offsets, np.float64
                    ),
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare_indices, offsets), words.take(rare_indices)
                    ),
                }
            )

    return texts.mapInArrow(
        score_partition,
        "doc_id bigint, n_words bigint, log_sum double, rare array<string>",
    )


def unigram_scores(
    docs: DataFrame, counts: DataFrame, broadcast_words: int = 500_000
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` and ``base_score`` per ``doc_id``.

    The score sums ``log10((frequency + 1) / (train_tokens + distinct tokens + 1))``. A null or empty text has only
    the end token. Up to ``broadcast_words`` of the most frequent words are broadcast for a map-side lookup and the
    rest use a salted join, so the result is exact for any vocabulary size.
    """
    end_sum = F.sum(F.when(F.col("word") == END_TOKEN, F.col("frequency")))
    total, vocab_size, n_ends = (
        value or 0
        for value in counts.agg(F.sum("frequency"), F.count("*"), end_sum).first()
    )
    common_scores = store(
        _score_common_words(select_texts(docs), _common_words(counts, broadcast_words))
    )
    rare_words = salted_join(
        common_scores.select("doc_id", F.explode("rare").alias("word")),
        counts,
        "word",
        "frequency",
    )
    rare_scores = rare_words.groupBy("doc_id").agg(
        F.count("*").alias("n_rare_known"),
        F.sum(F.log10(F.col("frequency") + 1)).alias("rare_log_sum"),
    )
    n_tokens = F.col("n_words") + 1
    log_sum = F.col("log_sum") + F.col("rare_log_sum") + F.log10(F.lit(n_ends + 1))
    return (
        common_scores.join(rare_scores, "doc_id", "left")
        .fillna(0, ["n_rare_known", "rare_log_sum"])
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (
                F.col("n_words")
                - F.size("rare")
                + F.col("n_rare_known")
                + int(n_ends > 0)
            ).alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            (log_sum - n_tokens * F.log10(F.lit(total + vocab_size + 1))).alias(
                "base_score"
            ),
        )
    )
