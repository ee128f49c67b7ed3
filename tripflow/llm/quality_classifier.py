"""Document quality scoring with a k-nearest-neighbours (k-NN) classifier.

Texts are converted to TF-IDF vectors, with IDF computed over the whole corpus, and projected into a latent semantic
(LSA) space fitted on the labelled examples. The example vectors are broadcast and compared with every document.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm import arrays
from tripflow.llm.corpus import select_texts, dedup_by_doc_id, text_or_empty

# Number of terms in each feature family: hashed words, word prefixes, word endings, word lengths,
# a flag for repeating the previous word, and a flag for repeating an earlier word trigram.
_TERMS_PER_FAMILY = (512, 36, 256, 16, 2, 2)
N_TERMS = sum(_TERMS_PER_FAMILY)

_PRODUCTS_AT_ONCE = 1_000_000

# Avoids division by zero in the distance weights when a document is identical to an example.
_MIN_DISTANCE = 0.01


def _build_byte_classes() -> np.ndarray:
    """Map each byte to a class: 0 lowercase, 1 uppercase, 2 digit, 3 period or comma, 4 non-ASCII, 5 other."""
    classes = np.repeat([5, 4], 128)
    for class_id, chars in enumerate(
        (string.ascii_lowercase, string.ascii_uppercase, string.digits, ".,")
    ):
        classes[list(chars.encode())] = class_id
    return classes


_BYTE_CLASSES = _build_byte_classes()
_WORD_ENDING_CLASSES = np.where(_BYTE_CLASSES == 5, np.arange(256), _BYTE_CLASSES)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix. Each word contributes one count to each feature family."""
    words, offsets = arrays.split_words(texts)
    data, byte_offsets = arrays.get_bytes_and_offsets(words)
    doc_indices = arrays.lengths_to_row_indices(np.diff(offsets))
    hashes = arrays.hash_strings(words)
    first_pos = byte_offsets[:-1]
    last_pos = byte_offsets[1:] - 1
    word_indices = np.arange(len(words))
    has_previous = word_indices > offsets[doc_indices]
    trigrams = arrays.rolling_hashes(
        hashes, word_indices, np.minimum(offsets[doc_indices + 1] - word_indices, 3)
    )
    trigrams = np.sort(doc_indices << 40 | (trigrams >> np.uint64(24)).view(np.int64))
    families = (
        (hashes % np.uint64(_TERMS_PER_FAMILY[0])).view(np.int64),
        6 * _BYTE_CLASSES[data[first_pos]]
        + _BYTE_CLASSES[data[np.minimum(first_pos + 1, last_pos)]],
        _WORD_ENDING_CLASSES[data[last_pos]],
        np.minimum(last_pos - first_pos, 15),
        has_previous & (hashes == np.roll(hashes, 1)),
        has_previous & (trigrams == np.roll(trigrams, 1)),
    )
    counts = [
        np.bincount(doc_indices * size + terms, minlength=len(texts) * size).reshape(
            -1, size
        )
        for terms, size in zip(families, _TERMS_PER_FAMILY, strict=True)
    ]
    return np.hstack(counts).astype(np.float32)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class QualityModel(NamedTuple):
    """A fitted k-NN model: the LSA projection matrix, plus the unit vectors and labels of the training examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalized embedding of each text, or a zero vector if the text has no words."""
        return _normalize_rows(np.sqrt(term_counts(texts)) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distance-weighted mean label of each vector's nearest neighbours."""
        if not len(self.labels):
            return np.ones(len(vectors))
        scores = np.zeros(len(vectors))
        k = min(self.neighbours, len(self.labels))
        for chunk in arrays.slice_by_size(
            np.full(len(vectors), len(self.labels)), _PRODUCTS_AT_ONCE
        ):
            similarities = vectors[chunk] @ self.examples.T
            # Include ties with the k-th neighbour so the result does not depend on example order.
            rows, nearest = np.nonzero(
                similarities >= np.partition(similarities, -k)[:, [-k]] - 1e-12
            )
            weights = (1 - similarities[rows, nearest] + _MIN_DISTANCE) ** -2
            scores[chunk] = np.bincount(
                rows, weights * self.labels[nearest]
            ) / np.bincount(rows, weights)
        return np.where(vectors.any(axis=1), scores, self.labels.mean())


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_TERMS + 1, np.int64)
        for batch in arrays.split_batches(batches):
            doc_freqs += np.append(
                np.count_nonzero(term_counts(batch["text"]), axis=0), len(batch)
            )
        yield pa.record_batch({"term": np.arange(N_TERMS + 1), "holders": doc_freqs})

    doc_freqs = np.zeros(N_TERMS + 1)
    for term, total in (
        texts.mapInArrow(count_doc_freqs, "term bigint, holders bigint")
        .groupBy("term")
        .sum("holders")
        .collect()
    ):
        doc_freqs[term] = total
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return term counts and labels for up to ``max_examples`` labelled documents, sampled by ``doc_id`` hash."""
    mean_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            counts = pa.array([row.tobytes() for row in term_counts(batch["text"])])
            yield batch.select(["doc_id", "label"]).append_column("counts", counts)

    rows = sorted(
        texts.join(sample, "doc_id")
        .mapInArrow(count_terms, "doc_id long, label double, counts binary")
        .collect()
    )
    counts = np.frombuffer(b"".join(row.counts for row in rows), np.float32).reshape(
        -1, N_TERMS
    )
    has_words = counts.any(axis=1)
    return counts[has_words], np.array([row.label for row in rows])[has_words]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityModel:
    """Fit a quality model on ``labels``, which assigns a ``label`` of 0 or 1 to a subset of ``doc_id`` values.

    IDF weights are computed over all documents. ``max_examples`` caps the training sample, and thus the broadcast size.
    Null labels and texts without words are excluded, and labels for a duplicate ``doc_id`` are averaged.
    """
    texts = select_texts(docs)
    idf = _inverse_document_frequencies(texts)
    counts, example_labels = _sample_examples(texts, labels, max_examples)
    vectors = _normalize_rows(np.sqrt(counts) * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(vectors.T @ vectors)
    basis = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    return QualityModel(
        idf[:, None] * basis,
        _normalize_rows(vectors @ basis),
        example_labels,
        neighbours,
    )


def _score_expr(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        knn = QualityModel(*broadcast_model.value)
        return pa.array(
            np.concatenate(
                [
                    knn.vote(knn.embed(texts[chunk]))
                    for chunk in arrays.slice_by_text_bytes(texts)
                ]
            )
        )

    return score(text_or_empty())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return a ``score`` between 0 and 1 for each ``doc_id``, based only on its text.

    Null or empty texts get the mean label of the training examples. If the model has no examples, every text
    scores 1. Documents are deduplicated by ``doc_id``.
    """
    return select_texts(docs).select("doc_id", _score_expr(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the documents whose quality score is at least ``threshold``."""
    return dedup_by_doc_id(docs).where(_score_expr(docs, model) >= threshold)
