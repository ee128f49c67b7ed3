import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_values
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_words,
    random_sentence,
    make_edge_case_docs,
)
from tripflow.llm import quality_classifier
from tripflow.llm.quality_classifier import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tripflow.session import literal_table

LABEL_SCHEMA = {"doc_id": "bigint", "label": "int"}


def make_synthetic_text(doc_id):
    """Generate prose-like text, or deliberately low-quality text for two out of every five ids."""
    words = random_words(doc_id, 40)
    low_quality_texts = {0: "!! ".join(words).upper(), 1: " ".join([words[0]] * 40)}
    return low_quality_texts.get(doc_id % 5, " ".join(words))


def test_blockwise_knn_votes_match_full_sort(monkeypatch):
    monkeypatch.setattr(quality_classifier, "_PRODUCTS_AT_ONCE", 700)
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(300, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = QualityModel(
        np.eye(6), vectors[:100], rng.integers(0, 2, 100).astype(float), neighbours=5
    )
    expected = []
    for vector in vectors[100:]:
        cosines, labels = np.array(
            sorted(zip(model.examples @ vector, model.labels, strict=True))[-5:]
        ).T
        expected.append(np.average(labels, weights=(1.01 - cosines) ** -2))
    assert model.vote(vectors[100:]) == pytest.approx(expected)


def test_vote_includes_all_tied_neighbours():
    model = QualityModel(
        np.eye(2),
        np.array([[1.0, 0]] * 4 + [[0, 1]]),
        np.array([1.0, 0, 0, 0, 1]),
        neighbours=1,
    )
    assert model.vote(np.array([[1.0, 0]])) == pytest.approx([0.25])


def test_drops_unseen_low_quality_documents_with_edge_case_rows(spark):
    texts = {doc_id: make_synthetic_text(doc_id) for doc_id in range(200)} | {
        202: None,
        203: "",
        204: random_sentence(1, 100_000),
    }
    label_rows = [(doc_id, int(doc_id % 5 > 1)) for doc_id in range(100)]
    labels = literal_table(
        spark,
        [*label_rows, *label_rows[:9], (None, 1), (150, None), (999, 0)],
        LABEL_SCHEMA,
    )
    docs = make_edge_case_docs(spark, texts)
    model = fit_quality_model(docs, labels, max_examples=60)
    scores = {
        doc_id: row["score"]
        for doc_id, row in collect_by_doc_id(score_quality(docs, model)).items()
    }

    assert (
        len(model.labels) == 60
        and scores.pop(202) == scores.pop(203) == model.labels.mean()
    )
    assert all(
        score > 0.9 if doc_id % 5 > 1 else score < 0.1
        for doc_id, score in scores.items()
    )
    assert model.vote(model.embed(pa.array([texts[150]]))) == pytest.approx(
        [scores[150]]
    )
    filtered_docs = drop_low_quality(docs, model, 0.9)
    assert filtered_docs.dtypes == docs.dtypes and collect_sorted_values(
        filtered_docs, "doc_id"
    ) == sorted(key for key in scores if key % 5 > 1)


def test_accepts_all_documents_without_training_examples(spark):
    docs = documents(spark, {1: "some text", 2: None})
    model = fit_quality_model(docs, literal_table(spark, [(2, 0)], LABEL_SCHEMA))
    assert collect_sorted_values(score_quality(docs, model), "score") == [1, 1]
