import math
import random

import duckdb
import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_sentence,
    make_edge_case_docs,
)
from tripflow.llm.attention import Architecture, AttentionModel
from tripflow.llm.language_model import (
    encode_documents,
    score_documents,
    train_language_model,
)
from tripflow.llm.subwords import Subwords
from tripflow.llm.word_model import count_words, unigram_scores
from tripflow.sqlfiles import read_sql_file

SMALL_ARCHITECTURE = Architecture(
    context=6, stride=4, width=4, hidden=5, classes=4, embeddings=8
)
IDS = np.random.default_rng(11).integers(0, 11, 31)
OFFSETS = np.array([0, 0, 3, 7, 12, 31])


@pytest.fixture
def model():
    network = AttentionModel(
        np.arange(12.0) ** 2, np.arange(12) % 3 == 2, SMALL_ARCHITECTURE
    )
    network.weights = np.random.default_rng(12).normal(0, 0.5, len(network.weights))
    return network


def next_token_probabilities(model, input_ids):
    """Compute the reference forward pass for a single position."""
    params = SMALL_ARCHITECTURE.named(model.weights)
    embedded = params["embedding"][model.row_of[input_ids]]
    attention = np.exp(
        embedded @ (embedded[-1] @ params["query"])
        + params["distance_bias"][: len(input_ids)][::-1]
    )
    context = attention @ embedded / attention.sum()
    hidden = (
        params["from_token"] @ embedded[-1]
        + params["from_context"] @ context
        + params["hidden_bias"][:, 0]
    )
    class_scores = np.exp(params["output"] @ np.append(hidden[:-1].clip(0), 1))
    return (class_scores / class_scores.sum())[model.class_of] * np.exp(
        model.log_share_in_class
    )


def test_windows_score_each_token_once_from_earlier_tokens_only(model):
    expected = []
    for start, end in zip(OFFSETS, OFFSETS[1:], strict=False):
        padded = [11, 11, 11, *IDS[start:end], 11]
        log_prob = 0
        for pos in range(end - start + 1):
            probs = next_token_probabilities(
                model, padded[pos - pos % SMALL_ARCHITECTURE.stride : pos + 3]
            )
            assert probs.sum() == pytest.approx(1)
            log_prob += math.log10(probs[padded[pos + 3]])
        expected.append(log_prob)
    assert model.log10_probabilities(IDS, OFFSETS) == pytest.approx(expected)


def test_default_architecture_has_at_least_nine_context_tokens_and_wide_hidden_layer():
    architecture = Architecture()
    network = AttentionModel(np.ones(12), np.arange(12) % 2 == 0, architecture)
    network.weights = np.random.default_rng(14).normal(0, 0.3, len(network.weights))
    for pos in range(9, 70):
        # The effects of changing two tokens are non-additive only if some prediction involves both.
        sequences = np.zeros((4, pos + 1), np.int64)
        sequences[:, pos - 9], sequences[:, pos] = [1, 1, 2, 2], [3, 4, 3, 4]
        scores = network.log10_probabilities(
            sequences.ravel(), np.arange(5) * (pos + 1)
        )
        assert abs(scores @ [1, -1, -1, 1]) > 1e-9
    assert architecture.hidden >= 2 * architecture.width


def test_gradient_matches_finite_differences(model):
    weights = model.weights
    gradient = model.gradient(IDS, OFFSETS)

    def compute_loss(delta):
        model.weights = weights + delta
        return (
            -model.log10_probabilities(IDS, OFFSETS).sum()
            * math.log(10)
            / (len(IDS) + len(OFFSETS) - 1)
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_training_learns_word_order_regardless_of_partitioning(spark):
    rng, tokenizer = random.Random(13), Subwords()
    phrases = [
        " the cat sat on a mat",
        " my dog ran to his home",
        " one red bird can fly",
    ]
    texts = {doc_id: "".join(rng.choices(phrases, k=100)) for doc_id in range(300)}
    texts |= {
        300: " " + " ".join(rng.sample(texts[299].split(), 500)),
        301: None,
        302: "",
        303: texts[0] * 200,
    }
    encoded = encode_documents(make_edge_case_docs(spark, texts), tokenizer)
    trained, retrained = (
        train_language_model(
            encoded.where("doc_id < 290").repartition(n_partitions),
            tokenizer,
            shard_tokens=40_000,
        )
        for n_partitions in (1, 3)
    )
    actual = collect_by_doc_id(score_documents(encoded, trained))
    assert trained.weights == pytest.approx(retrained.weights, abs=1e-4)
    assert actual[299]["perplexity"] < 4 and actual[300]["perplexity"] > 17
    assert (
        actual[301] == actual[302]
        and actual[301]["n_subwords"] == 0
        and actual[301]["score"] < 0
    )
    assert actual[303]["score"] == pytest.approx(200 * actual[0]["score"], rel=0.1)


def test_unigram_scores_match_reference_sql_for_common_and_rare_words(spark):
    texts = {
        doc_id: f"The THE Été été {random_sentence(doc_id % 50, 20)}\t{'long' * 20}"
        for doc_id in range(400)
    }
    texts |= {
        400: None,
        401: "",
        402: " \n",
        403: random_sentence(1, 50_000),
        404: "unknown\xa0words only",
    }
    docs = make_edge_case_docs(spark, texts)
    actual = unigram_scores(
        docs, count_words(docs.where("doc_id < 402")), broadcast_words=20
    )
    conn = duckdb.connect()
    conn.register("documents", documents(spark, texts).toArrow())
    conn.execute(
        "CREATE TABLE held_out AS SELECT doc_id FROM documents WHERE doc_id >= 402"
    )
    assert_same_rows(
        collect_rows(actual),
        conn.sql(read_sql_file("tripflow.llm", "unigram_scores")).fetchall(),
    )
