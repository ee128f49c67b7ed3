import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_words,
    make_edge_case_docs,
)
from tripflow.llm import jaccard_join
from tripflow.llm.components import connected_components
from tripflow.llm.jaccard_join import Similarity, drop_near_duplicates, jaccard_classes
from tripflow.llm.lsh_forest import LSHForest, candidate_edges
from tripflow.session import literal_table


def brute_force_jaccard(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }
    rows_by_id = {doc_id: {"class_id": doc_id, "n_links": 0} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            rows_by_id[left_id]["n_links"] += 1
            rows_by_id[right_id]["n_links"] += 1
            low, high = sorted(
                (rows_by_id[left_id]["class_id"], rows_by_id[right_id]["class_id"])
            )
            for row in rows_by_id.values() if low < high else ():
                row["class_id"] = low if row["class_id"] == high else row["class_id"]
    return rows_by_id


def compute_signatures(texts):
    return LSHForest().signatures(*Similarity().shingle_sets(pa.array(texts)))


def test_links_match_brute_force_with_skewed_cluster_sizes(spark):
    rng, texts = random.Random(3), {}
    for doc_id in range(450):
        words = random_words(0 if doc_id % 3 == 0 else rng.randrange(1, 90), 150)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = f"edit{rng.randrange(5)}"
        texts[doc_id] = " ".join(words)
    docs = documents(spark, texts)
    expected = brute_force_jaccard(texts)
    assert collect_by_doc_id(jaccard_classes(docs, block_documents=32)) == expected
    deduped_docs = drop_near_duplicates(docs, block_documents=32)
    assert collect_sorted_values(deduped_docs, "doc_id") == sorted(
        {row["class_id"] for row in expected.values()}
    )


def test_verification_cost_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    original_verify = jaccard_join._verified
    tile_row_counts = []

    def count_and_verify(tiles, similarity):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, similarity)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    words = random_words(0, 150)
    texts = {
        n: " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(3200)
    }
    actual = jaccard_classes(documents(spark, texts), block_documents=32)
    assert (
        collect_sorted_values(actual, "class_id", "n_links") == [(0, 3199)] * 3200
        and sum(tile_row_counts) < 3300
    )


def test_handles_threshold_boundary_transitive_links_and_edge_case_rows(spark):
    words = random_words(1, 200)
    other_words = random_words(2, 104)
    long_doc = random_words(3, 50_000)
    words_by_doc = {
        1: words[:104],
        2: words[:84],
        3: words[:68],
        4: other_words,
        5: other_words[:83],
        6: long_doc,
        7: long_doc[:41_000],
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_doc.items()}
    texts |= {8: None, 9: "", 10: " "}
    texts |= {
        11: "two words",
        12: "Two\nWORDS",
        13: "two words more",
        14: " ".join(long_doc[:9000]),
    }
    actual = collect_by_doc_id(jaccard_classes(make_edge_case_docs(spark, texts)))
    assert actual == brute_force_jaccard(texts)
    assert [actual[doc_id]["class_id"] for doc_id in texts] == [
        1,
        1,
        1,
        4,
        5,
        6,
        6,
        8,
        8,
        8,
        11,
        11,
        13,
        14,
    ]
    assert [actual[doc_id]["n_links"] for doc_id in (1, 2, 3)] == [1, 2, 1]


def test_pairs_at_threshold_reach_target_recall():
    pairs = [random_words(seed, 54) for seed in range(3000)]
    full, truncated = (
        compute_signatures([" ".join(words[:length]) for words in pairs])
        for length in (54, 44)
    )
    matches = (full == truncated).reshape(len(pairs), LSHForest().trees, -1)
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert (
        matches[:, :, : LSHForest().shortest_prefix(0.8)].all(axis=2).any(axis=1).mean()
        >= LSHForest().recall
    )


def test_shared_boilerplate_produces_few_candidate_edges(spark):
    signatures = compute_signatures(
        [
            " ".join(random_words(0, 50) + random_words(seed, 50))
            for seed in range(1, 1500)
        ]
    )
    _, bucket_sizes = np.unique(
        signatures.reshape(-1, LSHForest().depth)[:, :5], axis=0, return_counts=True
    )
    signatures_df = literal_table(
        spark,
        enumerate(map(bytes, signatures)),
        {"doc_id": "bigint", "signature": "binary"},
    )
    assert (
        candidate_edges(signatures_df, LSHForest(crowd=8), 0.8).count()
        < bucket_sizes[bucket_sizes > 1].sum() / 5
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).shortest_prefix(0.5)


def test_finds_chain_and_star_components_across_tasks(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(leaf, 101) for leaf in range(102, 700)] + [(101, 100)]
    actual = connected_components(
        literal_table(spark, edges, {"doc_id": "bigint", "parent": "bigint"}),
        edges_per_task=200,
    )
    assert sorted(collect_rows(actual)) == [(node, 0) for node in range(40)] + [
        (node, 100) for node in range(100, 700)
    ]
