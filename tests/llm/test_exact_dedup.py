import hashlib
import random

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_sentence,
    make_edge_case_docs,
)
from tripflow.llm.exact_dedup import find_exact_duplicates


def expected_groups(texts, select_keep_id, normalize):
    keys = {doc_id: normalize((text or "").encode()) for doc_id, text in texts.items()}
    groups = {
        key: [doc_id for doc_id in keys if keys[doc_id] == key]
        for key in set(keys.values())
    }
    return {
        doc_id: {
            "keep_id": select_keep_id(groups[key]),
            "group_size": len(groups[key]),
            "kept": doc_id == select_keep_id(groups[key]),
            "text_sha256": hashlib.sha256(key).hexdigest(),
        }
        for doc_id, key in keys.items()
    }


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 4), (11, 2), (10, 3)])
def test_groups_skewed_duplicates_for_any_partitioning_and_fan_in(
    spark, partitions, fan_in
):
    rng = random.Random(1)
    texts = {
        doc_id: "hot" if doc_id % 3 == 0 else f"text {rng.randrange(700)}"
        for doc_id in range(1500)
    }
    actual = find_exact_duplicates(
        documents(spark, texts).repartition(partitions), fan_in=fan_in
    )
    assert collect_by_doc_id(actual) == expected_groups(texts, min, bytes)


def test_handles_edge_case_rows_extreme_ids_and_case_folding(spark):
    long_text = random_sentence(1, 100_000)
    texts = {
        1: "Élan X",
        2: "Élan x",
        3: "élan x",
        4: None,
        5: "",
        6: " ",
        7: long_text,
        8: long_text + "!",
    }
    texts |= {-(2**63): long_text, 2**63 - 1: "ÉLAN X"}
    actual = collect_by_doc_id(
        find_exact_duplicates(
            make_edge_case_docs(spark, texts), keep="largest", fold_case=True
        )
    )
    assert actual == expected_groups(texts, max, bytes.lower)
    assert [actual[doc_id]["keep_id"] for doc_id in (1, 3, 4, -(2**63))] == [
        2**63 - 1,
        3,
        5,
        7,
    ]


def test_rejects_invalid_fan_in(spark):
    with pytest.raises(ValueError, match="fan_in"):
        find_exact_duplicates(documents(spark, {}), fan_in=1)
