import random

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_words,
    make_edge_case_docs,
)
from tripflow.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(texts, width):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        deduped_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results[doc_id] = {
            "n_words": len(words),
            "n_removed": len(removed),
            "kept_text": deduped_text.decode(),
        }
    return results


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 3000), (6, 4), (13, 2)])
def test_overlapping_duplicates_match_brute_force_across_shards_and_automata(
    spark, width, vocabulary
):
    rng = random.Random(width)
    texts = {
        doc_id: " ".join(
            f"w{rng.randrange(vocabulary)}"
            for _ in range(rng.choice([0, 5, 14, 40, 300]))
        )
        for doc_id in range(80)
    }
    actual_df = remove_repeated_passages(
        documents(spark, texts), width, shard_bytes=8000, automaton_words=500
    )
    assert collect_by_doc_id(actual_df.drop("removed")) == brute_force_dedup(
        texts, width
    )


def test_handles_boundaries_frequent_passages_and_edge_cases(spark):
    passage = random_words(1, 70)
    long_passage = random_words(2, 40_000)
    frequent_passage = random_words(3, 55)
    words = {
        1: passage,
        2: ["start", *passage[:50], "end"],
        3: ["start", *passage[5:54], "end"],
        4: [*passage[:30]],
        5: [*passage[30:]],
        6: [word.upper() for word in passage],
        7: random_words(4, 60) * 3,
        8: long_passage,
        9: [*long_passage[:20_000], "changed", *long_passage[20_001:]],
        10: ["echo"] * 200,
        11: ["echo"] * 60,
    }
    words |= {
        doc_id: [*random_words(doc_id, 3), *frequent_passage, f"end{doc_id % 7}"]
        for doc_id in range(100, 700)
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    texts |= {
        12: None,
        13: "",
        14: " \n",
        15: "\t" + "\r\n\x0b".join(passage),
        16: "\xa0".join(passage),
    }
    actual = collect_by_doc_id(
        remove_repeated_passages(make_edge_case_docs(spark, texts), shard_bytes=100_000)
    )
    removed_spans = {
        doc_id: [(span["start"], span["end"]) for span in row.pop("removed")]
        for doc_id, row in actual.items()
    }
    assert actual == brute_force_dedup(texts, 50)
    assert {
        doc_id: spans
        for doc_id, spans in removed_spans.items()
        if spans and doc_id < 102
    } == {
        2: [(1, 51)],
        9: [(0, 20_000), (20_001, 40_000)],
        11: [(0, 60)],
        15: [(0, 70)],
        101: [(3, 58)],
    }
