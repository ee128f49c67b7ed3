import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_rows
from tests.llm.corpora import documents, random_sentence, make_edge_case_docs
from tripflow.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tripflow.llm.subwords import Subwords

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "the",
    "'s",
    "à",
    "😀",
    "12",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def subwords():
    return Subwords()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_encoding_by_distinct_words_equals_encoding_whole_texts(subwords, texts):
    ids, offsets = subwords.encode(pa.array(texts))
    expected = [subwords.encoding.encode_ordinary(text) for text in texts]
    assert [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ] == expected
    assert subwords.count(pa.array(texts)).tolist() == [
        len(tokens) for tokens in expected
    ]


def test_best_fit_selects_tightest_bin_and_shrinks_bins():
    assert best_fit_decreasing([7, 4, 4, 2], {10: 10}) == [
        (0, 0, 10),
        (1, 0, 10),
        (1, 4, 10),
        (1, 8, 10),
    ]
    assert best_fit_decreasing([6, 6, 6], {6: 7, 10: 10}) == [
        (0, 0, 6),
        (1, 0, 6),
        (2, 0, 6),
    ]


def test_new_bins_use_capacity_with_lowest_cost_per_token():
    assert [
        capacity for *_, capacity in best_fit_decreasing([4] * 5, {4: 5, 8: 8})
    ] == [8, 8, 8, 8, 4]
    assert [
        capacity for *_, capacity in best_fit_decreasing([4] * 5, {4: 4, 8: 9})
    ] == [4] * 5


def test_mixed_sequence_lengths_cost_less_than_fixed_max_length():
    rng = random.Random(7)
    sizes = sorted(
        (min(8192, 1 + int(rng.lognormvariate(6.5, 1))) for _ in range(5000)),
        reverse=True,
    )
    mixed_capacities, fixed_capacities = (
        {
            bin_id: capacity
            for bin_id, _, capacity in best_fit_decreasing(sizes, costs)
        }.values()
        for costs in (SEQUENCE_COSTS, {8192: SEQUENCE_COSTS[8192]})
    )
    assert sum(sizes) / sum(mixed_capacities) > 0.995
    assert sum(map(SEQUENCE_COSTS.get, mixed_capacities)) < 0.97 * sum(
        map(SEQUENCE_COSTS.get, fixed_capacities)
    )


def test_sequences_contain_every_document_exactly_once(spark, subwords):
    texts = {
        doc_id: random_sentence(doc_id % 40, 1 + doc_id % 40) for doc_id in range(150)
    }
    texts |= {
        200: None,
        201: "",
        202: random_sentence(1, 8000),
        203: "x" * 30_000,
        204: " the" * 255,
        205: " the" * 256,
    }
    docs = make_edge_case_docs(spark, texts)
    costs = {64: 70, 128: 130, 256: 270}
    placements = pack_documents(docs, subwords, costs, group_pieces=100)
    placement_rows = sorted(collect_rows(placements))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(docs, placements, subwords, costs).collect()
    }

    tokens_by_doc = {doc_id: [] for doc_id in texts}
    token_counts = Counter()
    for doc_id, _, n_tokens, sequence_id, position, capacity in placement_rows:
        assert len(sequences[sequence_id].token_ids) == capacity
        tokens_by_doc[doc_id] += sequences[sequence_id].token_ids[
            position : position + n_tokens
        ]
        token_counts[sequence_id] += n_tokens
    assert all(tokens.pop() == subwords.end_id for tokens in tokens_by_doc.values())
    assert all(
        subwords.encoding.decode(tokens_by_doc[doc_id]) == (text or "")
        for doc_id, text in texts.items()
    )
    assert all(
        len(row.token_ids) == min(n for n in costs if n >= token_counts[key])
        for key, row in sequences.items()
    )
    assert [row[:3] for row in placement_rows if row[0] >= 204] == [
        (204, 0, 256),
        (205, 0, 256),
        (205, 1, 1),
    ]
    assert (
        sorted(
            collect_rows(
                pack_documents(
                    documents(spark, texts).repartition(3), subwords, costs, 100
                )
            )
        )
        == placement_rows
    )
