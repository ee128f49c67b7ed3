"""Tests that the language models avoid redundant computation and unnecessary memory use."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow.llm import arrays
from tripflow.llm.attention import Architecture, AttentionModel
from tripflow.llm.subwords import Subwords

REFERENCE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Subwords()
    ranks = {
        tokenizer.encoding.decode_single_token_bytes(rank): rank
        for rank in range(tokenizer.end_id)
    }
    return tokenizer, tiktoken.Encoding(
        "published",
        pat_str=REFERENCE_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def test_rechunk_merges_batches_and_preserves_row_order():
    texts = [f"{i:744d}" for i in range(8)] + ["long" * 5000, ""]
    batch = pa.record_batch({"text": texts})
    chunks = list(
        arrays.rechunk_batches(
            [batch[:0], *(batch[start : start + 2] for start in range(0, 10, 2))], 4000
        )
    )
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        texts[:4],
        texts[4:8],
        texts[8:9],
        texts[9:],
    ]
    assert not list(arrays.rechunk_batches([], 4000))


def test_backward_pass_frees_layer_activations():
    model = AttentionModel(np.ones(12), np.arange(12) % 2 == 0, Architecture())
    ids = np.arange(24_000) % 11
    tracemalloc.start()
    model.gradient(ids, np.array([0, len(ids)]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes / len(ids) < 1100


@settings(max_examples=30, deadline=None, database=None)
@given(st.lists(st.text(" \n\t\xa0'stdlrevm1٣é語.-", max_size=40), max_size=8))
def test_tokenizer_matches_reference_split_pattern(encoders, texts):
    tokenizer, reference = encoders
    texts = [*texts, " ".join(map(str, range(9000))), *texts]
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        reference.encode_ordinary(text) for text in texts
    ]
