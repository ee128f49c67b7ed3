"""Batched byte-level BPE tokenization with a pretrained vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tripflow.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex, applied before BPE merges. The atomic group does not change the matches,
# but lets its alternatives be evaluated in one step instead of by backtracking.
SPLIT_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Larger batches have a higher share of duplicate words, which are encoded only once.
BATCH_BYTES = 8 << 20

# BPE merging is quadratic in word length, so longer words are encoded in chunks.
_MAX_WORD_LENGTH = 4096

# Words per batch when gathering token ids, sized so the indices fit in the CPU cache.
_WORD_BATCH_SIZE = 8192

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WHITE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


def _ends_word(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that is true where the character before each position is definitely not whitespace."""
    last_bytes = data[ends - 1]
    is_non_space = ~arrays.is_space(last_bytes)
    non_ascii = np.flatnonzero(last_bytes >= 128)
    is_non_space[non_ascii] = ~np.isin(
        data[ends[non_ascii] - 2].astype(np.int64) * 256 + last_bytes[non_ascii],
        _WHITE_SPACE_SUFFIXES,
    )
    return is_non_space


class Subwords:
    """A BPE tokenizer loaded from a ``tiktoken`` rank file, by default from the ``TOKENIZER_DIR`` directory.

    The vocabulary is read on the driver and serialized with the tasks. ``end_id``, the first unused id, is the
    end-of-text token.
    """

    def __init__(self, path: str | None = None):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, file.read_bytes().splitlines())
        }
        self.encoding = tiktoken.Encoding(
            file.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_id = max(ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.end_id)
        self._token_bytes = np.zeros(self.end_id, np.int16)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.opens_word = np.ones(self.end_id + 1, bool)
        self.opens_word[list(ranks.values())] = [token[:1].isspace() for token in ranks]

    def _encode_word(self, word: str) -> list[int]:
        chunks = (
            word[start : start + _MAX_WORD_LENGTH]
            for start in range(0, len(word), _MAX_WORD_LENGTH)
        )
        return [
            token for chunk in chunks for token in self.encoding.encode_ordinary(chunk)
        ]

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count in that array."""
        data, offsets = arrays.get_bytes_and_offsets(words)
        sizes = np.diff(offsets)
        # Words with leading but no trailing whitespace cannot merge with each other, so encode them in one call.
        batchable = (
            arrays.is_space(data[offsets[:-1]])
            & _ends_word(data, offsets[1:])
            & (sizes <= _MAX_WORD_LENGTH)
        )
        batch_ids = self.encoding.encode_to_numpy(
            data[batchable.repeat(sizes)].tobytes().decode(), disallowed_special=()
        )
        bounds = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[batch_ids]),
            arrays.lengths_to_offsets(sizes[batchable]),
        )
        fallback_ids = [
            self._encode_word(word.decode())
            for word in words.filter(~batchable).to_pylist()
        ]

        starts, counts = np.zeros((2, len(words)), np.int64)
        starts[batchable], counts[batchable] = bounds[:-1], np.diff(bounds)
        counts[~batchable] = [len(ids) for ids in fallback_ids]
        starts[~batchable] = (
            len(batch_ids) + arrays.lengths_to_offsets(counts[~batchable])[:-1]
        )
        return (
            np.concatenate([batch_ids, *fallback_ids]).astype(self.id_type),
            starts,
            counts,
        )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at word ends, which no token can span. Return dictionary-encoded words and per-text offsets."""
        data, offsets = arrays.get_bytes_and_offsets(texts)
        spaces = np.flatnonzero(arrays.is_space(data[1:])) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_ends_word(data, spaces)]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_binary_array(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of subword tokens in each text."""
        words, offsets = self._words(texts)
        _, _, counts = self._encode_distinct(words.dictionary)
        return arrays.row_sums(counts.take(words.indices.to_numpy()), offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids (without ``end_id``) and per-text offsets. Each distinct word is encoded only once."""
        words, offsets = self._words(texts)
        flat_ids, starts, counts = self._encode_distinct(words.dictionary)
        word_indices = words.indices.to_numpy()
        id_chunks = [flat_ids[:0]]
        counts = counts.take(word_indices)
        for start in range(0, len(word_indices), _WORD_BATCH_SIZE):
            chunk = slice(start, start + _WORD_BATCH_SIZE)
            id_chunks.append(
                flat_ids.take(
                    arrays.concat_ranges(
                        starts.take(word_indices[chunk]), counts[chunk]
                    )
                )
            )
        return np.concatenate(id_chunks), arrays.lengths_to_offsets(
            arrays.row_sums(counts, offsets)
        )
