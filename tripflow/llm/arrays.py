"""Array helpers for tasks, which handle a batch of texts at a time.

Ragged data is a flat array and *offsets*: the values of row ``i`` are ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays derived from this much text stay in the processor's caches.
CHUNK_BYTES = 512 * 1024

# Empty texts take up room too, so each row counts as this much longer than it is.
ROW_BYTES = 256

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of consecutive rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """For each value of consecutive rows with these lengths, the number of its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that cover all rows, each within the budget or else a single row."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(texts: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of about that many bytes of whole texts."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, budget)


def split_batches(
    batches: Iterable[pa.RecordBatch], budget: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches of about that many bytes of ``text``."""
    for batch in batches:
        for part in slice_by_text_bytes(batch["text"], budget):
            yield batch[part]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """As ``chunks``, but filled up across batches, for work that is done once per chunk."""
    held, size = [], 0

    def joined() -> pa.RecordBatch:
        (batch,) = pa.Table.from_batches(held).combine_chunks().to_batches()
        held.clear()
        return batch

    for piece in split_batches(batches, min(budget, CHUNK_BYTES)):
        piece_size = pc.sum(pc.binary_length(piece["text"])).as_py() + ROW_BYTES * len(
            piece
        )
        if held and size + piece_size > budget:
            yield joined()
            size = 0
        held.append(piece)
        size += piece_size
    if held:
        yield joined()


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and their offsets."""
    wide = strings.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each row of ragged data."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_space(codes: np.ndarray) -> np.ndarray:
    """Which bytes or code points are ASCII white space."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of anything but ASCII white space in each text, and their offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), lengths_to_offsets(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each row of ragged data; zero for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def pack_bytes(
    data: np.ndarray, starts: np.ndarray | slice, lengths: np.ndarray | int
) -> np.ndarray:
    """Up to eight bytes from each start, as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole string."""
    data, offsets = get_bytes_and_offsets(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = mix64(pack_bytes(data, starts, lengths)) + lengths.astype(
        np.uint64
    ) * np.uint64(HASH_MULTIPLIER)
    longer = np.flatnonzero(lengths > 8)
    pieces = (lengths[longer] - 1) // 8
    owners = np.repeat(longer, pieces)
    places = 8 * concat_ranges(1, pieces)
    rest = mix64(
        pack_bytes(data, starts[owners] + places, lengths[owners] - places)
        ^ mix64(places)
    )
    hashes[longer] += row_sums(rest, lengths_to_offsets(pieces), np.uint64)
    return hashes


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """A 64-bit rolling hash of ``hashes[start:start + width]`` for each start."""
    powers = np.cumprod(np.full(len(hashes), HASH_MULTIPLIER, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes) + 1, pow(HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((sums[starts + widths] - sums[starts]) * inverses[starts])
