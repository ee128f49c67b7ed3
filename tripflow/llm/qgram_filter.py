"""Approximate matching of item passages against a batch of texts, using a q-gram filter and banded alignment.

By the q-gram lemma, if a passage of ``m`` characters occurs with at most ``k`` edits, at least ``m + 1 - q * (k + 1)``
of its q-grams are preserved, on at most ``k + 1`` adjacent diagonals. Each item's q-grams are indexed once, hits are
counted in a sliding window along overlapping bands of diagonals, and only passages that reach this bound are
aligned. The filter has no false negatives, regardless of where a passage starts within its item.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm import arrays

_HITS_AT_ONCE = 1_000_000
_ALIGNMENT_BATCH_SIZE = 4096
_ROW_BATCH_SIZE = 16
_MAX_SLOT_BITS = 23
_SENTINEL_CHAR = 0xFFFFFFFF

# An alignment can use its edit budget on the text around a match, so it only extends the merged span if it adds
# more than this many characters per extra edit.
_EDGE_CHARS_PER_EDIT = 3


@dataclass(frozen=True)
class MatchTolerance:
    """Criteria for a contamination match: any passage of an item, with up to ``error_rate`` edits per character.

    A passage is any ``passage_chars`` consecutive characters. Any ``passage_words`` consecutive words, or a whole
    item, also count if they are shorter than that. Passages under ``min_chars``, such as "yes", are ignored because
    they match by chance. Matching is case-insensitive and collapses consecutive whitespace.
    """

    passage_chars: int = 96
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24
    passage_words: int = 13

    def __post_init__(self):
        if (
            not 1 <= self.q <= min(8, self.min_chars)
            or self.min_chars > self.passage_chars
        ):
            raise ValueError("q must be 1 to 8, and q <= min_chars <= passage_chars")
        if not 0 <= self.error_rate < 1 / self.q:
            raise ValueError(
                "error_rate must be below 1 / q, or edits could destroy every q-gram"
            )
        if self.passage_words < 1:
            raise ValueError("passage_words must be at least 1")

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edits for each passage length, capped so that at least one q-gram is preserved."""
        return np.minimum(
            np.floor(lengths * self.error_rate + 1e-9).astype(np.int64),
            lengths // self.q - 1,
        )


def _merge_overlapping(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches for each text and item. Each column holds text, item, start, end and edits."""
    text_idx, items, starts, ends, edits = matches[:, np.lexsort(matches[2::-1])]
    group_offsets = (
        arrays.lengths_to_row_indices(
            np.diff(arrays.run_starts(text_idx, items), append=len(text_idx))
        )
        << 32
    )
    run_starts = np.flatnonzero(
        group_offsets + starts
        > np.append(-1, np.maximum.accumulate(group_offsets + ends)[:-1])
    )
    run_ids = arrays.lengths_to_row_indices(np.diff(run_starts, append=len(text_idx)))
    costs = edits * _EDGE_CHARS_PER_EDIT
    start_idx, end_idx = (
        np.lexsort([edits, costs + edge, run_ids])[run_starts]
        for edge in (starts, -ends)
    )
    return np.stack(
        [
            text_idx[run_starts],
            items[run_starts],
            starts[start_idx],
            ends[end_idx],
            np.minimum.reduceat(edits, run_starts),
        ]
    )


class PassageIndex:
    """Inverted q-gram index of item passages. Items must be single-spaced and at least ``min_chars`` long."""

    def __init__(self, items: pa.Array, tolerance: MatchTolerance):
        self.q = tolerance.q
        self.longest = tolerance.passage_chars
        # A band spans two adjacent bins of diagonals, so any k + 1 consecutive diagonals fit within one band.
        self.bin_bits = int(tolerance.edit_budget(np.array(self.longest))).bit_length()
        self.band = 2 << self.bin_bits
        self.codes, self.item_starts = self._code_points(items)
        item_lengths = pc.utf8_length(items).to_numpy().astype(np.int64)

        self.starts, self.lengths = self._passages(item_lengths, tolerance)
        self.budgets = tolerance.edit_budget(self.lengths).astype(np.int32)
        self.least_hits = self.lengths + 1 - self.q * (self.budgets + 1)
        self.passage_offsets = arrays.lengths_to_offsets(
            np.bincount(self.starts, minlength=len(self.codes))
        ).astype(np.int32)
        # For each q-gram, the minimum number of hits required by any passage that contains it.
        self.least_around = np.ones(len(self.codes), np.int32)
        for min_hits in np.unique(self.least_hits)[::-1]:
            starts = self.starts[self.least_hits == min_hits]
            lengths = self.lengths[self.least_hits == min_hits]
            ends = np.maximum.accumulate(starts + lengths - self.q + 1)
            starts[1:] = np.maximum(starts[1:], ends[:-1])
            self.least_around[arrays.concat_ranges(starts, ends - starts)] = min_hits

        positions = arrays.concat_ranges(self.item_starts, item_lengths - self.q + 1)
        self.slot_bits = min(_MAX_SLOT_BITS, len(positions).bit_length() + 3)
        slots = self._slots(self.codes)[positions]
        self.entries = positions[np.argsort(slots)].astype(np.int32)
        slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits)
        self.occupied = slot_sizes > 0
        self.slot_offsets = arrays.lengths_to_offsets(slot_sizes).astype(np.int32)

    def _passages(
        self, item_lengths: np.ndarray, tolerance: MatchTolerance
    ) -> np.ndarray:
        """Return the start and length of every passage, sorted by start."""
        widths = np.minimum(item_lengths, self.longest)
        counts = item_lengths - widths + 1
        char_passages = np.stack(
            [arrays.concat_ranges(self.item_starts, counts), widths.repeat(counts)]
        )

        word_boundaries = (
            np.flatnonzero(
                np.diff((self.codes != ord(" ")) & (self.codes != _SENTINEL_CHAR))
            )
            + 1
        )
        ends = word_boundaries[2 * tolerance.passage_words - 1 :: 2]
        starts = word_boundaries[: 2 * len(ends) : 2]
        items = self._items_at(starts)
        lengths = ends - starts
        is_valid = (
            (items == self._items_at(ends))
            & (tolerance.min_chars <= lengths)
            & (lengths < widths[items])
        )
        passages = np.hstack(
            [char_passages, np.stack([starts, lengths])[:, is_valid]]
        ).astype(np.int32)
        return passages.take(np.argsort(passages[0], kind="stable"), axis=1)

    def _items_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.item_starts, places, "right") - 1

    def _code_points(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the lowercased texts and the start offset of each text.

        Texts are separated by sentinel padding that no alignment can cross.
        """
        padding = "\0" * self.band
        joined = padding.join(["", *pc.utf8_lower(texts).to_pylist(), ""])
        codes = np.frombuffer(bytearray(joined, "utf-32-le"), np.uint32)
        padding_starts = arrays.lengths_to_offsets(
            pc.utf8_length(texts).to_numpy() + self.band
        )
        codes[
            arrays.concat_ranges(
                padding_starts, np.full(len(padding_starts), self.band)
            )
        ] = _SENTINEL_CHAR
        return codes, padding_starts[:-1] + self.band

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions only add hits, so the lemma still holds."""
        qgrams = arrays.pack_bytes(codes.astype(np.uint8), slice(len(codes)), self.q)
        qgrams *= np.uint64(arrays.HASH_MULTIPLIER)
        qgrams >>= np.uint64(64 - self.slot_bits)
        return qgrams.view(np.int64)

    def _hits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted hits for overlapping text chunks, packed as band (high 32 bits) and index position (low 32)."""
        slots = self._slots(codes)
        text_positions = np.flatnonzero(self.occupied.take(slots))
        slots = slots[text_positions]
        slot_starts = self.slot_offsets.take(slots)
        counts = self.slot_offsets.take(slots + 1) - slot_starts
        for chunk in arrays.slice_by_size(counts, _HITS_AT_ONCE):
            chunk = slice(chunk.start, chunk.stop + self.longest + self.band)
            postings = self.entries.take(
                arrays.concat_ranges(slot_starts[chunk], counts[chunk])
            )
            hits = (
                (text_positions[chunk].repeat(counts[chunk]) - postings)
                >> self.bin_bits
                << 32
            ) + postings
            hits = np.concatenate([hits, hits - (1 << 32)])
            hits.sort()
            yield hits

    def _candidates(self, hits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield passages with enough hits in a band, and their text start offsets on the band's lowest diagonal."""
        max_span = self.longest - self.q
        positions = hits & 0xFFFFFFFF
        padded_hits = np.append(hits, hits[-1] + (1 << 32))
        spans = (
            padded_hits.take(
                np.arange(-1, len(hits) - 1) + self.least_around.take(positions),
                mode="clip",
            )
            - hits
        )
        # A hit followed by too few nearby hits cannot be a passage's first hit. This prunes nearly all hits up front.
        seeds = np.flatnonzero(spans <= max_span)
        # Each passage is evaluated at its first hit, so it must start after the previous hit.
        lookback = np.minimum(
            max_span - spans[seeds],
            np.where(seeds, hits[seeds] - hits[seeds - 1] - 1, max_span),
        )
        range_starts = self.passage_offsets.take(
            positions[seeds] - lookback, mode="clip"
        )
        counts = self.passage_offsets.take(positions[seeds] + 1) - range_starts
        for chunk in arrays.slice_by_size(counts, _HITS_AT_ONCE):
            passages = arrays.concat_ranges(range_starts[chunk], counts[chunk])
            hit_idx = seeds[chunk].repeat(counts[chunk])
            bands = hits.take(hit_idx) >> 32
            starts = self.starts.take(passages)
            last_hits = padded_hits.take(
                hit_idx + self.least_hits.take(passages) - 1, mode="clip"
            )
            candidate_idx = np.flatnonzero(
                last_hits
                <= (bands << 32) + starts + self.lengths.take(passages) - self.q
            )
            for start in range(0, len(candidate_idx), _ALIGNMENT_BATCH_SIZE):
                batch_idx = candidate_idx[start : start + _ALIGNMENT_BATCH_SIZE]
                yield passages[batch_idx], (bands[batch_idx] << self.bin_bits) + starts[
                    batch_idx
                ]

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment from each diagonal; return item, start, end and edits for matches within budget."""
        starts = self.starts[passages]
        lengths = self.lengths[passages]
        budgets = self.budgets[passages]
        band, active = self.band, np.arange(len(passages))
        # Each DP cell encodes edits * band + the starting diagonal of its alignment.
        cell_type = np.min_scalar_type(
            (self.longest + _ROW_BATCH_SIZE + band) * band
        ).type
        cells = np.arange(band, dtype=cell_type)[:, None].repeat(len(passages), 1)
        last_row = np.full_like(cells, self.longest * band)
        for offset in range(0, lengths.max(), _ROW_BATCH_SIZE):
            rows = np.arange(offset, offset + _ROW_BATCH_SIZE + band)[:, None]
            remaining = lengths[active] - offset
            text = codes.take(diagonals[active] + rows, mode="clip")
            pattern = self.codes.take(
                starts[active] + rows[:_ROW_BATCH_SIZE], mode="clip"
            )
            for row in range(_ROW_BATCH_SIZE):
                prev_cells = cells
                cells = cells + (text[row : row + band] != pattern[row]) * cell_type(
                    band
                )
                np.minimum(cells[:-1], prev_cells[1:] + band, out=cells[:-1])
                # Doubling the shift covers every run of insertions allowed by the edit budget.
                for shift in (1 << bit for bit in range(self.bin_bits)):
                    np.minimum(
                        cells[shift:], cells[:-shift] + shift * band, out=cells[shift:]
                    )
                finished = np.flatnonzero(remaining == row + 1)
                last_row[:, active[finished]] = cells[:, finished]
            still_active = (remaining > _ROW_BATCH_SIZE) & (
                cells.min(0) // band <= budgets[active]
            )
            active = active[still_active]
            cells = cells.compress(still_active, axis=1)
        edits, start_offsets = np.divmod(last_row.min(0), band)
        matches = np.stack(
            [
                self._items_at(starts),
                diagonals + start_offsets,
                diagonals + lengths + last_row.argmin(0),
                edits,
            ]
        )
        return matches[:, edits <= budgets]

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return one row of text index, item index, start, end and minimum edits per run of overlapping matches.

        Start and end offsets are in code points.
        """
        codes, text_starts = self._code_points(texts)
        is_space = arrays.is_space(codes)
        np.putmask(codes, is_space, ord(" "))
        original_positions = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        codes = codes.take(original_positions)

        matches = [
            self._align(codes, *batch)
            for hits in self._hits(codes)
            for batch in self._candidates(hits)
        ]
        if not any(chunk.size for chunk in matches):
            return np.zeros((0, 5), np.int64)
        items, starts, ends, edits = np.hstack(matches)
        text_idx = (
            np.searchsorted(
                text_starts, original_positions.take((starts + ends) // 2), "right"
            )
            - 1
        )
        starts = original_positions.take(starts, mode="clip")
        ends = original_positions.take(ends - 1, mode="clip") + 1
        spans = np.clip(
            np.stack([starts, ends]) - text_starts[text_idx],
            0,
            pc.utf8_length(texts).to_numpy()[text_idx],
        )
        return _merge_overlapping(np.stack([text_idx, items, *spans, edits])).T
