"""A bit-sliced index for finding strings at edit distance 1, 64 candidates per operation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybeam.llm.arrays import (
    byte_view,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_ALL_BITS = np.uint64(2**64 - 1)


class PositionIndex:
    """Bitmap index from (position, character) to the strings with that character at that position.

    `letters` holds character codes by position and string, padded with 0 past each string's end.
    Each bitset is a row of 64-bit *lanes*. Only observed pairs get a row; all others share row 0.
    """

    def __init__(self, strings: pa.Array, n_positions: int):
        lengths = pc.utf8_length(strings).to_numpy()
        code_points = byte_view(strings)[0].tobytes().decode().encode("utf-32-le")
        alphabet = pa.array(np.frombuffer(code_points, np.uint32)).dictionary_encode()
        self.letters = np.zeros((n_positions, len(strings)), np.int32)
        self.letters[concat_ranges(0, lengths), parent_indices(lengths)] = (
            alphabet.indices.to_numpy() + 1
        )

        pairs = np.arange(n_positions)[:, None], self.letters
        is_present = np.zeros((n_positions, len(alphabet.dictionary) + 1), bool)
        is_present[pairs] = True
        self.rows = is_present.cumsum().reshape(is_present.shape) * is_present
        self.sets = np.zeros((is_present.sum() + 1, len(strings) // 64 + 1), np.uint64)
        string_idx = np.arange(len(strings))
        flat_idx = self.rows[pairs] * self.sets.shape[1] + (string_idx >> 6)
        bits = np.uint64(1) << (string_idx & 63).view(np.uint64)
        np.add.at(self.sets.ravel(), flat_idx.ravel(), np.tile(bits, n_positions))

    def having(
        self, positions: np.ndarray | int, letters: np.ndarray, lanes: np.ndarray
    ):
        """Return the requested bitset lane for each (position, character) pair."""
        return self.sets[self.rows[positions, letters], lanes]


def find_one_edit_neighbours(
    strings: pa.Array, is_longer: np.ndarray, sizes: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and lowest index of each string's same-block neighbours at edit distance 1.

    Blocks of the given `sizes` are contiguous and sorted by `widths`, descending. A string's length
    is its block's width, plus one where `is_longer`. A pair counts only if the strings differ
    within that width and at most one of them is longer.
    """
    index = PositionIndex(strings, widths[0] + 1)
    # Query each string against every lane that its block overlaps.
    starts, ends = (
        np.repeat(bounds, sizes)
        for bounds in (lengths_to_offsets(sizes)[:-1], sizes.cumsum())
    )
    lane_counts = ((ends - 1) >> 6) - (starts >> 6) + 1
    queries = parent_indices(lane_counts)
    lanes = concat_ranges(starts >> 6, lane_counts)
    width = np.repeat(widths, sizes)[queries]
    query_is_longer = is_longer[queries]
    low_padding = np.maximum(starts[queries] - 64 * lanes, 0).view(np.uint64)
    high_padding = np.maximum(64 * lanes + 64 - ends[queries], 0).view(np.uint64)

    # Candidates whose prefix matches exactly, with one substitution, or with one insertion/deletion.
    exact = _ALL_BITS << low_padding & _ALL_BITS >> high_padding
    substitution = np.zeros_like(exact)
    indel = np.zeros_like(exact)
    for position in range(widths[0]):
        active = slice(np.count_nonzero(width > position))
        query = queries[active]
        lane = lanes[active]
        shift_query = query_is_longer[active]
        aligned = index.having(position, index.letters[position, query], lane)
        shifted = index.having(
            position + ~shift_query, index.letters[position + shift_query, query], lane
        )
        indel[active] = (indel[active] | exact[active]) & shifted
        substitution[active] = substitution[active] & aligned | exact[active]
        exact[active] &= aligned

    padded = np.pad(is_longer, (0, -len(is_longer) % 64))
    longer_mask = np.packbits(padded, bitorder="little").view("<u8")[lanes]
    matches = (
        np.where(
            query_is_longer,
            indel & ~longer_mask,
            substitution & ~longer_mask | indel & longer_mask,
        )
        & ~exact
    )
    first_match = np.where(
        matches > 0, 64 * lanes + np.bitwise_count(~matches & matches - 1), len(strings)
    )
    lane_offsets = lengths_to_offsets(lane_counts)[:-1]
    counts = np.add.reduceat(np.bitwise_count(matches), lane_offsets, dtype=np.int64)
    return counts, np.minimum.reduceat(first_match, lane_offsets)
