"""An FM-index (Ferragina and Manzini, 2000) over a single shard, with batched phrase search."""

from __future__ import annotations

import numpy as np

from daybeam.llm.arrays import lengths_to_offsets

# Two ranks and a position are packed into one 64-bit sort key.
_KEY_BITS = 21
MAX_SYMBOLS = (1 << _KEY_BITS) - 3
SAMPLE_INTERVAL = 8
# Search batch size, chosen so that a batch's bounds fit in the CPU cache.
PHRASES_AT_ONCE = 1 << 14


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bits = (
            self.words[positions >> 6]
            & (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        )
        return self.ones_before[positions >> 6] + np.bitwise_count(low_bits)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the zero or one side of a stable partition that puts zeros first."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A sequence stored as one bit vector per level of its alphabet's binary tree.

    Each level stores all left children before all right children (the wavelet matrix layout of
    Claude and Navarro, 2012), so nodes need no pointers.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_right = (symbols & (1 << bit)).astype(bool)
            self.levels.append(BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_offsets = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.leaf_starts = np.full(alphabet_size, len(symbols))
        self.leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for bit, level in enumerate(self.levels):
            positions = level.descend(positions, symbols >> bit & 1)
        return np.maximum(positions - self.leaf_starts[symbols], 0)

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self.levels):
            is_right = level.at(positions)
            symbols[is_right] |= 1 << bit
            positions = level.descend(positions, is_right)
        return symbols, positions - self.leaf_starts[symbols]


class FMIndex:
    """A phrase index over symbols from 0 to ``alphabet_size - 1`` that does not store the text.

    It stores the Burrows-Wheeler transform as a wavelet tree, plus the positions of suffixes that
    start at a multiple of SAMPLE_INTERVAL. A *row* is an index into the suffix array.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int):
        if max(len(text), alphabet_size - 1) > MAX_SYMBOLS:
            raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols")
        # Shift symbols up by one to reserve 0 for the end-of-text sentinel.
        text = np.append(text + 1, 0).astype(np.int32)
        suffix_array = _build_suffix_array(text)
        self.first_rows = lengths_to_offsets(
            np.bincount(text, minlength=alphabet_size + 1)
        )
        self.preceding = WaveletTree(text[suffix_array - 1], alphabet_size + 1)
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self.sampled_rows = BitVector(is_sampled)
        self.samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching row and match count, using backward search.

        Phrase i is ``symbols[offsets[i]:offsets[i + 1]]``. Phrases must not be empty.
        """
        bounds = np.zeros((2, len(offsets) - 1), np.int64)
        is_present = np.diff(self.first_rows)[1:] > 0
        candidates = np.flatnonzero(
            np.logical_and.reduceat(is_present[symbols], offsets[:-1])
        )
        for start in range(0, len(candidates), PHRASES_AT_ONCE):
            batch = candidates[start : start + PHRASES_AT_ONCE]
            bounds[:, batch] = self._bounds(symbols, offsets[batch], offsets[batch + 1])
        return bounds[0], bounds[1] - bounds[0]

    def _bounds(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Look up the row range of each phrase's last symbol, then narrow it with rank queries."""
        lengths = ends - starts
        bounds = self.first_rows[symbols[ends - 1] + np.array([[1], [2]])]
        active, depth = np.arange(len(lengths)), 1
        while len(
            active := active[
                (lengths[active] > depth) & (bounds[0, active] < bounds[1, active])
            ]
        ):
            depth += 1
            symbol = symbols[ends[active] - depth] + 1
            bounds[:, active] = self.first_rows[symbol] + self.preceding.rank(
                symbol, bounds[:, active]
            )
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled_rows.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled_rows.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.preceding.read(rows[~is_sampled])
            rows = self.first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. The last symbol must be unique."""
    position_mask = (1 << _KEY_BITS) - 1
    suffix_array = np.empty(len(text), np.int32)
    rank = np.empty_like(text)
    rows = np.arange(len(text))
    keys = (text.astype(np.int64) << _KEY_BITS | np.roll(text, -1)) << _KEY_BITS | rows
    depth = 2
    while len(rows):
        keys.sort()
        starts = keys & position_mask
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = (keys[1:] ^ keys[:-1]) > position_mask
        group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        suffix_array[rows], rank[starts] = starts, group_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, starts = rows[tied], starts[tied]
        keys = (
            group_ranks[tied] << _KEY_BITS | rank[starts + depth]
        ) << _KEY_BITS | starts
        depth *= 2
    return suffix_array
