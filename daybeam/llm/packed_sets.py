"""Pack the shingle sets of thousands of similar documents into one row and compute their overlaps.

Similar documents share most shingles, so each shingle is stored once, as a 64-bit hash. Its
postings are encoded as a bitset when dense and as a list when sparse.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybeam.llm.arrays import (
    chunk_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from daybeam.llm.shingles import shingle_hashes, shingle_sets

PACKED_SCHEMA = (
    "ids array<long>, sizes array<long>, hashes array<long>, counts array<short>,"
    " lists array<short>, bitsets binary"
)
_CHUNK_BYTES = 1 << 19
_SHINGLES_AT_ONCE, _PAIRS_AT_ONCE = 1024, 1 << 20
# Cost of counting a single pair, measured in matrix product cells.
_CELLS_PER_PAIR = 500


class PackedSets(NamedTuple):
    """Inverted index mapping ``hashes[i]`` to the next ``counts[i]`` `holders` (`ids` indices)."""

    ids: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: pa.Array, shingle_words: int) -> PackedSets:
        """Build packed shingle sets. Requires fewer than 2^15 texts."""
        chunk_sets = (
            shingle_sets(texts[chunk], shingle_words)
            for chunk in chunk_slices(texts, _CHUNK_BYTES)
        )
        hashed = [
            (sets.sizes, shingle_hashes(sets).view(np.int64)) for sets in chunk_sets
        ]
        sizes, hashes = map(np.concatenate, zip(*hashed))
        order = np.argsort(hashes)
        starts, counts = runs(hashes[order])
        return cls(
            ids, sizes, hashes[order[starts]], counts, parent_indices(sizes)[order]
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> PackedSets:
        """Deserialise a row produced by :meth:`to_row`."""
        names = ("ids", "sizes", "hashes", "counts", "lists")
        ids, sizes, hashes, counts, lists = (
            row[name][0].values.to_numpy() for name in names
        )
        sets = cls(
            ids,
            sizes,
            hashes,
            counts.astype(np.int64),
            np.empty(counts.sum(), np.int16),
        )
        bits = np.unpackbits(np.frombuffer(row["bitsets"][0].as_py(), np.uint8))
        in_bitset = np.repeat(sets._is_frequent(), counts)
        sets.holders[in_bitset], sets.holders[~in_bitset] = (
            np.flatnonzero(bits) % len(ids),
            lists,
        )
        return sets

    def to_row(self) -> dict[str, list]:
        """Serialise to a single row matching PACKED_SCHEMA."""
        is_frequent = self._is_frequent()
        return {
            "ids": [self.ids],
            "sizes": [self.sizes],
            "hashes": [self.hashes],
            "counts": [self.counts.astype(np.int16)],
            "lists": [self._holders_of(~is_frequent).astype(np.int16)],
            "bitsets": [
                np.packbits(self._matrix(np.flatnonzero(is_frequent), bool)).tobytes()
            ],
        }

    def overlaps(self, other: PackedSets) -> np.ndarray:
        """Return the pairwise intersection sizes between these sets and those in `other`.

        Shingles present in every set add a constant, rare ones are counted pair by pair, and only
        the rest require a matrix product.
        """
        _, left_idx, right_idx = np.intersect1d(
            self.hashes, other.hashes, True, return_indices=True
        )
        pair_counts = self.counts[left_idx] * other.counts[right_idx]
        n_cells = len(self.ids) * len(other.ids)
        overlap = np.full(
            (len(self.ids), len(other.ids)), np.sum(pair_counts == n_cells), np.int32
        )
        is_rare = pair_counts * _CELLS_PER_PAIR < n_cells

        common = np.flatnonzero(~is_rare & (pair_counts < n_cells))
        for start in range(0, len(common), _SHINGLES_AT_ONCE):
            batch = common[start : start + _SHINGLES_AT_ONCE]
            left = self._matrix(left_idx[batch])
            right = other._matrix(right_idx[batch])
            np.add(overlap, left.T @ right, out=overlap, casting="unsafe")

        rare = np.flatnonzero(is_rare)
        for start, count in zip(
            *runs(lengths_to_offsets(pair_counts[rare])[:-1] // _PAIRS_AT_ONCE)
        ):
            left_batch, right_batch = (
                indices[rare[start : start + count]]
                for indices in (left_idx, right_idx)
            )
            right_repeated = np.repeat(right_batch, self.counts[left_batch])
            left = np.repeat(
                self._holders_of(left_batch).astype(np.int64),
                other.counts[right_repeated],
            )
            flat_idx = left * len(other.ids) + other._holders_of(right_repeated)
            np.add.at(overlap.ravel(), flat_idx, np.int32(1))
        return overlap

    def _is_frequent(self) -> np.ndarray:
        return 16 * self.counts > len(self.ids)

    def _holders_of(self, shingles: np.ndarray) -> np.ndarray:
        return self.holders[
            concat_ranges(
                lengths_to_offsets(self.counts)[:-1][shingles], self.counts[shingles]
            )
        ]

    def _matrix(self, shingles: np.ndarray, dtype: type = np.float32) -> np.ndarray:
        incidence = np.zeros((len(shingles), len(self.ids)), dtype)
        incidence[parent_indices(self.counts[shingles]), self._holders_of(shingles)] = 1
        return incidence
