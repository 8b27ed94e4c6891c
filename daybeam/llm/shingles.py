"""Word shingle sets, their MinHash signatures and their exact intersection sizes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daybeam.llm.arrays import (
    GOLDEN_RATIO_64,
    first_rows,
    factorize_rows,
    lengths_to_offsets,
    mix64,
    split_words,
    word_windows,
)

SHINGLE_BATCH_SIZE = 4096


class ShingleSets(NamedTuple):
    """Shingle sets with one entry per distinct (text, shingle) pair, ordered by text."""

    sizes: np.ndarray
    owners: np.ndarray
    codes: list[np.ndarray]
    vocabulary: pa.Array


def shingle_sets(texts: pa.Array, size: int) -> ShingleSets:
    """Return distinct `size`-word shingles, ASCII-lowercased. A shorter text yields one shingle."""
    words = split_words(pc.ascii_lower(texts))
    text_indices, _, codes = word_windows(words, size)
    distinct_rows = first_rows([text_indices, *codes])
    text_indices, codes = text_indices[distinct_rows], [
        column[distinct_rows] for column in codes
    ]
    return ShingleSets(
        np.bincount(text_indices, minlength=len(texts)),
        text_indices,
        codes,
        words.vocabulary,
    )


def shingle_hashes(sets: ShingleSets) -> np.ndarray:
    """Return a 64-bit hash of each shingle that is stable across tasks."""
    word_bytes = sets.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    # Append the empty word so that the -1 padding code in short texts indexes it.
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*word_bytes, b""]), np.uint64
    )
    hashes = np.zeros(len(sets.owners), np.uint64)
    for column in sets.codes:
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[column]
    return mix64(hashes)


def minhash_signatures(
    sets: ShingleSets, num_hashes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `num_hashes` one-byte MinHash values and a 128-bit digest for each non-empty set."""
    hashes = shingle_hashes(sets)
    starts = lengths_to_offsets(sets.sizes[sets.sizes > 0])[:-1]
    digests = np.stack(
        [np.add.reduceat(half, starts) for half in (hashes, mix64(hashes))], 1
    )

    hashes32 = hashes.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = [
        np.minimum.reduceat(hashes32 * multiplier, starts) for multiplier in multipliers
    ]
    return (
        mix64(np.stack(min_hashes, axis=1, dtype=np.uint64)).astype(np.uint8),
        digests,
    )


def overlaps(sets: ShingleSets) -> np.ndarray:
    """Count the shingles each set shares with every other set, using exact word comparison."""
    shingle_ids = factorize_rows(sets.codes)
    is_shared = np.bincount(shingle_ids) > 1
    entry_mask = is_shared[shingle_ids]
    text_indices = sets.owners[entry_mask]
    columns = lengths_to_offsets(is_shared)[shingle_ids[entry_mask]]

    overlap_counts = np.zeros((len(sets.sizes),) * 2, np.int64)
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, SHINGLE_BATCH_SIZE):
        stop = min(start + SHINGLE_BATCH_SIZE, num_shared)
        in_batch = (columns >= start) & (columns < stop)
        incidence = np.zeros((len(sets.sizes), stop - start), np.float32)
        incidence[text_indices[in_batch], columns[in_batch] - start] = 1
        overlap_counts += (incidence @ incidence.T).astype(np.int64)
    return overlap_counts
