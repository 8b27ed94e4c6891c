"""NumPy and Arrow helpers for processing batches of texts on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd multiplier that spreads bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text i is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects every output bit."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive identical rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def chunk_slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(non_empty).dictionary_encode()
    offsets = lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return TokenizedTexts(words.indices.to_numpy(), offsets, words.dictionary)


def split_at(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> TokenizedTexts:
    """Split texts losslessly before each byte in `split_points`. The vocabulary is binary."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = binary_array(data, bounds).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(), np.searchsorted(bounds, offsets), words.dictionary
    )


def word_windows(
    words: TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the text index, start position and codes of each sliding window of `size` words.

    A text with at least one word but fewer than `size` produces a single window, padded with -1.
    """
    lengths = np.diff(words.offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    columns = [
        np.where(starts + step < ends, words.codes.take(starts + step, mode="clip"), -1)
        for step in range(size)
    ]
    return parent_indices(counts), starts, columns


def factorize_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Assign zero-based codes to distinct rows of 32-bit columns, in order of first occurrence."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    row_type = pa.binary(rows.itemsize * len(columns))
    packed = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return packed.dictionary_encode().indices.to_numpy()


def first_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted first-occurrence indices of the distinct rows of 32-bit columns."""
    return runs(np.maximum.accumulate(factorize_rows(columns)))[0]
