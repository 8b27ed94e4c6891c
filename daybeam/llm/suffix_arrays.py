"""Build per-shard suffix arrays and merge sorted runs across shards."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from daybeam.llm.arrays import lengths_to_offsets, concat_ranges

# The group, rank and position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_BYTES = (1 << POSITION_BITS) - 1
INITIAL_DEPTH = 5
KASAI_LANE = 32


def uint64_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read a uint64 at every offset from 0 to len(data) inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=1).astype(
        np.uint64
    )


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted on at least the first `depth` bytes, and each suffix's rank.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts every group of tied suffixes
    by the rank `sorted_depth` bytes ahead, skipping singleton groups. Suffixes that remain tied
    share a rank and stay in position order.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    order = np.empty(size, np.int64)
    slots = np.arange(size)
    rank = np.zeros(size + depth, np.int32)
    # Include the remaining length so a short suffix sorts before one that continues with zero bytes.
    keys = uint64_windows(data, ">")[:size] >> 24 << 24
    keys |= (np.minimum(size - slots, INITIAL_DEPTH) << POSITION_BITS | slots).view(
        np.uint64
    )

    sorted_depth = INITIAL_DEPTH
    while len(slots):
        # After two passes the keys are nearly sorted, which favours the stable merge sort.
        keys.sort(kind="stable" if sorted_depth > 2 * INITIAL_DEPTH else None)
        starts = (keys & MAX_BYTES).view(np.int64)
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = (keys[1:] ^ keys[:-1]) > MAX_BYTES
        groups = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        order[slots], rank[starts] = starts, groups
        if sorted_depth >= depth:
            break
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        slots = slots[is_tied]
        starts = starts[is_tied]
        groups = groups[is_tied]
        keys = (
            groups << POSITION_BITS | rank[starts + sorted_depth]
        ) << POSITION_BITS | starts
        sorted_depth *= 2
    return order, rank[:size]


def lcp_array(
    data: np.ndarray, order: np.ndarray, rank: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in `order`, capped at `depth`.

    As in Kasai et al. (2001), suffixes are visited in position order, and each comparison resumes
    at the previous LCP minus one. The scan is vectorised over many short lanes of positions.
    """
    size, words = len(data), uint64_windows(data, "<")
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    is_tied = rank == np.append(rank, 0)[predecessors]
    lcp = np.zeros(size + 1, np.int64)

    for step in range(KASAI_LANE):
        current = step + KASAI_LANE * np.flatnonzero(~is_tied[step::KASAI_LANE])
        previous = predecessors[current]
        length = np.maximum(lcp[current - 1] - 1, 0)
        limit = np.minimum(size - np.maximum(current, previous), depth)
        while len(current):
            diff_bits = words[current + length] ^ words[previous + length]
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lcp[current] = length = np.minimum(length + equal_bytes, limit)
            active = np.flatnonzero((diff_bits == 0) & (length < limit))
            current = current[active]
            previous = previous[active]
            length = length[active]
            limit = limit[active]
    return np.where(is_tied, depth, lcp[:size])[order]


def mark_duplicate_suffixes(
    order: np.ndarray, equals_previous: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Mark every candidate position except the earliest in each run of equal suffixes."""
    positions = np.where(is_candidate[order], order, len(order))
    is_duplicate = np.append(is_candidate, False)
    is_duplicate[np.minimum.reduceat(positions, np.flatnonzero(~equals_previous))] = (
        False
    )
    return is_duplicate[:-1]


def merge_runs(
    data: np.ndarray,
    starts: np.ndarray,
    run_sizes: np.ndarray,
    group_sizes: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return a mask of the strings that also occur in an earlier run of the same group.

    `starts` lists sorted runs of distinct `depth`-byte strings in `data`; consecutive runs form
    groups. Runs are merged pairwise, bottom-up: each string in the later run is looked up in the
    earlier run by binary search and inserted if missing. Each string is prefixed with the id of
    its run pair, so one search per level covers all groups.
    """
    run_index, group_offset, group_size = (
        np.repeat(per_run, run_sizes)
        for per_run in (
            concat_ranges(0, group_sizes),
            np.repeat(lengths_to_offsets(group_sizes)[:-1], group_sizes),
            np.repeat(group_sizes, group_sizes),
        )
    )
    active, is_duplicate, level = np.arange(len(starts)), np.zeros(len(starts), bool), 0

    def build_search_keys(entries: np.ndarray) -> np.ndarray:
        pair_ids = (group_offset[entries] + (run_index[entries] >> (level + 1))).astype(
            ">u4"
        )
        strings = sliding_window_view(data, depth)[starts[entries]]
        key_bytes = np.hstack([pair_ids[:, None].view(np.uint8), strings])
        return key_bytes.view(f"S{key_bytes.shape[1]}").ravel()

    while len(active := active[group_size[active] > 1 << level]):
        is_later = ((run_index[active] >> level) & 1).astype(bool)
        earlier = active[~is_later]
        later = active[is_later]
        earlier_keys = build_search_keys(earlier)
        later_keys = build_search_keys(later)
        insertion_points = np.searchsorted(earlier_keys, later_keys)
        found = earlier_keys.take(insertion_points, mode="clip") == later_keys
        is_duplicate[later[found]] = True
        active, level = (
            np.insert(earlier, insertion_points[~found], later[~found]),
            level + 1,
        )
    return is_duplicate
