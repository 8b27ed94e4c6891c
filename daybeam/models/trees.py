"""Histogram-based regression trees trained in a single task, plus shared binning and split logic.

Each split is the best across all bin edges of the features available to the tree. Gradients are
quantised to integers and rows are sampled by a hash of their key, so Spark aggregations over the
partitions of a large site produce the same trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from copy import copy
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from daybeam.models.settings import Learner

# Arrays of this length fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
# Histogram cells, i.e. (feature, bin) pairs, updated per batch. Also sized to fit in the cache.
_MAX_HISTOGRAM_CELLS = 1 << 17
# Each row's list of cells is padded to one of this many block widths.
_NUM_BLOCKS = 3
# Maximum number of histogram cells that a task holds in memory at once.
_MAX_CELLS = 1 << 22
# Quantisation steps for splits and leaf values, as fractions of the initial residual range.
_SPLIT_RESOLUTION = 2.0**-20
_LEAF_RESOLUTION = 2.0**-32
# Added to every penalty to avoid division by zero when one side of a split is empty.
_MIN_PENALTY = 1e-6
# The modulus and multiplier of the Park-Miller generator. Products stay within 64 bits.
_PRIME, _MULTIPLIER = 2**31 - 1, 48271


class Trees(NamedTuple):
    """Flat node arrays. A right child follows its left sibling; a leaf is its own left child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, *arrays) -> Trees:
        """Build an ensemble from node arrays, casting them to their compact storage dtypes."""
        dtypes = np.int32, np.int16, float, np.int32, float, np.float32
        return cls(*map(np.asarray, arrays, dtypes))

    def depth(self) -> int:
        """Return the maximum depth across all trees."""
        nodes, max_depth = self.roots, 0
        while len(children := self.left[nodes][self.left[nodes] != nodes]):
            nodes = np.concatenate([children, children + 1])
            max_depth = max_depth + 1
        return max_depth

    def outputs(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-tree predictions in tree order, as chunks of shape (trees, rows)."""
        values = x.ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        feature = self.feature.astype(np.intp)
        left = self.left.astype(np.intp)
        step = max(1, _CHUNK_SIZE // max(1, len(x)))
        for start in range(0, len(self.roots), step):
            node = np.repeat(self.roots[start : start + step, None], len(x), axis=1)
            previous = None
            while not np.array_equal(node, previous):
                goes_right = _take_unchecked(
                    values, row_offsets + _take_unchecked(feature, node)
                ) > _take_unchecked(self.threshold, node)
                node, previous = _take_unchecked(left, node) + goes_right, node
            yield _take_unchecked(self.value, node)


EMPTY_TREES = Trees.of(*[()] * len(Trees._fields))


def compute_bin_edge_ranks(learner: Learner, count: int, inputs: int) -> np.ndarray:
    """Return zero-based ranks for each feature; its bin edges lie just below these ranks.

    The ranks only apply to features with more distinct values than bins.
    """
    offsets = np.random.default_rng(learner.seed).random((inputs, 1))
    ranks = (np.arange(0.5, learner.bins - 1) + offsets) * count / learner.bins
    return ranks.clip(1, count - 1).astype(int)


def compute_quantisation_steps(
    learner: Learner, max_residual: float
) -> tuple[float | None, float]:
    """Return the split and leaf quantisation steps for residuals up to `max_residual` in magnitude.

    The split step is None when splits use only the signs of the residuals.
    """
    max_residual = 2.0 ** np.frexp(max_residual)[1]
    by_sign = learner.kind == "boosted" and learner.loss == "absolute"
    return (
        None if by_sign else max_residual * _SPLIT_RESOLUTION
    ), max_residual * _LEAF_RESOLUTION


def is_sampled(key, seed, tree: int, share):
    """Return whether a row key is in a tree's sample. Accepts NumPy arrays or Spark columns."""
    key_hash = _mod_prime(key)
    for salt in (seed, tree, 0):
        key_hash = _mod_prime((key_hash + 1) * _MULTIPLIER + salt)
        key_hash = _mod_prime(key_hash * key_hash)
    return key_hash < share * _PRIME


def _mod_prime(number):
    """Return `number` modulo `_PRIME`.

    In NumPy, division by a constant is several times faster than `%`.
    """
    return (
        number - number // _PRIME * _PRIME
        if isinstance(number, np.ndarray)
        else number % _PRIME
    )


def sample_split_features(learner: Learner, tree: int, inputs: int) -> np.ndarray:
    """Return a mask of the features that a tree may split on at each level.

    Forests resample at every level, because no later tree corrects one that misses a key feature.
    """
    num_selected = max(1, round(learner.input_share * inputs))
    if num_selected == inputs:
        return np.ones((learner.depth, inputs), bool)
    rng = np.random.default_rng([learner.seed, tree])
    draws = rng.random((learner.depth if learner.kind == "forest" else 1, inputs))
    return np.broadcast_to(
        draws.argsort(axis=1) < num_selected, (learner.depth, inputs)
    )


def find_best_splits(
    learner: Learner,
    count: int,
    offered: np.ndarray,
    left_rows: np.ndarray,
    left_sum: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each node's best (feature, bin) cell, its gain, and the left and right row counts.

    `left_rows` and `left_sum` hold the cumulative row counts and gradient sums per node and cell.
    `offered` is a mask of the eligible cells, and `count` is the total number of training rows.
    """
    return _compute_split_gains(
        learner, *_best_cells(learner, count, offered, left_rows, left_sum)
    )


def _is_valid_split(
    learner: Learner, offered: np.ndarray, left_rows: np.ndarray
) -> np.ndarray:
    """Return a per-node mask of eligible cells that leave at least `min_leaf_rows` on each side."""
    max_left_rows = np.maximum(left_rows[:, -1:].astype(int) - learner.min_leaf_rows, 0)
    is_valid = left_rows >= learner.min_leaf_rows
    is_valid &= left_rows <= max_left_rows.astype(left_rows.dtype)
    is_valid &= offered
    return is_valid


def _candidates(
    learner: Learner, offered: np.ndarray, left_rows: np.ndarray
) -> np.ndarray:
    """Return the flat indices of candidate cells and of each node's last cell (the node total).

    An empty cell gives the same split as the previous one, and most cells of a small node leave
    too few rows on one side, so both kinds are skipped.
    """
    is_candidate = _is_valid_split(learner, offered, left_rows)
    is_first_valid = is_candidate[:, 0].copy()
    counts = left_rows.ravel()
    is_candidate.ravel()[1:] &= counts[1:] != counts[:-1]
    is_candidate[:, 0], is_candidate[:, -1] = is_first_valid, True
    return is_candidate.ravel().nonzero()[0]


def _best_cells(
    learner: Learner,
    count: int,
    offered: np.ndarray,
    left_rows: np.ndarray,
    left_sum: np.ndarray,
    low_bits: int = 0,
) -> tuple[np.ndarray, ...]:
    """Return each node's best cell, score, left row count, total row count and gradient sum.

    The gradient sums are packed above the lowest `low_bits` bits of `left_sum`.
    """
    rows = left_rows[:, -1].copy()
    total = (left_sum[:, -1] >> low_bits).astype(float)
    # Filtering to candidates costs more than scoring all cells, unless most nodes are small.
    if 2 * np.count_nonzero(rows >= learner.bins // 2) > len(rows):
        sums = left_sum >> low_bits
        score = _scores(
            learner, count, left_rows, sums, rows, total, lambda arr: arr[:, None]
        )
        score *= _is_valid_split(learner, offered, left_rows)
        nodes = np.arange(len(rows))
        best = score.argmax(axis=1)
        return best, score[nodes, best], left_rows[nodes, best], rows, total

    indices = _candidates(learner, offered, left_rows)
    bounds = indices.searchsorted(np.arange(0, left_rows.size + 1, len(offered)))
    starts = bounds[:-1]
    last_indices = bounds[1:] - 1
    lengths = bounds[1:] - bounds[:-1]
    left_rows = _take_unchecked(left_rows.ravel(), indices)
    sums = _take_unchecked(left_sum.ravel(), indices)
    sums >>= low_bits
    score = _scores(
        learner, count, left_rows, sums, rows, total, lambda arr: arr.repeat(lengths)
    )
    score[last_indices] = 0
    [max_indices] = (
        score == np.maximum.reduceat(score, starts).repeat(lengths)
    ).nonzero()
    best = max_indices[max_indices.searchsorted(starts)]
    return indices[best] % len(offered), score[best], left_rows[best], rows, total


def _scores(
    learner: Learner,
    count: int,
    left_rows: np.ndarray,
    left_sum: np.ndarray,
    rows: np.ndarray,
    total: np.ndarray,
    expand_to_cells: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Score the split at each cell. `expand_to_cells` aligns per-node values with their cells."""
    # Single precision is faster, so use it while it can represent every count exactly.
    dtype = np.float32 if count < 2**20 else float
    penalty = learner.l2_penalty + _MIN_PENALTY
    # A split's gain depends on how far its left sum deviates from that side's share of the total.
    left_weight = left_rows.astype(dtype)
    right_weight = expand_to_cells(rows.astype(dtype)) - left_weight
    left_weight += penalty
    right_weight += penalty
    right_weight *= left_weight
    left_weight *= expand_to_cells((total / (rows + 2 * penalty)).astype(dtype))
    score = left_sum.astype(dtype)
    score -= left_weight
    score *= score
    score /= right_weight
    return score


def _compute_split_gains(
    learner: Learner, *best_cells: np.ndarray
) -> tuple[np.ndarray, ...]:
    cell, score, left_rows, rows, total = best_cells
    penalty = learner.l2_penalty + _MIN_PENALTY
    weight = rows + 2 * penalty
    # The tolerance prevents rounding error from being counted as a gain.
    gain = score * weight + total**2 * (1 / weight - (1 + 1e-9) / (rows + penalty))
    return cell, gain, left_rows, rows - left_rows


class SortedInputs(NamedTuple):
    """Raw features, with each feature's ``fill`` value and its sort ``order`` after imputation."""

    x: np.ndarray
    fill: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, fill_values: np.ndarray) -> SortedInputs:
        """Sort one feature at a time to avoid holding an imputed copy of the whole matrix."""
        inputs = cls(x, fill_values, np.empty(x.shape[::-1], np.int32))
        for index, order in enumerate(inputs.order):
            order[:] = inputs.filled(index).argsort()
        return inputs

    def filled(self, index: int) -> np.ndarray:
        """Return one feature with missing and infinite values replaced by its fill value."""
        values = self.x[:, index].astype(float)
        values[~np.isfinite(values)] = self.fill[index]
        return values


def grow_trees(
    learner: Learner,
    inputs: Sequence[SortedInputs],
    residuals: Sequence[np.ndarray],
    keys: Sequence[np.ndarray],
) -> Iterator[Trees]:
    """Train and yield one ensemble per fit from its features and constant-baseline residuals.

    The fits are grown together as one tree with a root per fit, to amortise per-level overhead.
    """
    cells = _FeatureBins(learner, *inputs)
    residual, keys = (
        np.concatenate(arrays)[cells.row_order] for arrays in (residuals, keys)
    )
    steps = [
        compute_quantisation_steps(learner, np.abs(values).max())
        for values in residuals
    ]
    split_step, leaf_step = np.array([(split or 1, leaf) for split, leaf in steps]).T
    is_boosted = learner.kind == "boosted"
    by_sign = steps[0][0] is None
    rate = learner.learning_rate if is_boosted else 1 / learner.rounds
    rows = _BinnedRows(learner, cells, by_sign)
    row_step = split_step[cells.fit]
    tree_arrays, root = [], 0
    for tree, sampled in enumerate(_sample_rows(learner, keys)):
        feature_mask = sample_split_features(learner, tree, len(cells.widths))
        # A boosted tree uses the same features at every level, so skip histograms for the rest.
        if is_boosted and not feature_mask.all():
            rows.use(cells.of_inputs(feature_mask[0]))
            feature_mask = feature_mask[:, feature_mask[0]]
        rows.start(
            np.sign(residual) if by_sign else np.rint(residual / row_step), sampled
        )
        fit, split_cell, left, gain = _grow_trees(
            learner, rows, feature_mask, split_step
        )
        is_leaf = left == np.arange(len(left))
        split_cell = np.where(
            is_leaf, cells.widths[0] - 1, rows.cells.origin[split_cell]
        )

        leaves = rows.node[sampled]
        value = rate * _compute_leaf_values(
            learner, len(left), leaves, residual[sampled], leaf_step[fit]
        )
        if is_boosted:
            residual -= _take_unchecked(value, rows.node)
        tree_arrays.append(([root], fit, split_cell, left + root, value, gain))
        root += len(left)

    roots, fit, *nodes = map(np.concatenate, zip(*tree_arrays))
    for fit_index, edges in enumerate(cells.border):
        in_fit = fit == fit_index
        (split_cell, left, value, gain), node_ids = (
            array[in_fit] for array in nodes
        ), in_fit.cumsum() - 1
        feature = cells.feature[split_cell]
        yield Trees.of(
            node_ids[roots + fit_index],
            feature,
            edges[split_cell],
            node_ids[left],
            value,
            gain,
        )


def _sample_rows(learner: Learner, keys: np.ndarray) -> Iterator[np.ndarray | slice]:
    """Yield the sampled rows for each tree. Keys shared by several fits are hashed only once."""
    if learner.row_share == 1:
        yield from [slice(None)] * learner.rounds
        return
    keys, inverse = np.unique(keys, return_inverse=True)
    for tree in range(learner.rounds):
        yield np.flatnonzero(
            _take_unchecked(
                is_sampled(keys, learner.seed, tree, learner.row_share), inverse
            )
        )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in range. Skipping the bounds check is twice as fast."""
    return values.take(indices, 0, None, "wrap")


def _compute_bin_edges(
    learner: Learner, values: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the upper bin edges for sorted values, with infinity as the last edge.

    Each distinct value gets its own bin if there are enough bins; otherwise edges follow `ranks`.
    """
    is_change = values[1:] != values[:-1]
    if np.count_nonzero(is_change) < learner.bins:
        ranks = is_change.nonzero()[0] + 1
    edges = (_take_unchecked(values, ranks - 1) + _take_unchecked(values, ranks)) / 2
    return np.concatenate([edges[:1], edges[1:][edges[1:] != edges[:-1]], [np.inf]])


def _iter_slices(start: int, end: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, end)) for offset in range(start, end, size)
    )


class _FeatureBins:
    """All features' bins, concatenated into cells with a `feature` and a per-fit upper `border`.

    Sparse features (flags, rain, anything that is zero at night) have most rows in one default
    cell, stored in `usual`. Rows are never accumulated into a feature's default cell: its sum is
    the node total minus the other cells. The rows of all fits are sorted by their number of
    non-default cells (`row_order`) to minimise padding within a block. `fit` holds each row's fit
    index, and `bins` holds its bin for each feature.
    """

    def __init__(self, learner: Learner, *fits: SortedInputs):
        sizes = self._place_borders(learner, fits)
        lengths = [len(inputs.x) for inputs in fits]
        self.count = len(self.feature)
        self.longest_fit = max(lengths)
        self.origin = np.arange(self.count)
        cell_ids = np.arange(self.count, dtype=np.min_scalar_type(self.count))
        by_feature = np.empty((len(self.widths), sum(lengths)), cell_ids.dtype)
        ends = np.cumsum(lengths)
        defaults = cell_ids[self.usual]
        for inputs, fit_sizes, fit_cells in zip(
            fits, sizes, np.split(by_feature, ends, axis=1)
        ):
            for cells, order, start, width in zip(
                fit_cells, inputs.order, self.starts, self.widths
            ):
                cells[order] = cell_ids[start : start + width].repeat(
                    fit_sizes[start : start + width]
                )
        counts = (by_feature != defaults[:, None]).sum(
            axis=0, dtype=np.min_scalar_type(len(defaults))
        )
        self.row_order = counts.argsort(stable=True)
        self.fit = np.arange(len(fits)).repeat(lengths)[self.row_order]
        by_feature = by_feature.take(self.row_order, 1, None, "wrap")
        self._list_by_row(by_feature, defaults, counts[self.row_order])
        by_feature -= cell_ids[self.starts, None]
        self.bins = by_feature.astype(np.min_scalar_type(self.widths.max() - 1))

        row_ids = np.empty(ends[-1], np.min_scalar_type(ends[-1]))
        self.runs = []
        row_ids[self.row_order] = np.arange(len(row_ids))
        by_fit = list(zip(fits, np.split(row_ids, ends)))
        for index in range(len(self.widths)):
            sorted_rows = [
                _take_unchecked(ids, inputs.order[index]) for inputs, ids in by_fit
            ]
            self._list_by_cell(index, np.concatenate(sorted_rows), sizes)

    def of_inputs(self, feature_mask: np.ndarray) -> _FeatureBins:
        """Return the reindexed cells of the selected features; `origin` holds their old indices."""
        subset = copy(self)
        [subset.origin] = feature_mask[self.feature].nonzero()
        subset.count, subset.widths = len(subset.origin), self.widths[feature_mask]
        subset.feature, subset.bin = (
            self.feature[subset.origin],
            self.bin[subset.origin],
        )
        subset.starts = subset.widths.cumsum() - subset.widths
        subset.usual = subset.starts + self.bin[self.usual[feature_mask]]
        subset.runs = [
            run
            for run in self.runs
            if feature_mask[self.feature[run[0][0] % self.count]]
        ]
        # For a single tree, extracting each row's non-default cells would cost more than it saves.
        is_splittable = self.widths > 1
        block = self.bins[feature_mask & is_splittable].astype(
            np.min_scalar_type(subset.count)
        )
        block += subset.starts[is_splittable[feature_mask], None].astype(block.dtype)
        subset.block_bounds, subset.blocks = np.array([0, len(self.fit)]), [
            block.T.copy()
        ]
        return subset

    def _place_borders(
        self, learner: Learner, fits: Sequence[SortedInputs]
    ) -> np.ndarray:
        """Compute the bin edges and return each fit's row count per cell.

        A fit with fewer bins than the others leaves some cells empty.
        """
        shape = len(fits), len(fits[0].order), learner.bins
        edges = np.full(shape, np.inf)
        sizes = np.zeros(shape, int)
        self.widths = np.zeros(shape[1], int)
        for fit, inputs in enumerate(fits):
            for index, ranks in enumerate(
                compute_bin_edge_ranks(learner, *inputs.x.shape)
            ):
                values = _take_unchecked(inputs.filled(index), inputs.order[index])
                feature_edges = _compute_bin_edges(learner, values, ranks)
                edges[fit, index, : len(feature_edges)] = feature_edges
                sizes[fit, index] = values.searchsorted(edges[fit, index], "right")
                self.widths[index] = max(self.widths[index], len(feature_edges))
        self.feature, self.bin = np.nonzero(
            np.arange(learner.bins) < self.widths[:, None]
        )
        self.border, sizes = edges[:, self.feature, self.bin], np.diff(sizes, prepend=0)
        self.starts = self.widths.cumsum() - self.widths
        self.usual = self.starts + sizes.sum(axis=0).argmax(axis=1)
        return sizes[:, self.feature, self.bin]

    def _list_by_cell(
        self, index: int, sorted_rows: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Index one feature's rows by fit and non-default cell, in chunks of whole cells."""
        cell_ids = self.starts[index] + np.arange(self.widths[index])
        cells = np.arange(0, sizes.size, self.count)[:, None] + cell_ids
        sizes = sizes[:, cell_ids]
        is_indexed = (sizes > 0) & (cell_ids != self.usual[index])
        cells = cells[is_indexed]
        row_ids = sorted_rows[is_indexed.ravel().repeat(sizes.ravel())]
        bounds = np.append(0, sizes[is_indexed].cumsum())
        chunk_starts = np.flatnonzero(np.diff(bounds[:-1] // _CHUNK_SIZE, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(cells)]):
            rows = row_ids[bounds[start] : bounds[end]]
            self.runs.append(
                (cells[start:end], rows, bounds[start:end] - bounds[start])
            )

    def _list_by_row(
        self, by_feature: np.ndarray, defaults: np.ndarray, counts: np.ndarray
    ) -> None:
        """Store each row's non-default cells, padded to the block width with a default cell."""
        bounds = np.array([0, len(counts)])
        ends = np.append(np.flatnonzero(np.diff(counts)) + 1, len(counts))
        for _ in range(_NUM_BLOCKS - 1):
            upper = bounds.searchsorted(ends)
            savings = (ends - bounds[upper - 1]) * (
                counts[bounds[upper] - 1] - counts[ends - 1]
            )
            bounds = np.union1d(bounds, ends[savings.argmax()])
        self.block_bounds, self.blocks = bounds, []
        for start, end in pairwise(bounds):
            block = np.full((end - start, counts[end - 1]), defaults[0])
            for chunk in _iter_slices(
                0, len(block), max(1, _CHUNK_SIZE // len(defaults))
            ):
                cells = by_feature[:, start:end][:, chunk].T.copy()
                lengths = counts[start:end][chunk]
                is_filled = (
                    np.arange(block.shape[1], dtype=lengths.dtype) < lengths[:, None]
                )
                block[chunk][is_filled] = cells[cells != defaults]
            self.blocks.append(block)

    def sums_of_all(self, weight: np.ndarray) -> np.ndarray:
        """Return the cumulative weight histogram of every feature for each fit's root."""
        num_fits = len(self.border)
        sums = np.zeros(self.border.size, weight.dtype)
        totals = np.zeros(num_fits, weight.dtype)
        np.add.at(totals, self.fit, weight)
        for cells, rows, starts in self.runs:
            sums[cells] = np.add.reduceat(
                _take_unchecked(weight, rows), starts, dtype=sums.dtype
            )
        return self._running(
            sums.reshape(num_fits, -1).take(self.origin, 1).ravel(), totals
        )

    def sums_of(
        self, rows: np.ndarray, weight: np.ndarray, node: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Return cumulative histograms per node, given ascending `rows` and their weights and nodes."""
        sums = np.zeros(num_nodes * self.count, weight.dtype)
        totals = np.zeros(num_nodes, weight.dtype)
        np.add.at(totals, node, weight)
        first_cell = (node * self.count).astype(np.min_scalar_type(len(sums)))
        row_ranges = pairwise(rows.searchsorted(self.block_bounds).tolist())
        for block, first_row, row_range in zip(
            self.blocks, self.block_bounds, row_ranges
        ):
            for chunk in _iter_slices(
                *row_range, max(1, _CHUNK_SIZE // len(self.widths))
            ):
                cells = first_cell[chunk].repeat(block.shape[1])
                cells += _take_unchecked(block, rows[chunk] - first_row).ravel()
                np.add.at(
                    sums, cells.astype(np.intp), weight[chunk].repeat(block.shape[1])
                )
        return self._running(sums, totals)

    def _running(self, sums: np.ndarray, totals: np.ndarray) -> np.ndarray:
        offsets = np.arange(0, len(sums), self.count)[:, None]
        total = totals.repeat(len(self.usual))
        starts = (offsets + self.starts).ravel()
        defaults = (offsets + self.usual).ravel()
        sums[defaults] += total - np.add.reduceat(sums, starts, dtype=sums.dtype)
        # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum.
        sums[starts[1:]] -= total[:-1]
        return sums.cumsum(dtype=sums.dtype, out=sums).reshape(len(totals), -1)


class _TreeLevel(NamedTuple):
    """The nodes to try splitting next: all `larger` siblings, then the splittable `smaller` ones.

    `parents` holds indices into the previous level, and `node_count` counts all nodes so far.
    """

    node_count: int
    larger: np.ndarray
    smaller: np.ndarray = np.zeros(0, int)
    is_open: np.ndarray = np.zeros(0, bool)
    parents: np.ndarray = np.zeros(0, int)

    def nodes(self) -> np.ndarray:
        return np.concatenate([self.larger, self.smaller[self.is_open]])


class _BinnedRows:
    """Binned rows and their node assignments in the current tree of each fit."""

    def __init__(self, learner: Learner, cells: _FeatureBins, by_sign: bool):
        self.numbers = np.arange(len(cells.fit))
        self.count_bits = cells.longest_fit.bit_length()
        max_nodes = min(
            len(cells.border) << learner.depth - 1, max(1, _MAX_CELLS // cells.count)
        )
        # A sum of signs needs only one more bit than the row count packed below it.
        sum_dtype = np.int32 if by_sign and self.count_bits < 16 else np.int64
        # Double buffer for the histograms of two levels, which alternate as the parent level.
        self.room = np.empty((2, max_nodes, cells.count), sum_dtype)
        self.use(cells)

    def use(self, cells: _FeatureBins) -> None:
        """Switch to the given cells and reset the root histograms."""
        self.cells, self.nodes_at_once = cells, max(
            1, _MAX_HISTOGRAM_CELLS // cells.count
        )
        buffer = self.room.ravel()[: 2 * self.room.shape[1] * cells.count]
        self.levels = buffer.reshape(2, -1, cells.count)
        self.weight = np.zeros(len(cells.fit), self.levels.dtype)
        self.roots = np.zeros((len(cells.border), cells.count), self.levels.dtype)

    def start(self, gradient: np.ndarray, sampled: np.ndarray | slice) -> None:
        """Assign every row to the root of its fit's next tree and update the root histograms."""
        self.node, self.is_sampled = self.cells.fit, np.zeros(len(gradient), bool)
        self.is_sampled[sampled] = True
        # A sum of these weights packs a row count in its low bits and a gradient sum above them.
        weight = gradient.astype(self.levels.dtype)
        weight <<= self.count_bits
        weight += 1
        weight *= self.is_sampled
        is_changed = weight != self.weight
        # Few signs change between trees, so update the roots incrementally instead of rebuilding.
        if 3 * np.count_nonzero(is_changed) < len(weight):
            [rows] = is_changed.nonzero()
            delta = _take_unchecked(weight, rows) - _take_unchecked(self.weight, rows)
            self.roots += self.cells.sums_of(
                rows, delta, _take_unchecked(self.node, rows), len(self.roots)
            )
        else:
            self.roots = self.cells.sums_of_all(weight)
        self.weight, self.last_level = weight, self.roots

    def descend(self, split_cell: np.ndarray, left: np.ndarray) -> None:
        bins = self.cells.bins
        feature = self.cells.feature[split_cell]
        indices = _take_unchecked(feature * len(self.node), self.node)
        indices += self.numbers
        split_bin = _take_unchecked(
            self.cells.bin[split_cell].astype(bins.dtype), self.node
        )
        goes_right = _take_unchecked(bins.ravel(), indices) > split_bin
        self.node = left.take(self.node, 0, indices, "wrap")
        self.node += goes_right

    def histograms(
        self, level: _TreeLevel
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield cumulative row counts, packed weight sums and count bit width per batch of nodes."""
        for sums in self._sums(level) if len(level.parents) else [self.roots]:
            for batch in _iter_slices(0, len(sums), self.nodes_at_once):
                counts = sums[batch].astype(
                    np.int16 if self.count_bits < 16 else np.int32
                )
                counts &= (1 << self.count_bits) - 1
                yield counts, sums[batch], self.count_bits

    def _sums(self, level: _TreeLevel) -> Iterator[np.ndarray]:
        """Yield a level's histograms in node order, caching them for the next level if they fit."""
        nodes, parent_sums, self.levels = (
            level.nodes(),
            self.last_level,
            self.levels[::-1],
        )
        sums = self.levels[0, : len(nodes)]
        self.last_level = sums if len(sums) == len(nodes) else None
        if parent_sums is None or self.last_level is None:
            for batch, batch_sums in self._counted(level.node_count, nodes):
                if self.last_level is not None:
                    sums[batch] = batch_sums
                yield batch_sums
            return
        # Histogram subtraction: build only the smaller child and derive the larger from the parent.
        end = len(level.larger)
        for batch, smaller in self._counted(level.node_count, level.smaller):
            [splittable] = level.is_open[batch].nonzero()
            end += len(
                smaller.take(splittable, 0, sums[end : end + len(splittable)], "wrap")
            )
            larger = parent_sums.take(level.parents[batch], 0, sums[batch], "wrap")
            yield np.subtract(larger, smaller, out=larger)
        yield sums[len(level.larger) :]

    def _counted(
        self, node_count: int, nodes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Build histograms directly from the nodes' rows, yielding (slice, sums) for each batch."""
        position = np.full(node_count, -1)
        batch_size = self.nodes_at_once
        position[nodes] = np.arange(len(nodes))
        [rows] = (_take_unchecked(position >= 0, self.node) & self.is_sampled).nonzero()
        batches = list(_iter_slices(0, len(nodes), batch_size))
        bounds = [0, len(rows)]
        if len(batches) > 1:
            batch_ids = np.arange(
                len(batches) + 1, dtype=np.min_scalar_type(len(batches))
            )
            row_batch = _take_unchecked(
                batch_ids[position // batch_size], _take_unchecked(self.node, rows)
            )
            order = row_batch.argsort(stable=True)
            rows = _take_unchecked(rows, order)
            bounds = row_batch.searchsorted(batch_ids, sorter=order).tolist()
        weight = _take_unchecked(self.weight, rows)
        node = _take_unchecked(position % batch_size, _take_unchecked(self.node, rows))
        for batch, span in zip(batches, starmap(slice, pairwise(bounds))):
            yield batch, self.cells.sums_of(
                rows[span], weight[span], node[span], len(nodes[batch])
            )


def _grow_trees(
    learner: Learner, rows: _BinnedRows, offered: np.ndarray, steps: np.ndarray
) -> list[np.ndarray]:
    """Grow one tree per fit. A row goes left if its bin is at or below the node's split bin."""
    count, level = rows.cells.longest_fit, _TreeLevel(len(steps), np.arange(len(steps)))
    capacity = min(2 * len(rows.node), len(steps) << learner.depth + 1)
    fit = np.arange(capacity)
    gain = np.zeros(capacity)
    split_cell = np.full(capacity, rows.cells.widths[0] - 1)
    left = np.arange(capacity)
    for cell_mask in offered.repeat(rows.cells.widths, axis=1):
        nodes = level.nodes()
        results = [
            _best_cells(learner, count, cell_mask, *sums)
            for sums in rows.histograms(level)
        ]
        best, split_gain, *child_counts = _compute_split_gains(
            learner, *map(np.concatenate, zip(*results))
        )
        step = steps[fit[nodes]]
        split_gain = split_gain * step * step
        [splits] = (split_gain > learner.min_gain).nonzero()
        parents = nodes[splits]
        end = level.node_count + 2 * len(splits)
        children = np.arange(level.node_count, end, 2)
        split_cell[parents], left[parents], gain[parents] = (
            best[splits],
            children,
            split_gain[splits],
        )
        fit[level.node_count : end] = fit[parents].repeat(2)
        rows.descend(split_cell[:end], left)

        left_rows, right_rows = (counts[splits] for counts in child_counts)
        is_right_larger = right_rows >= left_rows
        min_split_rows = 2 * learner.min_leaf_rows
        can_split_larger = np.maximum(left_rows, right_rows) >= min_split_rows
        can_split_smaller = np.minimum(left_rows, right_rows) >= min_split_rows
        fields = (
            children + is_right_larger,
            children + ~is_right_larger,
            can_split_smaller,
            splits,
        )
        level = _TreeLevel(end, *(array[can_split_larger] for array in fields))
        if not len(level.larger):
            break
    return [array[: level.node_count].copy() for array in (fit, split_cell, left, gain)]


def _compute_leaf_values(
    learner: Learner,
    num_nodes: int,
    leaves: np.ndarray,
    residuals: np.ndarray,
    step: np.ndarray,
) -> np.ndarray:
    """Return the loss-minimising leaf values: a regularised mean for squared loss, else a median."""
    sizes = np.bincount(leaves, minlength=num_nodes)
    if learner.loss == "squared":
        sums = np.zeros(num_nodes, np.int64)
        np.add.at(
            sums,
            leaves,
            np.rint(residuals / _take_unchecked(step, leaves)).astype(np.int64),
        )
        return sums * step / np.maximum(sizes + learner.l2_penalty, 1)
    order = leaves.astype(np.min_scalar_type(num_nodes)).argsort(stable=True)
    ordered = _take_unchecked(residuals, order)
    medians = np.zeros(num_nodes)
    starts = (sizes.cumsum() - sizes)[sizes > 0]
    counts = sizes[sizes > 0]
    for start, end in pairwise([*starts.tolist(), len(ordered)]):
        ordered[start:end].sort()
    medians[sizes > 0] = (
        ordered[starts + (counts - 1) // 2] + ordered[starts + counts // 2]
    ) / 2
    return medians
