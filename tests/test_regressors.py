from __future__ import annotations

import tracemalloc
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from daybeam.models import presets, trees
from daybeam.models.regressor import (
    PARAMETER_TYPE,
    TrainingData,
    Regressor,
    fit_regressor,
    fit_regressors,
)
from daybeam.models.settings import Learner

SINGLE_TREE_LEARNER = Learner(
    "tree", rounds=1, learning_rate=1.0, l2_penalty=0.0, min_leaf_rows=5
)


def sample(num_rows: int, seed: int = 0):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, (num_rows, 5))
    return x, 100 * x[:, 0] + 50 * x[:, 0] * x[:, 1] + rng.normal(0, 2, num_rows)


def fit(x, y, learner: Learner) -> Regressor:
    return fit_regressor(learner, x, y, np.arange(len(y)))


def fit_exhaustive_tree(x, y, depth: int) -> np.ndarray:
    """Return the fitted values of a greedy tree built by exhaustive split search."""
    masks = [
        x[:, column] <= value
        for column in range(x.shape[1])
        for value in set(x[:, column])
    ]
    masks = [
        mask
        for mask in masks
        if min(mask.sum(), (~mask).sum()) >= SINGLE_TREE_LEARNER.min_leaf_rows
    ]
    fitted = np.full(len(y), y.mean())
    if depth and masks:
        best_mask = min(
            masks, key=lambda mask: sum(y[m].var() * m.sum() for m in (mask, ~mask))
        )
        for mask in (best_mask, ~best_mask):
            fitted[mask] = fit_exhaustive_tree(x[mask], y[mask], depth - 1)
    return fitted


@pytest.mark.parametrize("seed", range(5))
def test_tree_matches_exhaustive_search_on_low_cardinality_features(seed):
    x, y = sample(400, seed)
    x = (x * 15).astype(int).astype(float)
    model = fit(x, y, replace(SINGLE_TREE_LEARNER, depth=4, seed=seed))
    np.testing.assert_allclose(model.predict(x), fit_exhaustive_tree(x, y, 4))


def test_tree_with_255_bins_matches_exhaustive_search_on_200_distinct_values():
    x, y = sample(1200)
    x = (x[:, :2] * 200).astype(int).astype(float)
    model = fit(x, y, replace(SINGLE_TREE_LEARNER, depth=5, bins=255))
    np.testing.assert_allclose(model.predict(x), fit_exhaustive_tree(x, y, 5))


@pytest.mark.parametrize(
    "values", [(2, 40, 1, 3, 9), (40, 2, 9, 1, 2), (1, 7, 2, 2, 60)]
)
def test_tree_matches_exhaustive_search_on_mixed_cardinality_features(values):
    x, y = sample(600)
    x = (x * values).astype(int).astype(float)
    model = fit(x, y, replace(SINGLE_TREE_LEARNER, depth=5))
    np.testing.assert_allclose(model.predict(x), fit_exhaustive_tree(x, y, 5))


def test_deep_tree_can_split_on_every_bin_edge():
    x = np.repeat(np.arange(200.0), 5)[:, None]
    model = fit(x, x[:, 0], replace(SINGLE_TREE_LEARNER, depth=13, bins=255))
    assert len(set(model.predict(x))) == 200


@pytest.mark.parametrize("bins", [2, 17, 255, 1024])
@pytest.mark.parametrize(
    ("kind", "share"), [("boosted", 1), ("boosted", 0.6), ("forest", 0.6)]
)
def test_thresholds_route_rows_to_their_training_leaves(bins, kind, share):
    x, y = sample(3000)
    x = np.insert(x, 0, 7, axis=1)
    model = fit(
        x,
        y,
        replace(SINGLE_TREE_LEARNER, kind=kind, depth=12, bins=bins, input_share=share),
    )
    fitted = model.predict(x)
    for value in np.unique(fitted):
        assert y[fitted == value].mean() == pytest.approx(value)
        assert (fitted == value).sum() >= SINGLE_TREE_LEARNER.min_leaf_rows
    assert model.gains().sum() == pytest.approx(
        len(y) * y.var() - ((y - fitted) ** 2).sum(), 0.01
    )


@pytest.mark.parametrize(
    "learner", presets.MODEL_FAMILIES[1:], ids=lambda learner: learner.name
)
def test_model_family_beats_baseline_and_round_trips_through_serialization(learner):
    (x, y), (x_test, y_test) = sample(1500), sample(500, seed=1)
    model = fit(x, y, learner)
    assert (
        np.abs(model.predict(x_test) - y_test).mean()
        < 0.75 * np.abs(np.median(y) - y_test).mean()
    )
    loaded = Regressor.from_parameters(pa.scalar(model.parameters(), PARAMETER_TYPE))
    assert np.array_equal(loaded.predict(x_test), model.predict(x_test))


@pytest.mark.parametrize(
    "learner", presets.THREE_BASE_LEARNERS, ids=lambda learner: learner.name
)
def test_fit_is_invariant_to_row_order(learner):
    (x, y), order = sample(3000), np.random.default_rng(2).permutation(3000)
    shuffled_model = fit_regressor(learner, x[order], y[order], order)
    np.testing.assert_allclose(
        shuffled_model.predict(x), fit(x, y, learner).predict(x), atol=1e-7
    )


def test_tree_is_unchanged_when_levels_exceed_histogram_cell_limit(monkeypatch):
    (x, y), learner = sample(3000), replace(SINGLE_TREE_LEARNER, depth=9)
    expected = fit(x, y, learner).predict(x)
    monkeypatch.setattr(trees, "_MAX_CELLS", 5000)
    assert np.array_equal(fit(x, y, learner).predict(x), expected)


def test_prediction_is_independent_of_other_rows_in_batch():
    x, y = sample(2000)
    model = fit(x, y, presets.SQUARED)
    assert np.array_equal(model.predict(x)[:3], model.predict(x[:3]))


def test_tree_subsamples_rows_and_features():
    x = np.random.default_rng(3).random((1000, 10))
    learner = replace(
        SINGLE_TREE_LEARNER, depth=30, min_leaf_rows=1, row_share=0.6, input_share=0.4
    )
    model = fit(x, x.sum(axis=1), learner)
    assert (
        np.count_nonzero(model.gains()) == 4 and 550 < len(set(model.predict(x))) < 650
    )


def test_different_seeds_produce_different_models():
    x, y = sample(500)
    first, second = (
        fit(x, y, replace(presets.SQUARED, seed=seed)).predict(x) for seed in (1, 2)
    )
    assert not np.array_equal(first, second)


def test_absolute_loss_is_robust_to_outliers():
    x, y = sample(2000)
    y_with_outliers = y + 3000 * (np.arange(len(y)) % 10 == 0)
    absolute_loss_mae, squared_loss_mae = (
        np.abs(fit(x, y_with_outliers, learner).predict(x) - y).mean()
        for learner in (presets.ABSOLUTE, presets.SQUARED)
    )
    assert absolute_loss_mae < 10 < 200 < squared_loss_mae


def test_missing_and_infinite_features_are_imputed_with_training_median():
    x = np.array(
        [[1, np.nan], [2, np.nan], [10, np.nan], [20, np.nan], [np.inf, np.nan]]
    )
    model = fit(x, np.arange(5.0), replace(presets.SQUARED, min_leaf_rows=1))
    assert model.median[0] == 6
    assert (
        len(set(model.predict(np.array([[6, 0], [np.nan, 99], [-np.inf, np.nan]]))))
        == 1
    )
    assert model.gains()[1] == 0


@pytest.mark.parametrize(
    "learner", presets.MODEL_FAMILIES, ids=lambda learner: learner.name
)
@pytest.mark.parametrize("rows", [1, 40])
def test_predictions_match_constant_target(learner, rows):
    x, _ = sample(rows)
    np.testing.assert_allclose(
        fit(x, np.full(rows, 0.1), learner).predict(sample(5, 1)[0]), 0.1
    )


@pytest.mark.parametrize(
    "setting", [{"loss": "huber"}, {"depth": 0}, {"row_share": 0}, {"bins": 1}]
)
def test_rejects_invalid_hyperparameters(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Learner("bad", **setting)


def test_histograms_are_exact_when_skipping_most_frequent_bin_per_feature():
    (x, _), rng = sample(10_000), np.random.default_rng(1)
    x[rng.random(len(x)) < 0.7, 1:] = 0
    feature_bins = trees._FeatureBins(
        SINGLE_TREE_LEARNER, trees.SortedInputs.of(x, np.zeros(5))
    )
    assert sum(len(rows) for _, rows, _ in feature_bins.runs) < x.size / 2
    assert sum(block.size for block in feature_bins.blocks) < x.size / 2

    weights = rng.integers(-1000, 1000, len(x))
    node_ids = rng.integers(0, 4, len(x))
    is_left = x[feature_bins.row_order][:, feature_bins.feature] <= feature_bins.border
    np.testing.assert_array_equal(
        feature_bins.sums_of_all(weights), [weights @ is_left]
    )
    subset = np.flatnonzero(node_ids < 3)
    expected = [(weights * (node_ids == node_id)) @ is_left for node_id in range(3)]
    np.testing.assert_array_equal(
        feature_bins.sums_of(subset, weights[subset], node_ids[subset], 3), expected
    )


def test_leaf_medians_are_exact_without_sorting_all_residuals():
    class NoArgsortArray(np.ndarray):
        argsort = None

    rng = np.random.default_rng(0)
    leaves = rng.choice([1, 3, 4], 101)
    residuals = rng.normal(size=101)
    leaf_values = trees._compute_leaf_values(
        presets.ABSOLUTE, 5, leaves, residuals.view(NoArgsortArray), 1.0
    )
    expected = [
        np.median(residuals[leaves == leaf]) if leaf in leaves else 0
        for leaf in range(5)
    ]
    np.testing.assert_array_equal(leaf_values, expected)


def test_fit_and_predict_peak_memory_is_bounded():
    x = np.random.default_rng(0).random((60_000, 36), np.float32)
    y = x[:, 0].astype(float)
    tracemalloc.start()
    try:
        model = fit(x, y, replace(presets.SUBSAMPLED, rounds=2))
        _, fit_peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.reset_peak()
        model.predict(x)
        _, predict_peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert fit_peak_bytes < 5 * x.nbytes and predict_peak_bytes < x.nbytes


def make_heterogeneous_fits() -> list[TrainingData]:
    """Build training sets with different row counts, bin counts and target scales."""
    training_sets = []
    for seed, (num_rows, cardinality) in enumerate(
        [(900, 500), (0, 2), (300, 4), (1, 2), (500, 30)]
    ):
        x, y = sample(num_rows, seed)
        training_sets.append(
            TrainingData(
                np.floor(x * cardinality), y * 50.0**-seed, np.arange(num_rows)
            )
        )
    return training_sets


def assert_matches_individual_fits(
    learner: Learner, training_sets: list[TrainingData], models: list[Regressor]
):
    for data, model in zip(training_sets, models, strict=True):
        individual_model = fit_regressor(learner, data.x, data.y, data.keys)
        np.testing.assert_equal(model.parameters(), individual_model.parameters())


@pytest.mark.parametrize(
    "learner",
    [
        *presets.MODEL_FAMILIES,
        presets.DEEP_ABSOLUTE,
        replace(presets.DEEP, min_gain=0.3),
    ],
    ids=lambda learner: learner.name,
)
def test_batched_fits_match_individual_fits(learner):
    learner = replace(learner, rounds=min(learner.rounds, 5))
    training_sets = make_heterogeneous_fits()
    assert_matches_individual_fits(
        learner, training_sets, fit_regressors(learner, training_sets)
    )


def test_row_keys_shared_across_fits_are_sampled_once_per_tree():
    with mock.patch.object(
        trees, "is_sampled", wraps=trees.is_sampled
    ) as is_sampled_spy:
        fit_regressors(replace(presets.SUBSAMPLED, rounds=3), make_heterogeneous_fits())
    assert [len(call.args[0]) for call in is_sampled_spy.call_args_list] == [900] * 3


def test_vectorised_sampling_matches_scalar_sampling_without_modulo():
    class NoModuloArray(np.ndarray):
        __mod__ = None

    keys = [*range(200), 2**31 - 2, 2**31 - 1, 2**31, 2**63 - 1]
    sample_mask = trees.is_sampled(np.array(keys).view(NoModuloArray), 3, 7, 0.5)
    assert sample_mask.tolist() == [trees.is_sampled(key, 3, 7, 0.5) for key in keys]


def test_split_candidates_exclude_duplicate_splits_and_undersized_leaves():
    left_counts = np.array(
        [[4, 5, 5, 12, 0, 7, 8, 12], [12, 12, 15, 20, 6, 9, 16, 20]], np.int16
    )
    is_eligible = np.arange(8) != 4
    assert trees._candidates(
        SINGLE_TREE_LEARNER, is_eligible, left_counts
    ).tolist() == [1, 5, 7, 8, 10, 13, 15]
    large_leaf_learner = replace(SINGLE_TREE_LEARNER, min_leaf_rows=100_000)
    assert trees._candidates(large_leaf_learner, is_eligible, left_counts).tolist() == [
        7,
        15,
    ]


def test_incremental_root_histogram_updates_are_exact_when_few_signs_change(
    monkeypatch,
):
    original_start = trees._BinnedRows.start
    recompute_sums = trees._FeatureBins.sums_of_all

    def start_and_verify(binned_rows, *args):
        original_start(binned_rows, *args)
        np.testing.assert_array_equal(
            binned_rows.roots, recompute_sums(binned_rows.cells, binned_rows.weight)
        )

    monkeypatch.setattr(trees._BinnedRows, "start", start_and_verify)
    with mock.patch.object(
        trees._FeatureBins, "sums_of_all", autospec=True, side_effect=recompute_sums
    ) as spy:
        fit(*sample(2000), replace(presets.ABSOLUTE, rounds=20))
    assert spy.call_count == 1


@pytest.mark.parametrize("sign", [-1, 1])
@pytest.mark.parametrize(
    ("count", "sum_type"), [(2**15 - 1, np.int32), (2**15, np.int64)]
)
def test_sign_sums_use_int32_unless_they_could_overflow(count, sum_type, sign):
    inputs = trees.SortedInputs.of(sample(count)[0], np.zeros(5))
    binned_rows = trees._BinnedRows(
        presets.ABSOLUTE, trees._FeatureBins(presets.ABSOLUTE, inputs), by_sign=True
    )
    binned_rows.start(np.full(count, sign), slice(None))
    [(counts, sums, count_bits)] = binned_rows.histograms(
        trees._TreeLevel(1, np.arange(1))
    )
    assert sums.dtype == sum_type and counts[0, -1] == count
    np.testing.assert_array_equal(sums >> count_bits, sign * counts)


@pytest.mark.parametrize("seed", range(3))
def test_boosted_tree_builds_histograms_only_for_sampled_features(seed):
    x = np.random.default_rng(seed).integers(0, 20, (600, 10)).astype(float)
    y = np.sqrt(x) @ np.arange(1, 11)
    learner = replace(SINGLE_TREE_LEARNER, input_share=0.4, seed=seed)
    with mock.patch.object(
        trees, "_best_cells", wraps=trees._best_cells
    ) as best_cells_spy:
        model = fit(x, y, learner)
    assert {call.args[3].shape[1] for call in best_cells_spy.call_args_list} == {4 * 20}
    sampled_features = x[:, trees.sample_split_features(learner, 0, 10)[0]]
    np.testing.assert_allclose(
        model.predict(x), fit_exhaustive_tree(sampled_features, y, learner.depth)
    )


@pytest.mark.parametrize("row_share", [0.2, 1])
def test_tree_does_not_split_when_only_a_constant_feature_is_sampled(row_share):
    x = np.column_stack([np.arange(200.0), np.ones(200)])
    learner = replace(presets.SUBSAMPLED, rounds=12, row_share=row_share)
    ensemble = fit(x, x[:, 0], learner).trees
    is_constant = [
        trees.sample_split_features(learner, tree, 2)[0, 1] for tree in range(12)
    ]
    assert (
        ensemble.left[ensemble.roots] == ensemble.roots
    ).tolist() == is_constant and any(is_constant)


def test_large_nodes_get_same_splits_without_candidate_filtering():
    rng = np.random.default_rng(0)
    is_eligible = np.arange(120) >= 40
    bins = rng.integers(0, 20, (9, 300, 3)) * 2
    gradient = rng.choice([-1, 1], (9, 300, 1))
    is_left = (bins[..., None] <= np.arange(40)).reshape(9, 300, 120)
    histograms = is_left.sum(axis=1), (is_left * gradient).sum(axis=1)
    with mock.patch.object(
        trees, "_candidates", wraps=trees._candidates
    ) as candidates_spy:
        large_node_splits, small_node_splits = (
            trees.find_best_splits(
                replace(SINGLE_TREE_LEARNER, bins=max_bins),
                300,
                is_eligible,
                *histograms,
            )
            for max_bins in (40, 1024)
        )
    assert candidates_spy.call_count == 1
    np.testing.assert_equal(large_node_splits, small_node_splits)
