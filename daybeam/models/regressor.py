"""A fitted regressor with built-in imputation and scaling, and its model table serialisation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybeam.models.settings import Learner
from daybeam.models.trees import EMPTY_TREES, SortedInputs, Trees, grow_trees
from daybeam.schema import CONSTANT_TOLERANCE

# Rows are standardised in double precision, in batches of this size.
_PREDICT_BATCH_SIZE = 1 << 12
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
PARAMETER_TYPE = pa.struct(
    {
        **dict.fromkeys(("median", "mean", "scale", "weights"), _FLOAT_LIST_TYPE),
        "intercept": pa.float64(),
        "depth": pa.int32(),
        **{
            name: pa.list_(pa.array(nodes).type)
            for name, nodes in EMPTY_TREES._asdict().items()
        },
    }
)


class Regressor(NamedTuple):
    """Imputes and standardises features, then predicts intercept + linear terms + tree outputs."""

    median: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    intercept: float
    weights: np.ndarray
    trees: Trees = EMPTY_TREES

    @classmethod
    def from_moments(
        cls,
        learner: Learner,
        count: int,
        median: np.ndarray,
        first_moment: np.ndarray,
        second_moment: np.ndarray,
    ) -> Regressor:
        """Build a model without trees from feature and target statistics, with the target last.

        `first_moment` and `second_moment` are the means and mean cross-products of the imputed
        values, centred on the medians to avoid precision loss. Only a linear learner uses the
        off-diagonal entries.
        """
        covariance = second_moment - np.outer(first_moment, first_moment)
        feature_count = len(median) - 1
        std = np.sqrt(np.maximum(covariance.diagonal()[:-1], 0))
        mean = median + first_moment
        scale = np.where(std < CONSTANT_TOLERANCE, 1, std)
        intercept = (median if learner.loss == "absolute" else mean)[-1]
        weights = np.zeros(feature_count)
        if learner.kind == "linear":
            cross_products = covariance[:-1] * count / scale[:, None]
            regularised_gram = cross_products[
                :, :-1
            ] / scale + learner.l2_penalty * np.eye(feature_count)
            weights = np.linalg.lstsq(
                regularised_gram, cross_products[:, -1], rcond=1e-12
            )[0]
        return cls(median[:-1], mean[:-1], scale, intercept, weights)

    @classmethod
    def from_parameters(cls, parameters: pa.StructScalar) -> Regressor:
        """Deserialise a model from an Arrow struct. Inverse of :meth:`parameters`."""
        list_fields = (
            field.name for field in PARAMETER_TYPE if pa.types.is_list(field.type)
        )
        arrays = {name: parameters[name].values.to_numpy() for name in list_fields}
        trees = Trees(*(arrays.pop(name) for name in Trees._fields))
        return cls(intercept=parameters["intercept"].as_py(), trees=trees, **arrays)

    def parameters(self) -> dict:
        """Serialise the model to a dict of scalars and arrays matching PARAMETER_TYPE."""
        values = self._asdict()
        return {**values.pop("trees")._asdict(), **values, "depth": self.trees.depth()}

    def with_trees(self, trees: Trees) -> Regressor:
        """Attach trees fitted on unscaled data. Scaling is monotonic, so only thresholds change."""
        threshold = (trees.threshold - self.mean[trees.feature]) / self.scale[
            trees.feature
        ]
        return self._replace(trees=trees._replace(threshold=threshold))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return one prediction per row, independent of the other rows."""
        predictions = np.empty(len(x))
        for start in range(0, len(x), _PREDICT_BATCH_SIZE):
            batch = slice(start, start + _PREDICT_BATCH_SIZE)
            for stages in self.staged(x[batch]):
                predictions[batch] = stages[-1]
        return predictions

    def staged(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield predictions after 0, 1, 2, ... trees, as consecutive (stages, rows) chunks."""
        x = (np.where(np.isfinite(x), x, self.median) - self.mean) / self.scale
        stages = (self.intercept + (x * self.weights).sum(axis=1))[None]
        yield stages
        for outputs in self.trees.outputs(x):
            outputs[0] += stages[-1]
            stages = outputs.cumsum(axis=0)
            yield stages

    def gains(self) -> np.ndarray:
        """Return each feature's total gain (loss reduction) across all splits."""
        return np.bincount(
            self.trees.feature, self.trees.gain, len(self.median)
        ).astype(float)


class TrainingData:
    """A training set whose statistics and sorted features are shared by all learners fitted on it.

    Each row has a non-negative key that determines which trees sample it.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, keys: np.ndarray):
        self.x, self.y, self.keys = x, y, keys
        centred = np.column_stack([x, y]).astype(float, copy=False)
        self.median = np.zeros(centred.shape[1])
        count = max(len(y), 1)
        for index, column in enumerate(map(np.ascontiguousarray, centred.T)):
            if len(finite_values := column[np.isfinite(column)]):
                self.median[index] = np.median(finite_values)
        np.copyto(centred, self.median, where=~np.isfinite(centred))
        centred -= self.median
        self.moments = centred.sum(axis=0) / count, centred.T @ centred / count

    @cached_property
    def sorted_inputs(self) -> SortedInputs:
        """The sorted features, computed lazily because only tree learners need them."""
        return SortedInputs.of(self.x, self.median[:-1])


def fit_regressors(
    learner: Learner, datasets: Sequence[TrainingData]
) -> list[Regressor]:
    """Fit one regressor per dataset, including preprocessing. A model with no data predicts 0."""
    models = [
        Regressor.from_moments(learner, len(data.y), data.median, *data.moments)
        for data in datasets
    ]
    tree_inputs = {
        index: (data.sorted_inputs, data.y - model.intercept, data.keys)
        for index, (data, model) in enumerate(zip(datasets, models))
        if len(data.y) and learner.tree_count
    }
    if tree_inputs:
        for index, trees in zip(
            tree_inputs, grow_trees(learner, *zip(*tree_inputs.values()))
        ):
            models[index] = models[index].with_trees(trees)
    return models


def fit_regressor(
    learner: Learner, x: np.ndarray, y: np.ndarray, keys: np.ndarray
) -> Regressor:
    """Fit a single regressor. See :class:`TrainingData` for the array arguments."""
    return fit_regressors(learner, [TrainingData(x, y, keys)])[0]
