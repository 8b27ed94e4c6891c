"""Stacked and bagged ensembles, one per site."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybeam.functions.columns import quoted
from daybeam.models.examples import INPUTS, Examples
from daybeam.models.fitting import (
    fit_models,
    held_out_predictions,
    list_fits,
    pivot_predictions,
)
from daybeam.models.scoring import predict
from daybeam.models.settings import Learner, Learners, SiteLearners
from daybeam.operators.blending import (
    INTERCEPT,
    WEIGHTS,
    apply_blend,
    fit_weighted_ensemble,
    least_squares,
)
from daybeam.operators.folds import ALL_FOLDS, HOLDOUT_FOLD
from daybeam.runtime import checkpoint, map_concurrently
from daybeam.schema import FOLD_COL, MODEL, PREDICTION, SITE


def stack(examples: Examples, base_learners: Learners) -> DataFrame:
    """Return the holdout rows with each base learner's prediction and the stacked ``prediction``.

    Each site's blend is fitted on out-of-fold predictions, then applied to the predictions of the
    same base learners refitted on all folds, which train in the same job. A learner that is not
    configured for a site has its predictions filled with 0 there, so it gets no weight.
    """
    names = SiteLearners.of(base_learners).names
    predictions = held_out_predictions(
        examples, list_fits(examples, base_learners, (*ALL_FOLDS, HOLDOUT_FOLD))
    )
    base_predictions = checkpoint(
        _fill_missing_predictions(pivot_predictions(predictions, names), names)
    )
    is_holdout = col(FOLD_COL) == HOLDOUT_FOLD
    blends = least_squares(base_predictions.filter(~is_holdout), names)
    return apply_blend(base_predictions.filter(is_holdout), blends, names)


def fit_stack(examples: Examples, base_learners: Learners) -> DataFrame:
    """Fit the :func:`stack` ensemble for reuse, returning refitted base models with site blends."""
    names = SiteLearners.of(base_learners).names

    def fit_blends() -> DataFrame:
        predictions = held_out_predictions(
            examples, list_fits(examples, base_learners, ALL_FOLDS)
        )
        base_predictions = _fill_missing_predictions(
            pivot_predictions(predictions, names), names
        )
        return checkpoint(least_squares(base_predictions, names))

    def refit() -> DataFrame:
        return fit_models(examples, list_fits(examples, base_learners))

    blends, models = map_concurrently(
        examples.rows.sparkSession, lambda job: job(), [fit_blends, refit]
    )
    return models.join(blends, SITE)


def predict_stack(
    examples: Examples,
    models: DataFrame,
    names: Sequence[str],
    vectorised: bool = False,
) -> DataFrame:
    """Add predictions from the named :func:`fit_stack` base models, plus the blended prediction."""
    blends = models.select(SITE, INTERCEPT, WEIGHTS).distinct()
    base_predictions = _fill_missing_predictions(
        predict(examples, models, names, vectorised), names
    )
    return apply_blend(base_predictions, blends, names)


def _fill_missing_predictions(
    base_predictions: DataFrame, names: Sequence[str]
) -> DataFrame:
    return base_predictions.fillna(0.0, list(map(quoted, names)))


def second_level(members: Sequence[Learner]) -> list[Learner]:
    """Return renamed, reseeded copies of the members for a bagged ensemble's second level."""
    return [
        replace(member, name=f"{member.name}_level_2", seed=member.seed + 1)
        for member in members
    ]


def fit_bagged(examples: Examples, members: Sequence[Learner]) -> DataFrame:
    """Fit a two-level bagged ensemble per site and return the model table with its blend weights.

    Every member is fitted once per held-out fold. The second level uses the first level's
    out-of-fold predictions as extra inputs. The blend is a weighted mean of members from either
    level, selected greedily by their out-of-fold absolute error.
    """
    level1_names = _learner_names(members)
    level2_names = _learner_names(second_level(members))
    examples = examples.in_folds()
    level1_models = fit_models(examples, list_fits(examples, members, ALL_FOLDS))
    examples = examples.with_more_inputs(
        predict(examples, level1_models, level1_names, vectorised=True), level1_names
    )
    level2_models = fit_models(
        examples, list_fits(examples, second_level(members), ALL_FOLDS)
    )
    blends = fit_weighted_ensemble(
        predict(examples, level2_models, level2_names, vectorised=True),
        level1_names + level2_names,
    )
    return level1_models.unionByName(level2_models).join(checkpoint(blends), SITE)


def predict_bagged(
    examples: Examples,
    models: DataFrame,
    members: Sequence[Learner],
    output_col: str = PREDICTION,
    vectorised: bool = False,
) -> DataFrame:
    """Add a bagged ensemble's prediction. On new rows, each member averages its per-fold models."""
    level1_names = _learner_names(members)
    level2_names = _learner_names(second_level(members))
    level1_models, level2_models = (
        models.filter(col(MODEL).isin(names)) for names in (level1_names, level2_names)
    )
    augmented = examples.with_more_inputs(
        predict(examples, level1_models, level1_names, vectorised), level1_names
    )
    blends = models.select(SITE, INTERCEPT, WEIGHTS).distinct()
    scored = apply_blend(
        predict(augmented, level2_models, level2_names, vectorised),
        blends,
        level1_names + level2_names,
        output_col,
    )
    return scored.drop(*level1_names, *level2_names).withColumn(
        INPUTS, F.slice(INPUTS, 1, len(examples.inputs))
    )


def _learner_names(learners: Sequence[Learner]) -> list[str]:
    return [learner.name for learner in learners]
