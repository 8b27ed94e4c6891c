from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from daybeam.models import presets, scoring
from daybeam.models.examples import Examples
from daybeam.models.regressor import fit_regressor
from daybeam.models.scoring import (
    compute_errors_by_round,
    build_model_table,
    predict,
    predict_per_learner,
)
from daybeam.operators.folds import HOLDOUT_FOLD
from tests.compare import PYTHON_NODE_PATTERN, as_pandas, assert_same_rows

FEATURE_COLS = list("abcd")
LEARNERS = [*presets.MODEL_FAMILIES, presets.DEEP]
LEARNER_NAMES = [learner.name for learner in LEARNERS]


@pytest.fixture(scope="module")
def x() -> np.ndarray:
    rng = np.random.default_rng(0)
    values = rng.integers(0, 60, (900, 4)).astype(np.float32) / 4
    values[rng.random(values.shape) < 0.1] = np.nan
    values[::50, 1], values[1::50, 2] = np.inf, -np.inf
    return values


@pytest.fixture(scope="module")
def models(x) -> list:
    # Train on multiples of 0.5 only, so that many scored values fall exactly on a split threshold.
    x_train = np.floor(x[:600] * 2) / 2
    y = np.nan_to_num(x_train, posinf=0, neginf=0) @ [9, 3, 1, 0]
    return [fit_regressor(learner, x_train, y, np.arange(600)) for learner in LEARNERS]


@pytest.fixture
def scoring_inputs(spark, x, models, monkeypatch):
    monkeypatch.setattr(scoring, "BATCH_ROWS", 100)
    pdf = pd.DataFrame(x, columns=FEATURE_COLS).assign(
        id=np.arange(len(x)), location="A"
    )
    pdf = pd.concat([pdf, pdf[:3].assign(location="without a model")])
    fit_specs = [
        {"location": "A", "learner": {"name": name}, "held_out": HOLDOUT_FOLD}
        for name in LEARNER_NAMES
    ]
    models_df = spark.createDataFrame(build_model_table(zip(fit_specs, models)))
    return Examples.pack(spark.createDataFrame(pdf), FEATURE_COLS), models_df


def test_jvm_predictions_match_numpy_for_all_model_families(scoring_inputs, x, models):
    scored = as_pandas(
        predict(*scoring_inputs, [*LEARNER_NAMES, "unknown"])
    ).sort_values("id")
    matched, unmatched = (
        scored[(scored["location"] == "A") == has_model] for has_model in (True, False)
    )
    for name, model in zip(LEARNER_NAMES, models):
        np.testing.assert_allclose(
            matched[name], model.predict(x), rtol=0, atol=1e-9, err_msg=name
        )
    assert (
        len(unmatched) == 3
        and unmatched[LEARNER_NAMES].isna().all(axis=None)
        and matched["unknown"].isna().all()
    )

    long_pdf = as_pandas(predict_per_learner(*scoring_inputs))
    wide_pdf = long_pdf.pivot(index="id", columns="model_name", values="prediction")
    np.testing.assert_array_equal(wide_pdf[LEARNER_NAMES], matched[LEARNER_NAMES])


def test_errors_by_round_match_numpy_without_python_workers(
    spark, x, models, monkeypatch, capsys
):
    monkeypatch.setattr(scoring, "BATCH_ROWS", 100)
    y = np.arange(len(x)) % 90.0
    fold = np.arange(len(x), dtype=np.int32) // 897
    pdf = pd.DataFrame(x, columns=FEATURE_COLS).assign(
        location="A", pv_measurement=y, fold=fold
    )
    fit_spec = {"location": "A", "learner": {"name": "deep"}, "held_out": 1}
    models_df = spark.createDataFrame(build_model_table([(fit_spec, models[-1])]))
    errors_df = compute_errors_by_round(
        Examples.pack(spark.createDataFrame(pdf), FEATURE_COLS), models_df
    )
    errors_df.explain()
    assert not re.search(PYTHON_NODE_PATTERN, capsys.readouterr().out)

    errors_pdf = as_pandas(errors_df).sort_values("boosting_round")
    squared_errors = (np.concatenate(list(models[-1].staged(x))) - y) ** 2
    np.testing.assert_allclose(
        errors_pdf["train_mse"], squared_errors[:, fold == 0].mean(axis=1)
    )
    np.testing.assert_allclose(
        errors_pdf["holdout_mse"], squared_errors[:, fold == 1].mean(axis=1)
    )


def test_scoring_plan_avoids_python_workers_and_single_partition(
    scoring_inputs, capsys
):
    predict(*scoring_inputs, LEARNER_NAMES).explain()
    assert not re.search(
        f"{PYTHON_NODE_PATTERN}|SinglePartition", capsys.readouterr().out
    )


def test_vectorised_errors_by_round_match_jvm(spark, x, models, monkeypatch):
    monkeypatch.setattr(scoring, "VECTORISED_BATCH_ROWS", 100)
    y = np.arange(len(x)) % 90.0
    fold = np.arange(len(x), dtype=np.int32) // 897
    pdf = pd.DataFrame(x, columns=FEATURE_COLS).assign(
        location="A", pv_measurement=y, fold=fold
    )
    pdf = pd.concat([pdf, pdf[:3].assign(location="without a model")])
    fit_spec = {"location": "A", "learner": {"name": "deep"}, "held_out": 1}
    models_df = spark.createDataFrame(build_model_table([(fit_spec, models[-1])]))
    examples = Examples.pack(spark.createDataFrame(pdf), FEATURE_COLS)
    errors_pdf = as_pandas(
        compute_errors_by_round(examples, models_df, vectorised=True)
    )
    assert len(errors_pdf) == presets.DEEP.rounds + 1
    assert_same_rows(errors_pdf, compute_errors_by_round(examples, models_df))
