from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from daybeam.operators import blending
from daybeam.plans import accuracy, accuracy_sql
from tests.compare import as_pandas, run_sql

MODEL_NAMES = list(accuracy.BLENDED_MODELS)


@pytest.fixture(scope="module")
def hard_sites() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 1000, (22, 3))
    y = x @ [0.5, -0.2, 0.9] + 20 * rng.standard_t(1, len(x))
    sites = {
        "plain": (x, y),
        "twins": (x[:, [0, 0, 1]], y),
        "proportional": (x[:, [0, 0, 0]] * [1, 3, 0.1], y),
        "constant": (np.full(x.shape, 0.1), y),
        "far from zero": (x + 1e6, y),
        "exact": (x, x @ [1, 2, 3] + 4),
        "dark": (x, 0 * y),
        **{f"{count} rows": (x[:count], y[:count]) for count in range(1, 6)},
    }
    return pd.concat(
        pd.DataFrame(predictions, columns=MODEL_NAMES).assign(
            location=site, pv_measurement=target
        )
        for site, (predictions, target) in sites.items()
    )


def iter_site_blends(sites_pdf: pd.DataFrame, blends):
    blends = as_pandas(blends)
    assert sorted(blends["location"]) == sorted(sites_pdf["location"].unique())
    for blend in blends.itertuples():
        site_rows = sites_pdf[sites_pdf["location"] == blend.location]
        yield blend, site_rows[MODEL_NAMES].to_numpy(), site_rows[
            "pv_measurement"
        ].to_numpy()


def solve_min_norm_least_squares(x, y) -> np.ndarray:
    centred = (x - x.mean(axis=0)).round(9)
    return np.linalg.lstsq(centred, y - y.mean(), rcond=1e-9)[0]


def find_min_absolute_error(x, y) -> float:
    """Find the minimum MAE by trying all fits through rank(design) rows, one of which is optimal."""
    design = np.column_stack([np.ones(len(y)), x - x.mean(axis=0)])
    subsets = np.array(
        list(itertools.combinations(range(len(y)), np.linalg.matrix_rank(design)))
    )
    coefficients = np.linalg.pinv(design[subsets], 1e-12) @ y[subsets][..., None]
    return np.abs(coefficients[..., 0] @ design.T - y).mean(axis=1).min()


def test_least_squares_returns_minimum_norm_weights(spark, hard_sites):
    blends = blending.least_squares(
        spark.createDataFrame(hard_sites).repartition(3), MODEL_NAMES
    )
    for blend, x, y in iter_site_blends(hard_sites, blends):
        np.testing.assert_allclose(
            blend.weights, solve_min_norm_least_squares(x, y), atol=1e-7
        )
        residuals = blend.intercept + x @ blend.weights - y
        assert (residuals.mean(), (residuals**2).mean()) == pytest.approx(
            (0, blend.mse), abs=1e-5
        )


def test_least_absolute_converges_to_optimum(spark, hard_sites):
    blends = blending.fit_least_absolute(spark.createDataFrame(hard_sites), MODEL_NAMES)
    for blend, x, y in iter_site_blends(hard_sites, blends):
        expected_mae = np.abs(blend.intercept + x @ blend.weights - y).mean()
        assert blend.mae == pytest.approx(expected_mae, abs=1e-6)
        assert blend.mae <= 1.002 * find_min_absolute_error(x, y) + 1e-6


def test_least_absolute_distributed_fit_matches_single_task_fit(
    spark, hard_sites, limit_site_rows
):
    df = spark.createDataFrame(hard_sites)
    single_task_fits = as_pandas(
        blending.fit_least_absolute(df, MODEL_NAMES)
    ).set_index("location")
    limit_site_rows(1)
    for blend, x, y in iter_site_blends(
        hard_sites, blending.fit_least_absolute(df, MODEL_NAMES)
    ):
        expected_mae = np.abs(blend.intercept + x @ blend.weights - y).mean()
        assert blend.mae == pytest.approx(expected_mae, abs=1e-6)
        assert blend.mae <= 1.002 * find_min_absolute_error(x, y) + 1e-6
        np.testing.assert_allclose(
            blend.weights, single_task_fits["weights"][blend.location], atol=1e-6
        )


def test_least_absolute_raises_when_not_converged(spark, hard_sites, monkeypatch):
    monkeypatch.setattr(blending, "_MAX_NEWTON_STEPS", 2)
    with pytest.raises(Exception, match="no blend was proven best"):
        blending.fit_least_absolute(
            spark.createDataFrame(hard_sites), MODEL_NAMES
        ).collect()


def test_weighted_ensemble_selects_single_model_or_mixture(spark):
    rows = [("single", y + 9, y, y + 1, y) for y in (1.0, 5.0)]
    rows += [("mix", y + 2, y - 1, y + 50, y) for y in (1.0, 5.0)]
    df = spark.createDataFrame(rows, ["location", *MODEL_NAMES, "pv_measurement"])
    weights = dict(
        blending.fit_weighted_ensemble(df, MODEL_NAMES).drop("intercept").collect()
    )
    assert weights == {"single": [0, 1, 0], "mix": pytest.approx([1 / 3, 2 / 3, 0])}


def test_blend_jobs_use_timestamps_common_to_all_three_models(spark, fleet_dir):
    pairs = as_pandas(run_sql(fleet_dir, accuracy_sql.FORECAST_PAIRS))
    pivoted = pairs.pivot(
        index=["location", "time", "pv_measurement"],
        columns="model_name",
        values="prediction",
    )
    complete_rows = pivoted[MODEL_NAMES].dropna().reset_index()
    for blend, x, y in iter_site_blends(
        complete_rows, accuracy.blend_least_squares(spark, fleet_dir)
    ):
        assert blend.time_count == len(y)
        np.testing.assert_allclose(
            blend[4:7], solve_min_norm_least_squares(x, y), atol=1e-6
        )
    for blend, x, y in iter_site_blends(
        complete_rows, accuracy.blend_least_absolute(spark, fleet_dir)
    ):
        expected_mae = np.abs(blend.intercept + x @ blend[4:7] - y).mean()
        assert blend.mae == pytest.approx(expected_mae, abs=1e-6)
        ols_residuals = (
            (x - x.mean(axis=0)) @ solve_min_norm_least_squares(x, y) + y.mean() - y
        )
        assert blend.mae <= np.abs(ols_residuals).mean() + 1e-6
