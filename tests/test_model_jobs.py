"""Test the training jobs with their default models, checking accuracy on held-out data."""

from __future__ import annotations

from dataclasses import dataclass, replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from daybeam.models import presets
from daybeam.models.store import ModelStore
from daybeam.plans import datasets_sql, tuning, validation
from daybeam.plans.promotion import model_promotion
from daybeam.sources.stored import StoredTable
from tests.compare import as_pandas, assert_same_rows, run_sql
from tests.fleet import write_tables

ROW_COLUMNS = ["location", "time", "estimated_flag", "pv_measurement"]
BASE_LEARNER_NAMES = [learner.name for learner in presets.THREE_BASE_LEARNERS]


@dataclass
class Data:
    """An input directory and the training and test sets built from it by the reference SQL."""

    folder: str
    train: pd.DataFrame
    test: pd.DataFrame

    def sites(self, min_rows: int) -> set[str]:
        row_counts = self.train.groupby("location").size()
        return set(row_counts.index[row_counts >= min_rows])

    def rows(self, min_rows: int, folds: range) -> pd.DataFrame:
        train = self.train
        return train[
            train["location"].isin(self.sites(min_rows)) & train["fold"].isin(folds)
        ]

    def typical(self, site_metric: pd.Series) -> float:
        """Return the metric's median across sites with enough history to evaluate."""
        return site_metric[site_metric.index.isin(self.sites(200))].median()

    def median_production(self, folds: range) -> pd.Series:
        return self.rows(1, folds).groupby("location")["pv_measurement"].median()

    def error_ratio(
        self, pdf: pd.DataFrame, prediction_col: str, baseline: pd.Series
    ) -> float:
        return self.typical(
            compute_site_mae(pdf, pdf[prediction_col]) / compute_site_mae(pdf, baseline)
        )


def compute_site_mae(pdf: pd.DataFrame, predictions: pd.Series) -> pd.Series:
    return (predictions - pdf["pv_measurement"]).abs().groupby(pdf["location"]).mean()


@pytest.fixture(scope="module")
def data(fleet_dir) -> Data:
    return load_data(fleet_dir)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


def load_data(data_dir: str) -> Data:
    queries = datasets_sql.TRAIN_SET_FEATURED, datasets_sql.FOLD_ASSIGNMENT
    train, folds = (as_pandas(run_sql(data_dir, query)) for query in queries)
    return Data(
        data_dir,
        train.merge(folds),
        as_pandas(run_sql(data_dir, datasets_sql.TEST_SET_MEAN)),
    )


def assert_plausible_yield(
    data: Data, result: pd.DataFrame, clip_threshold: float = 0.1
) -> None:
    scored = result.dropna(subset="prediction")[["id", "prediction"]]
    assert set(scored["id"]) == set(
        data.test[data.test["location"].isin(data.sites(5))]["id"]
    )
    assert (
        scored["prediction"].eq(0) | scored["prediction"].between(clip_threshold, 1e9)
    ).all()

    def group_irradiance_by_site(pdf: pd.DataFrame):
        pdf = pdf.assign(light=pdf["direct_rad_w"] + pdf["diffuse_rad_w"])
        return pdf.dropna(subset="light").groupby("location")

    test = group_irradiance_by_site(data.test.merge(scored))
    train = group_irradiance_by_site(data.train)
    assert (
        data.typical(test[["prediction", "light"]].corr()["light"][:, "prediction"])
        > 0.8
    )
    predicted_yield = test["prediction"].sum() / test["light"].sum()
    measured_yield = train["pv_measurement"].sum() / train["light"].sum()
    assert 0.7 < data.typical(predicted_yield / measured_yield) < 1.5


def assert_single_best_model(result: pd.DataFrame, *sort_cols: str) -> None:
    best = result.sort_values(list(sort_cols)).drop_duplicates("location")
    assert set(result.index[result["is_best"]]) == set(best.index)


def test_promotes_challenger_only_at_sites_where_mae_improves(spark, data, tmp_path):
    result = as_pandas(model_promotion(spark, data.folder, str(tmp_path), "Live"))
    assert_same_rows(result[ROW_COLUMNS], data.rows(5, range(4, 5))[ROW_COLUMNS])
    improved = compute_site_mae(result, result["challenger"]) < compute_site_mae(
        result, result["incumbent"]
    )
    assert (
        result["promoted"] == result["location"].map(improved)
    ).all() and 0 < improved.mean() < 1
    expected = result["challenger"].where(result["promoted"], result["incumbent"])
    np.testing.assert_array_equal(result["prediction"], expected)
    baseline = result["location"].map(data.median_production(range(4)))
    for column in ("incumbent", "challenger", "prediction"):
        assert data.error_ratio(result, column, baseline) < 0.5

    store = ModelStore(spark, str(tmp_path), "Live")
    replaced_df = store.load(version=1).table.join(
        store.load().table, "parameters", "anti"
    )
    assert {row.location for row in replaced_df.collect()} == set(
        improved.index[improved]
    )
    decisions = as_pandas(StoredTable(spark, f"{tmp_path}/promotions/live").read())
    assert decisions.set_index("location")["promoted"].to_dict() == improved.to_dict()
    rerun = as_pandas(model_promotion(spark, data.folder, str(tmp_path), "Live"))
    assert not rerun["promoted"].any()
    assert_same_rows(
        rerun[[*ROW_COLUMNS, "prediction"]],
        result[[*ROW_COLUMNS, "prediction"]],
        tolerance=0,
    )


@pytest.mark.parametrize(
    "job",
    [
        tuning.tune_guided_search,
        tuning.feature_elimination,
        tuning.boosting_round_selection,
        tuning.preparation_comparison,
        validation.stack_holdout,
        validation.walk_forward_backtest,
        model_promotion,
    ],
)
def test_excludes_site_with_fewer_than_five_rows(spark, fleet, tmp_path, run_job, job):
    targets = (
        fleet["train_targets"].query("location == 'four hours'").assign(location="A")
    )
    data_dir = write_tables(tmp_path, {**fleet, "train_targets": targets})
    assert run_job(lambda job: job(spark, data_dir).count()) == 0


@pytest.mark.parametrize(
    ("job", "min_rows", "columns"),
    [
        (validation.boosted_squared_holdout, 5, ["prediction"]),
        (validation.boosted_absolute_holdout, 5, ["prediction"]),
        (validation.stack_holdout, 10, [*BASE_LEARNER_NAMES, "prediction"]),
    ],
)
def test_holdout_predictions_beat_median_baseline(
    spark, data, run_job, job, min_rows, columns
):
    result = run_job(lambda job: as_pandas(job(spark, data.folder)))
    assert_same_rows(result[ROW_COLUMNS], data.rows(min_rows, range(4, 5))[ROW_COLUMNS])
    baseline = result["location"].map(data.median_production(range(4)))
    for column in columns:
        assert np.isfinite(result[column]).all()
        assert data.error_ratio(result, column, baseline) < 0.5


def test_held_out_rows_do_not_leak_into_training(spark, data, fleet, tmp_path):
    holdout_start = data.rows(1, range(4, 5)).query("location == 'A'")["time"].min()
    targets = fleet["train_targets"].copy()
    targets.loc[
        (targets["location"] != "A") | (targets["time"] > holdout_start),
        "pv_measurement",
    ] *= 3
    data_dirs = data.folder, write_tables(tmp_path, {**fleet, "train_targets": targets})
    results = [
        validation.boosted_squared_holdout(spark, data_dir) for data_dir in data_dirs
    ]
    assert_same_rows(
        *(df.where("location = 'A'").drop("pv_measurement") for df in results), 0
    )


def test_out_of_fold_predictions_cover_every_row(spark, data):
    result = as_pandas(validation.out_of_fold_predictions(spark, data.folder))
    assert_same_rows(
        result[[*ROW_COLUMNS, "fold"]], data.rows(5, range(5))[[*ROW_COLUMNS, "fold"]]
    )
    baseline = result["location"].map(data.median_production(range(5)))
    assert np.isfinite(result[BASE_LEARNER_NAMES]).all(axis=None)
    assert (
        max(data.error_ratio(result, name, baseline) for name in BASE_LEARNER_NAMES)
        < 0.5
    )


def test_blend_mse_is_no_worse_than_any_base_learner(spark, data):
    result = as_pandas(validation.stack_weights(spark, data.folder))
    assert len(result) == len(BASE_LEARNER_NAMES) * len(data.sites(5))
    assert (result["blend_mse"] <= result["base_mse"] + 1e-6).all()
    assert data.typical(result.groupby("location")["weight"].sum()) == pytest.approx(
        1, abs=0.1
    )


def test_stack_weights_checkpoints_one_narrow_row_per_training_row(spark, data):
    with mock.patch.object(
        validation, "checkpoint", wraps=validation.checkpoint
    ) as checkpoint_spy:
        result = as_pandas(validation.stack_weights(spark, data.folder))
    [checkpointed] = (as_pandas(call.args[0]) for call in checkpoint_spy.call_args_list)
    assert list(checkpointed.columns) == [
        "location",
        "pv_measurement",
        *BASE_LEARNER_NAMES,
    ]
    assert len(checkpointed) == len(data.rows(5, range(5)))
    squared_errors = (
        checkpointed[BASE_LEARNER_NAMES].sub(checkpointed["pv_measurement"], axis=0)
        ** 2
    )
    expected = squared_errors.groupby(checkpointed["location"]).mean().stack()
    actual = {
        (site, learner_name): mse
        for site, learner_name, mse, *_ in result.itertuples(index=False)
    }
    assert actual == pytest.approx(expected.to_dict(), rel=1e-9)


def test_cross_validation_scores_each_fold_against_training_mean_baseline(spark, data):
    result = as_pandas(validation.cross_validation_scores(spark, data.folder))
    assert len(result) == 5 * len(data.sites(5))
    for row in result.itertuples():
        site_pdf = data.train[data.train["location"] == row.location]
        y_test, y_train = (
            site_pdf["pv_measurement"][(site_pdf["fold"] == row.fold) == k]
            for k in (1, 0)
        )
        assert (row.train_rows, row.test_rows) == (len(y_train), len(y_test))
        assert row.baseline_mse == pytest.approx(
            ((y_test - y_train.mean()) ** 2).mean()
        )
        assert row.mae**2 <= row.mse * (1 + 1e-12)
    totals = result.groupby("location").sum()
    assert data.typical(totals["mse"] / totals["baseline_mse"]) < 0.5


def test_backtest_trains_on_strictly_earlier_rows(spark, small_dir):
    data = load_data(small_dir)
    result = as_pandas(validation.walk_forward_backtest(spark, data.folder))
    assert_same_rows(
        result[[*ROW_COLUMNS, "fold"]],
        data.rows(10, range(1, 5))[[*ROW_COLUMNS, "fold"]],
    )
    for (site, _), fold_pdf in result.groupby(["location", "fold"]):
        history_mask = (data.train["location"] == site) & (
            data.train["time"] < fold_pdf["time"].min()
        )
        assert set(fold_pdf["history_rows"]) == {history_mask.sum()}
        np.testing.assert_allclose(
            fold_pdf["baseline"], data.train[history_mask]["pv_measurement"].median()
        )
    assert data.error_ratio(result, "prediction", result["baseline"]) < 0.5


@pytest.mark.parametrize(
    ("job", "bounds"),
    [
        (
            tuning.tune_random_search,
            {"rounds": (100, 999), "depth": (5, 14), "borders": (1, 254)},
        ),
        (
            tuning.tune_guided_search,
            {"rounds": (50, 500), "stage": (1, 2), "row_share": (0.1, 1)},
        ),
    ],
)
def test_hyperparameter_search_selects_and_persists_best_trial(
    spark, data, tmp_path, job, bounds
):
    result = as_pandas(job(spark, data.folder, str(tmp_path), "Night Run"))
    assert sorted(result["trial"]) == list(range(1, 11)) and set(
        result["location"]
    ) == {"A"}
    assert all(result[name].between(*limits).all() for name, limits in bounds.items())
    assert_single_best_model(result, "cv_mse", "trial")
    variance = data.train.query("location == 'A'")["pv_measurement"].var()
    assert result["cv_mse"].min() < 0.75 * variance
    [saved_trial] = (
        StoredTable(spark, f"{tmp_path}/settings/night-run").read().collect()
    )
    assert saved_trial.cv_mse == result["cv_mse"].min()


def test_model_selection_ranks_all_families(spark, data):
    result = as_pandas(tuning.automatic_model_selection(spark, data.folder))
    scores = result.pivot(index="location", columns="model_name", values="cv_mae")
    assert scores.dropna().shape == (len(data.sites(5)), len(presets.MODEL_FAMILIES))
    assert_single_best_model(result, "cv_mae", "model_name")
    assert data.typical(scores.min(axis=1) / scores["constant_median"]) < 0.5


def test_importance_is_highest_for_solar_features_and_zero_for_constants(spark, data):
    result = as_pandas(tuning.feature_importance(spark, data.folder))
    sort_cols = ["location", "importance", "feature"]
    sorted_pdf = result.sort_values(sort_cols, ascending=[True, False, True])
    assert sorted_pdf["importance_rank"].tolist() == list(range(1, 38)) * len(
        data.sites(5)
    )
    importances = result.pivot(index="location", columns="feature", values="importance")
    assert set(importances.sum(axis=1).round(9)) <= {0, 1}
    assert not importances[["snow_water_kgm2", "sine_encoded_month"]].any(axis=None)
    assert data.typical(importances.filter(regex="rad|sun|clear_sky").sum(axis=1)) > 0.5


def test_feature_elimination_keeps_only_features_with_positive_importance(spark, data):
    result = as_pandas(tuning.feature_elimination(spark, data.folder))
    assert len(result) == 37 * len(data.sites(5))
    assert (result["dropped_in_round"].isna() == (result["importance"] > 0)).all()
    assert set(result.query("feature == 'snow_water_kgm2'")["dropped_in_round"]) == {1}
    by_site = result.groupby("location")
    holdout = data.rows(5, range(4, 5))
    assert set(by_site["importance"].sum().round(9)) <= {0, 1}
    baseline_mae = compute_site_mae(
        holdout, holdout["location"].map(data.median_production(range(4)))
    )
    assert data.typical(by_site["holdout_mae"].max() / baseline_mae) < 0.5


def test_preprocessing_variants_are_compared_on_same_holdout(spark, data):
    result = as_pandas(tuning.preparation_comparison(spark, data.folder))
    assert_single_best_model(result, "mae", "variant")
    holdout = data.rows(5, range(4, 5))
    baseline_mae = compute_site_mae(
        holdout, holdout["location"].map(data.median_production(range(4)))
    )
    for variant in ("mean", "stats", "calendar"):
        metrics = (
            result[result["variant"] == variant].set_index("location").sort_index()
        )
        assert (
            metrics["holdout_rows"].to_dict()
            == holdout.groupby("location").size().to_dict()
        )
        np.testing.assert_allclose(metrics["baseline_mae"], baseline_mae)
        assert data.typical(metrics["mae"] / baseline_mae) < 0.5


def test_training_error_does_not_increase_with_boosting_rounds(spark, data):
    result = as_pandas(tuning.boosting_round_selection(spark, data.folder))
    assert_single_best_model(result, "holdout_mse", "boosting_round")
    errors_by_round = result.pivot(index="boosting_round", columns="location")
    assert errors_by_round["train_mse"].dropna().shape == (101, len(data.sites(5)))
    assert (errors_by_round["train_mse"].diff().dropna() <= 0).all(axis=None)
    assert (
        data.typical(
            errors_by_round["holdout_mse"].min() / errors_by_round["holdout_mse"].loc[0]
        )
        < 0.5
    )
