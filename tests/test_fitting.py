from __future__ import annotations

from dataclasses import asdict, replace
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from daybeam.models import presets, regressor
from daybeam.models.ensembles import fit_bagged, predict_bagged, stack
from daybeam.models.examples import Examples
from daybeam.models.fitting import (
    _bundled,
    _predict_held_out,
    _train_bundle,
    fit_models,
    held_out_predictions,
    list_fits,
)
from daybeam.models.regressor import fit_regressor
from daybeam.models.scoring import (
    compute_errors_by_round,
    compute_feature_importances,
    predict,
)
from daybeam.models.settings import Learner, SiteLearners
from daybeam.models.store import ModelSpec, ModelStore
from daybeam.models.trees import SortedInputs
from daybeam.operators.datasets import FEATURED
from daybeam.operators.folds import ALL_FOLDS, HOLDOUT_FOLD
from daybeam.operators.summaries import lookup_values_at_ranks, rank_distinct_values
from daybeam.schema import MODEL
from tests.compare import as_pandas, assert_same_rows

FEATURE_COLS = ["light", "noise"]
QUICK_LEARNER = Learner("quick", rounds=8, learning_rate=0.4)
ROBUST_LEARNER = replace(QUICK_LEARNER, name="robust", loss="absolute", row_share=0.8)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng, site_pdfs = np.random.default_rng(4), []
    for capacity, (site, count) in enumerate(
        {"A": 600, "B": 120, "C": 60}.items(), start=1
    ):
        x = rng.uniform(0, 100, (count, 2)).round()
        pdf = pd.DataFrame(x, columns=FEATURE_COLS).assign(
            location=site, row_index=np.arange(count)
        )
        pdf["pv_measurement"] = capacity * pdf["light"] + rng.normal(0, 1, count)
        pdf["fold"] = np.repeat([*ALL_FOLDS, HOLDOUT_FOLD], count // 6).astype("int32")
        pdf.loc[::7, "noise"] = np.nan
        site_pdfs.append(pdf)
    return pd.concat(site_pdfs, ignore_index=True)


def pack(spark, pdf: pd.DataFrame) -> Examples:
    return Examples.pack(spark.createDataFrame(pdf).repartition(5), FEATURE_COLS)


def fit_predict_locally(
    site_pdf: pd.DataFrame, learner: Learner, held_out_fold: int
) -> np.ndarray:
    """Fit one model without Spark and return its predictions for all of the site's rows."""
    train_pdf = site_pdf[~site_pdf["fold"].isin([held_out_fold, HOLDOUT_FOLD])]
    x = train_pdf[FEATURE_COLS].to_numpy()
    y = train_pdf["pv_measurement"].to_numpy()
    model = fit_regressor(learner, x, y, train_pdf["row_index"].to_numpy())
    return model.predict(site_pdf[FEATURE_COLS].to_numpy())


def test_stack_matches_local_reference_implementation(spark, rows):
    base_learners = SiteLearners(
        [QUICK_LEARNER],
        {"A": [QUICK_LEARNER, replace(QUICK_LEARNER, name="twin"), ROBUST_LEARNER]},
    )
    predictions_df = stack(pack(spark, rows), base_learners)
    expected = []
    for site, site_pdf in rows.groupby("location"):
        folds, train_mask = (
            site_pdf["fold"].to_numpy(),
            site_pdf["fold"] != HOLDOUT_FOLD,
        )
        base_predictions = [
            sum(
                fit_predict_locally(site_pdf, learner, fold) * (folds == fold)
                for fold in set(folds)
            )
            for learner in base_learners.by_site.get(site, base_learners.default)
        ]
        design_matrix = np.column_stack([np.ones(len(site_pdf)), *base_predictions])
        weights = np.linalg.lstsq(
            design_matrix[train_mask],
            site_pdf["pv_measurement"][train_mask],
            rcond=1e-9,
        )[0]
        expected.append(
            site_pdf.assign(prediction=design_matrix @ weights)[~train_mask]
        )
    compare_cols = ["location", "row_index", "prediction"]
    assert_same_rows(
        predictions_df.select(compare_cols),
        pd.concat(expected)[compare_cols],
        tolerance=1e-7,
    )


@pytest.mark.parametrize("limit", [1000, 50])
def test_predict_scores_out_of_fold_and_averages_models_on_new_rows(
    spark, rows, limit_site_rows, limit
):
    examples = pack(spark, rows)
    models = fit_models(examples, list_fits(examples, QUICK_LEARNER, ALL_FOLDS)).where(
        "location <> 'C'"
    )
    limit_site_rows(limit)
    scored = as_pandas(predict(pack(spark, rows), models, ["quick"])).sort_values(
        "row_index"
    )
    site_pdf = rows[rows["location"] == "A"]
    fold_predictions = np.array(
        [fit_predict_locally(site_pdf, QUICK_LEARNER, fold) for fold in ALL_FOLDS]
    )
    expected = np.vstack([fold_predictions, fold_predictions.mean(axis=0)])[
        site_pdf["fold"], np.arange(len(site_pdf))
    ]
    np.testing.assert_allclose(scored.query("location == 'A'")["quick"], expected)
    assert (scored["quick"].isna() == (scored["location"] == "C")).all()


def test_errors_by_round_match_models_with_fewer_rounds(spark, rows, limit_site_rows):
    labelled = rows[rows["fold"] != HOLDOUT_FOLD]
    examples = pack(spark, labelled)
    models = fit_models(examples, list_fits(examples, QUICK_LEARNER, [4]))
    limit_site_rows(70)
    errors_by_round = as_pandas(
        compute_errors_by_round(pack(spark, labelled), models)
    ).query("location == 'A'")
    site_pdf = labelled[labelled["location"] == "A"]
    assert sorted(errors_by_round["boosting_round"]) == list(
        range(QUICK_LEARNER.rounds + 1)
    )
    for row in errors_by_round.itertuples():
        predictions = fit_predict_locally(
            site_pdf, replace(QUICK_LEARNER, rounds=row.boosting_round), 4
        )
        expected_mse = (
            ((predictions - site_pdf["pv_measurement"]) ** 2)
            .groupby(site_pdf["fold"] == 4)
            .mean()
        )
        assert [row.train_mse, row.holdout_mse] == pytest.approx(expected_mse.tolist())


def test_exceeding_site_row_limit_does_not_change_predictions(
    spark, rows, limit_site_rows
):
    learners = [
        replace(QUICK_LEARNER, l2_penalty=11.0),
        replace(ROBUST_LEARNER, bins=32),
        replace(QUICK_LEARNER, name="sampled", row_share=0.7, input_share=0.5, seed=3),
        replace(presets.FOREST, rounds=4, input_share=1.0),
        replace(presets.FOREST, name="sampled_forest", rounds=3, depth=4),
        presets.RIDGE,
    ]
    results = []
    for limit in (500, 499):
        limit_site_rows(limit)
        examples = pack(spark, rows[rows["fold"] != HOLDOUT_FOLD])
        assert examples.long_sites.names == (("A",) if limit < 500 else ())
        fits = list_fits(examples, learners, [4])
        results.append(as_pandas(held_out_predictions(examples, fits)))
    assert_same_rows(*results, tolerance=1e-7)

    row_counts = results[1].groupby(["model_name", "location"]).size().unstack()
    assert row_counts.drop_duplicates().to_dict("records") == [
        {"A": 100, "B": 20, "C": 10}
    ]
    site_pdf = results[1][results[1]["location"] == "A"]
    mae_by_model = (
        (site_pdf["prediction"] - site_pdf["pv_measurement"])
        .abs()
        .groupby(site_pdf["model_name"])
        .mean()
    )
    assert mae_by_model[["quick", "robust", "forest", "ridge"]].max() < 3


def test_distributed_fits_match_single_task_fits_on_edge_case_data(
    spark, rows, limit_site_rows
):
    edge_cases = rows[rows["fold"] != HOLDOUT_FOLD].copy()
    edge_cases.loc[edge_cases["location"] == "B", "noise"] = np.nan
    edge_cases.loc[edge_cases["location"] == "C", "pv_measurement"] = 0.1
    edge_cases.loc[::31, "light"], edge_cases.loc[::37, "pv_measurement"] = (
        -np.inf,
        np.inf,
    )
    results = []
    for limit in (500, 10):
        limit_site_rows(limit)
        examples = pack(spark, edge_cases)
        fits = list_fits(
            examples, replace(QUICK_LEARNER, rounds=2, depth=2, bins=16), [0, 2, 4]
        )
        fits = fits.withColumn("history_rows", col("held_out").cast("long") * 20)
        results.append(as_pandas(held_out_predictions(examples, fits)))
    assert_same_rows(*results, tolerance=1e-7)


def test_lookup_values_at_ranks_is_exact(spark):
    rng = np.random.default_rng(1)
    wide_range_values = rng.normal(size=3000) * 10.0 ** rng.integers(-30, 30, 3000)
    groups = {"spread": wide_range_values, "tied": rng.integers(-1, 2, 3000) / 1}
    values_pdf = pd.concat(
        pd.DataFrame({"group": name, "value": values})
        for name, values in groups.items()
    )
    target_ranks = values_pdf[["group"]].assign(rank=values_pdf.index)[::7]
    ranked_df = rank_distinct_values(spark.createDataFrame(values_pdf), ["group"])
    actual = as_pandas(
        lookup_values_at_ranks(
            ranked_df, spark.createDataFrame(target_ranks), ["group"]
        )
    )
    expected = np.concatenate(list(map(np.sort, groups.values())))[::7]
    assert_same_rows(actual, target_ranks.assign(value=expected), tolerance=0)


def test_bagged_ensemble_out_of_fold_mae_is_no_worse_than_any_member(spark, rows):
    examples = pack(spark, rows).in_folds()
    members = [QUICK_LEARNER, ROBUST_LEARNER, presets.RIDGE]
    models = fit_bagged(examples, members)
    names = [member.name for member in members]
    blended = examples.with_rows(predict_bagged(examples, models, members))
    scored = as_pandas(predict(blended, models, names))
    abs_errors = (
        scored[[*names, "prediction"]].sub(scored["pv_measurement"], axis=0).abs()
    )
    site_mae = abs_errors.groupby(scored["location"]).mean()
    assert (
        len(site_mae) == 3
        and (site_mae["prediction"] <= site_mae[names].min(axis=1) + 1e-8).all()
    )
    weights = np.concatenate(as_pandas(models.select("weights"))["weights"])
    assert not np.allclose(weights * 3, np.rint(weights * 3))


def test_distributed_fit_reports_feature_importances(spark, rows, limit_site_rows):
    limit_site_rows(300)
    examples = pack(spark, rows[rows["location"] == "A"])
    models = fit_models(examples, list_fits(examples, replace(QUICK_LEARNER, rounds=2)))
    importances_df = compute_feature_importances(models, FEATURE_COLS)
    assert (
        dict(importances_df.select("feature", "importance").collect())["light"] > 0.95
    )


def test_interrupted_run_resumes_without_refitting_completed_sites(
    spark, rows, tmp_path
):
    examples = pack(spark, rows)
    original_fit = ModelSpec.fit
    fitted_batches = []

    def fail_after_first_batch(spec, batch):
        if any(fitted_batches):
            raise RuntimeError("power cut")
        return record_and_fit(spec, batch)

    def record_and_fit(spec, batch):
        fitted_batches.append([row.location for row in batch.sites.collect()])
        return original_fit(spec, batch)

    store = ModelStore(spark, str(tmp_path), "Broken Run")
    with mock.patch.object(ModelSpec, "fit", fail_after_first_batch), pytest.raises(
        RuntimeError, match="power cut"
    ):
        store.train(examples, FEATURED, [QUICK_LEARNER], waves=3)
    assert 0 < store.load(unfinished=True).table.count() < 3
    with pytest.raises(ValueError, match="no finished training run"):
        store.load()
    with mock.patch.object(ModelSpec, "fit", record_and_fit):
        store.train(examples, FEATURED, [QUICK_LEARNER])
    assert sorted(site for batch in fitted_batches for site in batch) == ["A", "B", "C"]
    assert list(tmp_path.glob("models/broken-run/data/*/site=B"))

    uninterrupted = ModelStore(spark, str(tmp_path), "Unbroken").train(
        examples, FEATURED, [QUICK_LEARNER]
    )
    assert_same_rows(
        *(run.predict(examples).drop("inputs") for run in (store.load(), uninterrupted))
    )
    with pytest.raises(ValueError, match="other settings"):
        store.train(examples, FEATURED, [ROBUST_LEARNER])


def test_refits_only_sites_with_changed_training_data(spark, rows, tmp_path):
    store = ModelStore(spark, str(tmp_path), "Nightly")
    updated_pdf = rows.copy()
    updated_pdf.loc[updated_pdf["location"] == "B", "pv_measurement"] *= 2
    examples = pack(spark, updated_pdf)

    def get_predictions(models) -> pd.DataFrame:
        return as_pandas(models.predict(examples).drop("inputs"))

    before = get_predictions(store.train(pack(spark, rows), FEATURED, [QUICK_LEARNER]))
    store.train(pack(spark, rows), FEATURED, [QUICK_LEARNER])
    assert store.table.version() == 1
    updated_models = store.train(examples, FEATURED, [QUICK_LEARNER])
    assert spark.read.parquet(store.table.folders()[-1]).select(
        "location"
    ).collect() == [("B",)]
    fresh_models = ModelStore(spark, str(tmp_path), "Fresh").train(
        examples, FEATURED, [QUICK_LEARNER]
    )
    for models in (updated_models, store.load()):
        assert_same_rows(get_predictions(models), get_predictions(fresh_models))
    assert_same_rows(get_predictions(store.load(version=1)), before)


def test_stops_serving_site_when_training_data_becomes_insufficient(
    spark, rows, tmp_path
):
    store = ModelStore(spark, str(tmp_path), "Nightly")
    reduced_pdf = rows.copy()
    reduced_pdf.loc[
        (reduced_pdf["location"] == "B") & (reduced_pdf["row_index"] > 3), "fold"
    ] = HOLDOUT_FOLD
    examples = pack(spark, rows)

    def get_predictions(models) -> pd.DataFrame:
        return as_pandas(models.predict(examples).drop("inputs"))

    before = get_predictions(store.train(examples, FEATURED, [QUICK_LEARNER]))
    without_b = before.assign(
        prediction=before["prediction"].mask(before["location"] == "B")
    )
    for models in (
        store.train(pack(spark, reduced_pdf), FEATURED, [QUICK_LEARNER]),
        store.load(),
    ):
        assert_same_rows(get_predictions(models), without_b)
    assert_same_rows(get_predictions(store.load(version=1)), before)
    store.train(examples, FEATURED, [QUICK_LEARNER])
    assert_same_rows(get_predictions(store.load()), before)


def test_vectorised_bagged_scoring_matches_jvm_scoring(spark, rows, monkeypatch):
    monkeypatch.setattr("daybeam.models.scoring.VECTORISED_BATCH_ROWS", 100)
    unseen_site_pdf = rows[rows["fold"] == HOLDOUT_FOLD][:3].assign(
        location="without a model"
    )
    examples = pack(spark, pd.concat([rows, unseen_site_pdf]))
    members = [QUICK_LEARNER, presets.RIDGE]
    with mock.patch("daybeam.models.scoring.model_output", side_effect=AssertionError):
        models = fit_bagged(examples, members)
        scored = as_pandas(predict_bagged(examples, models, members, vectorised=True))
    jvm_scored_df = predict_bagged(examples, models, members).drop("inputs")
    assert_same_rows(scored.drop(columns="inputs"), jvm_scored_df)
    assert (
        list(scored["location"][scored["prediction"].isna()]) == ["without a model"] * 3
    )


def test_inputs_are_sorted_once_per_training_set(rows):
    site_pdf = rows[rows["location"] == "A"]
    shuffled = site_pdf.sample(frac=1, random_state=0)
    fits = [
        {"learner": vars(learner), "held_out": fold, "history_rows": None}
        for learner in (QUICK_LEARNER, ROBUST_LEARNER, presets.FOREST)
        for fold in (0, 1)
    ]
    bundle = (
        pa.table(shuffled),
        shuffled[FEATURE_COLS].to_numpy(),
        pa.Table.from_pylist(fits),
    )
    with mock.patch.object(SortedInputs, "of", wraps=SortedInputs.of) as sort_spy:
        trained = list(_train_bundle(*bundle))
    assert sort_spy.call_count == 2 and len(trained) == len(fits)
    for fit, model in trained:
        expected = fit_predict_locally(
            site_pdf, Learner(**fit["learner"]), fit["held_out"]
        )
        np.testing.assert_allclose(
            model.predict(site_pdf[FEATURE_COLS].to_numpy()), expected, rtol=1e-12
        )


def train_in_passes(site_pdf: pd.DataFrame, learners, folds) -> tuple[dict, list[int]]:
    """Return predictions keyed by (learner name, held-out fold) and the number of fits per pass."""
    fits = [
        {"learner": asdict(learner), "held_out": fold, "history_rows": None}
        for learner in learners
        for fold in folds
    ]
    x = site_pdf[FEATURE_COLS].to_numpy()
    with mock.patch.object(
        regressor, "grow_trees", wraps=regressor.grow_trees
    ) as grow_trees_spy:
        trained = list(_train_bundle(pa.table(site_pdf), x, pa.Table.from_pylist(fits)))
    predictions = {
        (fit["learner"]["name"], fit["held_out"]): model.predict(x)
        for fit, model in trained
    }
    return predictions, [len(call.args[1]) for call in grow_trees_spy.call_args_list]


@pytest.mark.parametrize(
    ("room", "passes"), [(2500, [5]), (1000, [2, 2, 1]), (499, [1] * 5)]
)
def test_folds_share_training_passes_up_to_row_limit(rows, monkeypatch, room, passes):
    site_pdf = rows[rows["location"] == "A"]
    monkeypatch.setattr("daybeam.models.fitting._ROWS_FITTED_TOGETHER", room)
    predictions, fits_per_pass = train_in_passes(site_pdf, [QUICK_LEARNER], ALL_FOLDS)
    assert fits_per_pass == passes
    for fold in ALL_FOLDS:
        np.testing.assert_allclose(
            predictions["quick", fold],
            fit_predict_locally(site_pdf, QUICK_LEARNER, fold),
            1e-12,
        )


def test_stack_refit_shares_training_passes_with_fold_fits(rows):
    site_pdf = rows[rows["location"] == "B"]
    base_learners = [QUICK_LEARNER, ROBUST_LEARNER]
    predictions, fits_per_pass = train_in_passes(
        site_pdf, base_learners, (*ALL_FOLDS, HOLDOUT_FOLD)
    )
    assert fits_per_pass == [6, 6]
    for learner in base_learners:
        expected = fit_predict_locally(site_pdf, learner, HOLDOUT_FOLD)
        np.testing.assert_allclose(
            predictions[learner.name, HOLDOUT_FOLD], expected, rtol=1e-12
        )


def test_held_out_fold_does_not_leak_through_shared_passes(rows):
    site_pdf = rows[rows["location"] == "A"]
    perturbed_pdf = site_pdf.assign(
        pv_measurement=site_pdf["pv_measurement"] + 1e6 * (site_pdf["fold"] == 2)
    )
    before, fits_per_pass = train_in_passes(
        site_pdf, [QUICK_LEARNER, ROBUST_LEARNER], ALL_FOLDS
    )
    after, _ = train_in_passes(
        perturbed_pdf, [QUICK_LEARNER, ROBUST_LEARNER], ALL_FOLDS
    )
    assert fits_per_pass == [5, 5]
    unchanged = {fit for fit in before if np.array_equal(before[fit], after[fit])}
    assert unchanged == {("quick", 2), ("robust", 2)}


def test_bundling_groups_small_sites_and_separates_large_or_expensive_sites(spark):
    sizes = {"long": (50_000, 40.0), "costly": (100, 100.0)}
    sizes |= {f"short {i}": (2048, 1.0) for i in range(8)}
    fits = spark.createDataFrame(
        [
            (site, "quick", fold, None, *size)
            for site, size in sizes.items()
            for fold in ALL_FOLDS
        ],
        "location string, learner string, held_out int, history_rows long, "
        "site_rows long, _work double",
    )
    bundles = as_pandas(_bundled(fits, 200.0, len(sizes))).groupby("_bundle")[
        "location"
    ]
    assert bundles.size().to_dict() == {
        0: 2,
        1: 2,
        2: 5,
        3: 1 + 2 * 5,
        4: 4 * 5,
        5: 2 * 5,
    }
    assert bundles.nunique().tolist() == [1, 1, 1, 3, 4, 2]


def test_bundled_sites_share_training_passes_but_fit_independent_models(rows):
    sites_pdf = rows[rows["location"].isin(["A", "B"])].sample(frac=1, random_state=0)
    fits = [
        {
            "location": site,
            "learner": asdict(learner),
            "held_out": fold,
            "history_rows": None,
        }
        for site in "AB"
        for learner in (QUICK_LEARNER, ROBUST_LEARNER)
        for fold in (*ALL_FOLDS, HOLDOUT_FOLD)
    ]
    bundle = pa.table(
        sites_pdf.assign(inputs=sites_pdf[FEATURE_COLS].to_numpy().tolist(), _bundle=0)
    )
    with mock.patch.object(
        regressor, "grow_trees", wraps=regressor.grow_trees
    ) as grow_trees_spy:
        predictions_pdf = _predict_held_out(
            bundle, pa.Table.from_pylist(fits)
        ).to_pandas()
    assert [len(call.args[1]) for call in grow_trees_spy.call_args_list] == [12, 12]
    assert len(predictions_pdf) == 2 * len(sites_pdf)
    for (site, name, fold), group in predictions_pdf.groupby(
        ["location", MODEL, "fold"]
    ):
        site_pdf = rows[rows["location"] == site]
        expected = fit_predict_locally(
            site_pdf,
            QUICK_LEARNER if name == QUICK_LEARNER.name else ROBUST_LEARNER,
            fold,
        )
        expected_by_row = pd.Series(expected, site_pdf.index)
        np.testing.assert_allclose(
            group["prediction"], expected_by_row[group.index], rtol=1e-12
        )


def test_out_of_fold_predictions_for_bundled_small_sites_match_local_fits(spark, rows):
    site_pdf = rows[(rows["location"] == "B") & (rows["fold"] != HOLDOUT_FOLD)]
    production = site_pdf["pv_measurement"]
    scaled_sites = {
        f"site {n}": site_pdf.assign(pv_measurement=production * n) for n in range(20)
    }
    examples = pack(
        spark,
        pd.concat(pdf.assign(location=site) for site, pdf in scaled_sites.items()),
    )
    with mock.patch("daybeam.models.fitting._bundled", wraps=_bundled) as bundled_spy:
        predictions_df = held_out_predictions(
            examples, list_fits(examples, QUICK_LEARNER, ALL_FOLDS)
        )
    bundles = as_pandas(
        _bundled(*bundled_spy.call_args.args).select("_bundle", "location")
    )
    assert bundles.groupby("_bundle")["location"].nunique().tolist() == [8, 8, 4]

    predictions_pdf = as_pandas(predictions_df).sort_values("row_index")
    assert len(predictions_pdf) == len(scaled_sites) * len(site_pdf)
    for (site, fold), group in predictions_pdf.groupby(["location", "fold"]):
        expected = fit_predict_locally(scaled_sites[site], QUICK_LEARNER, fold)[
            site_pdf["fold"] == fold
        ]
        np.testing.assert_allclose(group["prediction"], expected, rtol=1e-12)


def test_sites_with_one_year_of_history_share_bundles_in_large_fleet(spark, rows):
    examples = pack(spark, rows)
    num_hours = 8192
    num_sites = 32 * spark.sparkContext.defaultParallelism
    site_sizes_df = spark.range(num_sites).selectExpr(
        "string(id) AS location",
        f"{num_hours}L AS site_rows",
        f"{num_hours}L AS fit_rows",
    )
    fleet = replace(
        examples,
        sites=site_sizes_df,
        site_count=num_sites,
        row_count=num_sites * num_hours,
    )
    with mock.patch("daybeam.models.fitting._bundled", wraps=_bundled) as bundled_spy:
        held_out_predictions(
            fleet, list_fits(fleet, presets.THREE_BASE_LEARNERS, ALL_FOLDS)
        )
    bundles = as_pandas(
        _bundled(*bundled_spy.call_args.args).select("_bundle", "location")
    )
    assert bundles.groupby("_bundle")["location"].nunique().tolist() == [4] * (
        num_sites // 4
    )
    assert bundles.groupby("location")["_bundle"].nunique().tolist() == [1] * num_sites


def test_all_folds_share_training_passes_for_multi_year_site(rows):
    site_pdf = pd.concat([rows[rows["location"] == "A"]] * 60, ignore_index=True)
    site_pdf["row_index"] = site_pdf.index
    predictions, fits_per_pass = train_in_passes(
        site_pdf, [QUICK_LEARNER, ROBUST_LEARNER], ALL_FOLDS
    )
    assert fits_per_pass == [5, 5]
    for fold in ALL_FOLDS:
        single_fold_predictions, _ = train_in_passes(
            site_pdf, [QUICK_LEARNER, ROBUST_LEARNER], [fold]
        )
        for fit, expected in single_fold_predictions.items():
            np.testing.assert_array_equal(predictions[fit], expected)
