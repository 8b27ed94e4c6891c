from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from daybeam.operators.selection import select_ensembles
from daybeam.plans import accuracy, accuracy_sql
from tests.compare import as_pandas, assert_same_rows, run_sql


def argmin_with_tolerance(errors) -> int:
    min_error = min(errors)
    return next(
        i
        for i, error in enumerate(errors)
        if error <= min_error + 1e-9 * (1 + min_error)
    )


def compute_reference_selection(pairs: pd.DataFrame, rounds: int) -> pd.DataFrame:
    site_results = []
    for site, site_pdf in pairs.dropna().groupby("location"):
        wide_pdf = site_pdf.pivot(
            index=["time", "pv_measurement"], columns="model_name"
        )["prediction"]
        wide_pdf = wide_pdf.replace(np.inf, np.nan).dropna().sort_index(axis=1)
        if wide_pdf.empty:
            continue
        predictions, actuals = (
            wide_pdf.to_numpy(),
            wide_pdf.index.get_level_values(1).to_numpy(),
        )
        members, picks = range(predictions.shape[1]), []

        def compute_mae(ensemble: list[int]) -> float:
            return np.abs(predictions[:, ensemble].mean(axis=1) - actuals).mean()

        for _ in range(rounds):
            picks.append(
                argmin_with_tolerance(
                    [compute_mae([*picks, member]) for member in members]
                )
            )
        best_ensemble = picks[
            : 1
            + argmin_with_tolerance(
                [compute_mae(picks[: end + 1]) for end in range(rounds)]
            )
        ]
        columns = {
            "location": site,
            "model_name": wide_pdf.columns,
            "time_count": len(wide_pdf),
            "picks": [best_ensemble.count(member) for member in members],
            "weight": [
                best_ensemble.count(member) / len(best_ensemble) for member in members
            ],
            "member_mae": [compute_mae([member]) for member in members],
            "ensemble_mae": compute_mae(best_ensemble),
        }
        site_results.append(pd.DataFrame(columns))
    return pd.concat(site_results)


@pytest.fixture(scope="module")
def pairs() -> pd.DataFrame:
    rng = np.random.default_rng(8)
    errors_by_site = {
        "many": {f"m{n}": rng.normal(n % 5 - 2, 3, 30) for n in range(40)},
        "sevenths": {
            "high": np.full(30, 5.0),
            "low": np.full(30, -2.0),
            "wild": np.full(30, 99.0),
        },
        "twins": dict.fromkeys(["é", "a", "Z"], rng.normal(0, 1, 30)),
        "alone": {"only": rng.normal(0, 1, 30)},
        "patchy": {
            "a": np.resize([1, np.nan, 3], 30),
            "b": np.resize([-1, -2, np.inf, 0], 30),
        },
        "apart": {
            "even": np.resize([1, np.nan], 30),
            "odd": np.resize([np.nan, 1], 30),
        },
    }
    targets = pd.DataFrame(
        {"time": np.arange(30), "pv_measurement": rng.uniform(0, 900, 30)}
    )
    return pd.concat(
        targets.assign(
            location=site,
            model_name=name,
            prediction=targets["pv_measurement"] + errors,
        )
        for site, errors_by_model in errors_by_site.items()
        for name, errors in errors_by_model.items()
    )


@pytest.mark.parametrize(("row_limit", "rounds"), [(1000, 100), (1000, 1), (20, 8)])
def test_selection_matches_reference_implementation(
    spark, pairs, limit_site_rows, row_limit, rounds
):
    limit_site_rows(row_limit)
    pairs_df = spark.createDataFrame(pairs).replace(np.nan, None)
    result = select_ensembles(pairs_df, rounds=rounds)
    expected = compute_reference_selection(pairs, rounds)
    result = as_pandas(result)[expected.columns]
    assert_same_rows(result, expected)
    assert (result["ensemble_mae"] <= result["member_mae"] + 1e-8).all()
    picks = result.set_index(["location", "model_name"])["picks"].sort_index()
    assert picks["twins"].to_dict() == {"Z": 1, "a": 0, "é": 0} and "apart" not in picks
    if rounds > 1:
        assert picks["sevenths"].to_dict() == {"high": 2, "low": 5, "wild": 0}


def test_ensemble_selection_job_matches_reference_on_input_forecasts(spark, fleet_dir):
    expected = compute_reference_selection(
        as_pandas(run_sql(fleet_dir, accuracy_sql.FORECAST_PAIRS)), 100
    )
    assert_same_rows(accuracy.ensemble_selection(spark, fleet_dir), expected)


def test_empty_input_returns_empty_result(spark, pairs):
    assert select_ensembles(spark.createDataFrame(pairs).limit(0)).isEmpty()
