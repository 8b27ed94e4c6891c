from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from daybeam import cli
from daybeam.plans import datasets, submissions, training_quality
from daybeam.schema import ESTIMATED_WEATHER, KEYS, OBSERVED_WEATHER, TARGETS, TEMPLATE
from daybeam.sources.submission import write_submission
from daybeam.sources.tables import InputError
from tests.compare import as_pandas, assert_same_rows
from tests.fleet import write_tables

FOLDER_OF_SITE = {
    "A": "A",
    "a": "007",
    "007": "Hall 7+8, 50% [øst] (new) ",
    "brand new": "New",
}


def test_issue_times_are_optional_and_extra_features_pass_through(
    spark, fleet, tmp_path
):
    tables = {
        **fleet,
        ESTIMATED_WEATHER: fleet[ESTIMATED_WEATHER].drop(columns="date_calc"),
    }
    tables[OBSERVED_WEATHER] = fleet[OBSERVED_WEATHER].assign(**{"pm2.5:ugm3": 1.0})
    train_pdf = as_pandas(
        datasets.train_set_featured(spark, write_tables(tmp_path, tables))
    )
    assert (train_pdf.query("estimated_flag == 0")["pm2.5:ugm3"] == 1).all()


def test_strict_input_check_reports_missing_tables(spark, fleet_dir):
    with pytest.raises(
        InputError, match="'brand new' lacks train_targets, weather_estimated"
    ):
        training_quality.input_check(spark, fleet_dir, strict=True)


def test_writes_single_submission_file_from_multiple_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(99, -1, -1, 5).selectExpr("id", "nullif(id / 2, 1) AS prediction")
    assert_same_rows(write_submission(df, str(tmp_path), "Whole", one_file=True), df)
    [csv_path] = tmp_path.glob("submissions/[0-9]*")
    expected_lines = [
        f"{row_id},{'' if row_id == 2 else row_id / 2}" for row_id in range(100)
    ]
    assert csv_path.read_text().splitlines() == ["id,prediction", *expected_lines]


def test_submissions_are_named_by_timestamp_and_run_and_never_overwritten(
    spark, fleet_dir, tmp_path
):
    for _ in range(2):
        result = submissions.submission_write(
            spark, fleet_dir, str(tmp_path), "My First Run"
        )
    output_dirs = sorted((tmp_path / "submissions").iterdir())
    assert len(output_dirs) == 2
    assert re.fullmatch(
        r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d-my-first-run\.csv", output_dirs[1].name
    )
    [part_file] = output_dirs[1].glob("part-*.csv")
    assert part_file.read_text().startswith("id,prediction\n")
    assert_same_rows(result, pd.read_csv(part_file))


def test_cli_runs_job_with_parameters(spark, tiny_dir, tmp_path):
    cli.main(["fold_assignment", tiny_dir, "folds=3", "--save", f"{tmp_path}/folds"])
    assert set(pd.read_parquet(tmp_path / "folds")["fold"]) == {0, 1, 2}


def test_cli_overrides_fields_of_default_config(spark, tiny_dir, tmp_path):
    rules = 'rules={"dark_limits": [[0, 1000]], "dark_sites": ["C"]}'
    cli.main(["implausible_production", tiny_dir, rules, "--save", f"{tmp_path}/dark"])
    assert set(pd.read_parquet(tmp_path / "dark").query("removed")["location"]) == {"C"}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["hourly_mean", "/nowhere"], "weather_observed: no data"),
        (["fold_assignment", "/nowhere", "fold=3"], "this job has: folds"),
        (["score_stored_models", "/nowhere"], "output_dir"),
        (
            ["stack_holdout", "/nowhere", 'bases=[{"name": "flat", "depth": 0}]'],
            "depth must be",
        ),
    ],
)
def test_cli_reports_invalid_arguments(spark, capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err
