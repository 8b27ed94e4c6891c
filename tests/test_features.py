from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from daybeam.functions.features import clip_predictions, cyclic_encodings, interactions
from daybeam.operators import datasets, resample
from daybeam.operators.stages import ColumnDropper, ConstantFiller
from daybeam.operators.summaries import compute_exact_median, compute_global_medians
from daybeam.plans import accuracy, accuracy_sql, weather, weather_quality, weather_sql
from daybeam.plans.datasets import (
    load_scaler,
    preprocess_fit,
    train_set_featured,
    train_set_joined,
)
from daybeam.schema import REQUEST_TABLES, TRAINING_TABLES
from daybeam.sources.tables import read_tables
from tests.compare import as_pandas, assert_same_rows, run_sql


@pytest.fixture
def quarter_hours(spark):
    times = [(1, 0), (1, 15), (1, 15), (1, 30), (1, 45), (2, 0), (2, 15), (2, 30)]
    rows = [
        ("A", datetime(2025, 1, 1, *time), n, "text") for n, time in enumerate(times)
    ]
    schema = "location string, time timestamp_ntz, `a.b:W` int, note string"
    return spark.createDataFrame(rows, schema)


def test_hourly_means_include_numeric_columns_and_drop_strings(quarter_hours):
    means = resample.average_by_hour(quarter_hours).orderBy("time")
    assert means.columns == ["location", "time", "a.b:W"]
    assert [row[2] for row in means.collect()] == [2.0, 6.0]


def test_slot_pivot_averages_duplicates_and_drops_incomplete_hours(quarter_hours):
    assert resample.get_distinct_minutes(quarter_hours) == [0, 15, 30, 45]
    [row] = (
        resample.pivot_hourly_slots(quarter_hours).drop("location", "time").collect()
    )
    assert row.asDict() == {"a.b:W_0": 0, "a.b:W_15": 1.5, "a.b:W_30": 3, "a.b:W_45": 4}


def test_feature_series_are_sorted_by_time(spark, fleet_dir):
    series = as_pandas(weather.feature_series(spark, fleet_dir, "direct_rad_w"))
    assert series.groupby(["location", "source"])["time"].is_monotonic_increasing.all()


def test_division_by_zero_returns_null(spark):
    df = spark.createDataFrame(
        [(1, 0), (0, 0), (4, 2)], "direct_rad_w int, diffuse_rad_w int"
    )
    ratios = df.select(*interactions(["ratio_rad1"]).values())
    assert [row[0] for row in ratios.collect()] == [None, None, 2]


def test_month_encoding_is_constant_unless_given_a_yearly_period(spark):
    march_df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-01 06:00:00' AS time")
    assert march_df.withColumns(cyclic_encodings()).first()[3:] == (0, 1)
    assert march_df.withColumns(cyclic_encodings(12)).first()[1:] == pytest.approx(
        (1, 0, 1, 0)
    )


def test_clip_predictions_zeroes_values_below_threshold(spark):
    df = spark.createDataFrame([(0.05,), (0.1,), (-3.0,), (None,)], "prediction double")
    assert [row[0] for row in df.select(clip_predictions()).collect()] == [
        0,
        0.1,
        0,
        None,
    ]


def test_column_dropper_allows_duplicates_and_rejects_unknown_columns(quarter_hours):
    dropper = ColumnDropper(["note", "a.b:W", "note"])
    assert dropper.transform(quarter_hours).columns == ["location", "time"]
    with pytest.raises(ValueError, match="nothing"):
        ColumnDropper(["nothing"]).transform(quarter_hours)


def test_constant_filler_skips_label_and_id_columns(spark):
    df = spark.createDataFrame(
        [(None,) * 3], "id long, pv_measurement double, `a.b` double"
    )
    assert tuple(ConstantFiller().transform(df).first()) == (None, None, 0)


def test_median_is_exact_for_groups_larger_than_sketch_size(spark):
    rng = np.random.default_rng(2)
    groups = {"even": rng.lognormal(size=200_000), "odd": rng.normal(size=60_001)}
    groups |= {"split": np.repeat([0.0, 8.0], 20_000), "pair": np.array([1.0, 2.0])}
    pdf = pd.concat(
        pd.DataFrame({"key": key, "x": values}) for key, values in groups.items()
    )
    medians = compute_exact_median(
        spark.createDataFrame(pdf).repartition(7), ["key"], "x"
    )
    assert dict(medians.collect()) == {
        key: np.median(values) for key, values in groups.items()
    }


def test_saved_scaler_standardises_rows_after_loading(spark, tiny_dir, tmp_path):
    preprocess_fit(spark, tiny_dir, str(tmp_path))
    scaled_df = load_scaler(spark, str(tmp_path)).transform(
        train_set_featured(spark, tiny_dir)
    )
    radiation = as_pandas(scaled_df).query("location == 'A'")["direct_rad_w"]
    assert (radiation.mean(), radiation.std(ddof=0)) == pytest.approx((0, 1))


@pytest.mark.parametrize(
    ("recipe", "inputs"),
    [
        (datasets.FEATURED, 37),
        (datasets.FEATURED_STATS, 53),
        (datasets.CALENDAR, 33),
        (datasets.SLOTS, 121),
        (replace(datasets.MEAN, rolling=()), 31),
        (replace(datasets.FEATURED, resampling="instant", cleaning=None), 37),
    ],
)
def test_recipe_produces_same_features_for_training_and_request_sets(
    spark, tiny_dir, recipe, inputs
):
    tables = read_tables(spark, tiny_dir, *TRAINING_TABLES, *REQUEST_TABLES)
    train_columns = datasets.get_feature_columns(datasets.training_set(tables, recipe))
    assert train_columns == datasets.get_feature_columns(
        datasets.request_set(tables, recipe)
    )
    assert len(train_columns) == inputs


def test_features_and_label_rejoin_on_row_key(spark, tiny_dir):
    train_df = train_set_joined(spark, tiny_dir)
    features_df, label_df = datasets.split_features_and_label(train_df)
    assert "pv_measurement" not in features_df.columns
    assert_same_rows(label_df.join(features_df, list(datasets.ROW_KEY)), train_df)


def assert_valid_quantiles(result: pd.DataFrame, values: pd.Series, count: str) -> None:
    groups = values.groupby(level=values.index.names)
    assert len(result) == groups.ngroups
    for key, row in result.set_index(values.index.names).iterrows():
        non_null = groups.get_group(key).dropna().to_numpy()
        assert row[count] == len(non_null)
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            if len(non_null):
                assert row[name] in non_null
                assert (non_null < row[name]).mean() <= quantile + 0.01
                assert (non_null <= row[name]).mean() >= quantile - 0.01
            else:
                assert np.isnan(row[name])


def test_feature_quantile_rank_error_is_within_one_percent(spark, fleet_dir):
    observed = as_pandas(run_sql(fleet_dir, weather_sql.OBSERVED_WEATHER)).drop(
        columns="time"
    )
    values = observed.melt("location", var_name="feature").set_index(
        ["location", "feature"]
    )
    result = as_pandas(weather_quality.approx_feature_quantiles(spark, fleet_dir))
    assert_valid_quantiles(result, values["value"], "value_count")


def test_error_quantile_rank_error_is_within_one_percent(spark, fleet_dir):
    pairs = as_pandas(run_sql(fleet_dir, accuracy_sql.FORECAST_PAIRS))
    errors = pairs.assign(hour=pairs["time"].dt.hour).set_index(
        ["model_name", "location", "hour"]
    )
    result = as_pandas(accuracy.approx_error_quantiles(spark, fleet_dir))
    assert_valid_quantiles(result, errors["miss"], "pair_count")


def test_global_medians_are_exact_across_distributions(spark):
    noise = np.random.default_rng(0).normal(size=1000).astype(np.float32).astype(float)
    columns = {
        "spread": noise,
        "odd_count": np.append(-np.abs(noise[1:]), np.nan),
        "mostly_zero": noise * (noise > 1),
        "far_apart": np.repeat([-4.0, 1000.0], 500),
        "empty": np.nan,
    }
    pdf = pd.DataFrame(columns)
    df = spark.createDataFrame(pdf).replace(np.nan, None).repartition(3)
    assert (
        compute_global_medians(df, list(columns))
        == pdf.drop(columns="empty").median().to_dict()
    )
