"""Test reports on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pytest import approx

from daybeam.plans import (
    accuracy,
    submissions,
    training_quality,
    weather,
    weather_quality,
)
from daybeam.schema import (
    ESTIMATED_WEATHER,
    FORECASTS,
    KEYS,
    OBSERVED_WEATHER,
    TARGETS,
    TEMPLATE,
    TEST_WEATHER,
)
from tests.fleet import write_tables

RADIATION_COL = "diffuse_rad_w"
COLUMNS = {
    OBSERVED_WEATHER: ["location", "date_forecast", RADIATION_COL],
    ESTIMATED_WEATHER: ["location", "date_calc", "date_forecast", RADIATION_COL],
    TEST_WEATHER: ["location", "date_calc", "date_forecast", RADIATION_COL],
    TARGETS: ["location", "time", "pv_measurement"],
    FORECASTS: ["location", "model_name", "time", "prediction"],
    KEYS: ["id", "location", "time"],
    TEMPLATE: ["id", "prediction"],
}


def at(hours: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=hours)


@pytest.fixture
def given(fleet, tmp_path):
    """Return a writer for input tables. Omitted columns are null and omitted tables are empty."""

    def write_inputs(rows_by_table: dict[str, list[tuple]]) -> str:
        tables = {
            name: pd.DataFrame(rows_by_table.get(name, []), columns=COLUMNS[name])
            .reindex(columns=reference_pdf.columns)
            .astype(reference_pdf.dtypes)
            for name, reference_pdf in fleet.items()
        }
        return write_tables(tmp_path, tables)

    return write_inputs


def collect_sorted(df, *columns: str) -> list[tuple]:
    if "feature" in df.columns:
        df = df.where(df["feature"] == RADIATION_COL)
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def test_backfill_uses_mean_at_next_timestamp_with_non_null_value(spark, given):
    values = [(0, 1), (1, None), (500, 2), (500, 6), (500, None), (501, None)]
    rows = [("A", at(hour), value) for hour, value in values] + [("B", at(600), 9)]
    result = weather.backfill_weather(spark, given({OBSERVED_WEATHER: rows})).where(
        "location = 'A'"
    )
    filled = [
        row[1:] for row in collect_sorted(result, "time", RADIATION_COL, "filled_count")
    ]
    assert filled == [(1, 0), (4, 1), (2, 0), (4, 1), (6, 0), (None, 0)]


def test_cleaning_funnel_attributes_dropped_rows_to_first_failing_step(spark, given):
    # Hour 1 repeats hour 0, hours 0 to 2 have high output at low irradiance, and hour 4.5 is not hour-aligned.
    readings = [(0, 150), (1, 150), (2, 300), (3, 50), (4.5, 60)]
    tables = {
        OBSERVED_WEATHER: [
            (site, at(hour), 10) for site in "AB" for hour in (0, 0.25, 1, 2, 3, 4)
        ],
        TARGETS: [
            (site, at(hour), value) for site in "ABC" for hour, value in readings
        ],
    }
    result = training_quality.cleaning_funnel(spark, given(tables))
    expected = [("A", 5, 1, 1, 0, 3), ("B", 5, 1, 1, 2, 1), ("C", 0, 0, 0, 0, 0)]
    assert collect_sorted(result, *result.columns) == expected


def test_static_stretch_starts_at_first_constant_window_and_spans_gaps(spark, given):
    readings = [
        (0, 0),
        (1, 0),
        (90, 0),
        (91, None),
        *((hour, 7) for hour in range(100, 126)),
    ]
    input_dir = given({TARGETS: [("A", at(hour), value) for hour, value in readings]})
    result = training_quality.static_stretches(spark, input_dir)
    expected = [("A", at(1), at(90), 2, 0, True), ("A", at(123), at(125), 3, 7, False)]
    assert collect_sorted(result, *result.columns) == expected


def test_weather_gaps_reports_missing_quarter_hours_between_records(spark, given):
    rows = [("A", at(hour), None) for hour in (0, 0, 0.6, 0.75, 48)]
    input_dir = given(
        {OBSERVED_WEATHER: rows, ESTIMATED_WEATHER: [("A", at(0), at(0.25), 1)]}
    )
    result = weather_quality.weather_gaps(spark, input_dir)
    assert collect_sorted(result, *result.columns[1:]) == [
        ("observed", at(0.25), at(0.25), 1),
        ("observed", at(1), at(47.75), 188),
    ]


def test_minute_slots_count_rows_and_distinct_hours(spark, given):
    rows = [("A", at(hour), None) for hour in (0, 0.01, 0.25, 24, 25.25, 26.5)]
    result = weather_quality.minute_slots(spark, given({OBSERVED_WEATHER: rows}))
    assert collect_sorted(result, *result.columns[2:]) == [
        (0, 3, 2, 0.5),
        (15, 2, 2, 0.5),
        (30, 1, 1, 0.25),
    ]


def test_day_ahead_weather_uses_latest_forecast_issued_before_midnight(spark, given):
    forecasts = [
        (at(6), 30, 1),
        (at(18), 30, 2),
        (at(18), 30, 4),
        (at(24), 30, 50),
        (None, 30, 60),
    ]
    forecasts += [
        (at(6), 30.25, 9),
        (at(6), 31, 5),
        (at(18), 31, None),
        (at(25), 32, 7),
    ]
    rows = [("A", issued_at, at(hour), value) for issued_at, hour, value in forecasts]
    result = weather.day_ahead_weather(spark, given({ESTIMATED_WEATHER: rows}))
    expected = [(at(30), at(18), 3, 5), (at(31), at(18), 1, None)]
    assert (
        collect_sorted(result, "time", "date_calc", "row_count", RADIATION_COL)
        == expected
    )


def test_drift_compares_hourly_means_in_units_of_training_stddev(spark, given):
    tables = {
        OBSERVED_WEATHER: [("A", at(0), 0), ("A", at(0.5), 4), ("B", at(0), 1)],
        ESTIMATED_WEATHER: [("A", at(0), at(1), 6)],
        TEST_WEATHER: [
            ("A", at(0), at(9 + n), value) for n, value in enumerate([1, 6, 23, None])
        ],
    }
    result = weather_quality.train_test_drift(spark, given(tables))
    assert collect_sorted(result, *result.columns[2:]) == [
        approx((2, 3, 4, 10, 3, 2 / 3))
    ]


def test_weather_errors_are_grouped_by_lead_time_in_calendar_days(spark, given):
    forecasts = [
        (at(23), 25, 12),
        (at(23), 25, 16),
        (at(1), 25, 8),
        (at(49), 25, 11),
        (None, 25, 99),
    ]
    tables = {
        OBSERVED_WEATHER: [("A", at(25), 9), ("A", at(25), 11)],
        ESTIMATED_WEATHER: [
            ("A", issued_at, at(hour), x)
            for issued_at, hour, x in [*forecasts, (at(1), 26, 5)]
        ],
    }
    result = weather_quality.weather_forecast_error(spark, given(tables))
    assert collect_sorted(result, *result.columns[2:]) == [(-1, 1, 1, 1), (1, 2, 1, 3)]


def test_feature_profile_includes_duplicates_and_uses_population_stddev(spark, given):
    values_by_site = {"A": [1, 1, 5, 5, None], "B": [2, 2], "C": [None]}
    rows = [
        (site, at(0), value)
        for site, values in values_by_site.items()
        for value in values
    ]
    result = weather_quality.feature_profile(spark, given({OBSERVED_WEATHER: rows}))
    assert collect_sorted(result, "location", *result.columns[3:]) == [
        ("A", 4, 1, 1, 5, 3, 2, False),
        ("B", 2, 0, 2, 2, 2, 0, True),
        ("C", 0, 1, None, None, None, None, True),
    ]


def test_correlation_uses_pearson_and_is_null_for_constant_feature(spark, given):
    radiation = {"A": [1, 2, 3, None], "C": [4, 4, 4, 4]}
    tables = {
        OBSERVED_WEATHER: [
            (site, at(n), x)
            for site, values in radiation.items()
            for n, x in enumerate(values)
        ],
        TARGETS: [
            (site, at(n), y)
            for site in radiation
            for n, y in enumerate([10, 30, 20, 70])
        ],
    }
    result = training_quality.feature_target_correlation(spark, given(tables))
    assert collect_sorted(result, "pair_count", "correlation") == [
        (3, approx(0.5)),
        (4, None),
    ]


def test_best_model_is_evaluated_on_hours_common_to_all_candidates(spark, given):
    predictions = {
        ("A", "even"): [12, 12, 500],
        ("A", "spiky"): [10, 13],
        ("A", "silent"): [None],
        ("B", "b"): [11],
        ("B", "Z"): [9],
        ("C", "only"): [7],
    }
    tables = {
        FORECASTS: [
            (*key, at(n), x)
            for key, values in predictions.items()
            for n, x in enumerate(values)
        ],
        TARGETS: [(site, at(hour), 10) for site in "ABC" for hour in range(3)],
    }
    result = accuracy.best_model_per_site(spark, given(tables))
    assert collect_sorted(result, *result.columns) == [
        ("A", "even", 2, 2, 4, 2, 4.5),
        ("B", "Z", 2, 1, 1, 1, 1),
        ("C", "only", 1, 1, 9, 3, None),
    ]


def test_error_by_month_and_hour_aggregates_across_years_and_reports_share_of_site_total(
    spark, given
):
    pairs = [(12, 13, 10), (12 + 365 * 24, 19, 20), (31 * 24, -12, 0)]
    tables = {
        FORECASTS: [("A", "m", at(hour), predicted) for hour, predicted, _ in pairs],
        TARGETS: [("A", at(hour), actual) for hour, _, actual in pairs],
    }
    result = accuracy.error_by_month_and_hour(spark, given(tables))
    expected = [(1, 12, 2, 2, 1, 15, 0.25), (2, 0, 1, 12, -12, 0, 0.75)]
    assert collect_sorted(result, *result.columns[2:]) == expected


def test_skill_is_relative_error_reduction_over_persistence_baseline(spark, given):
    pairs = [(0, 99, 10), (24, 19, 20), (48, 15, 14), (49, 99, 5)]
    tables = {
        FORECASTS: [("A", "m", at(hour), predicted) for hour, predicted, _ in pairs],
        TARGETS: [("A", at(hour), actual) for hour, _, actual in pairs],
    }
    result = accuracy.persistence_skill(spark, given(tables))
    assert collect_sorted(result, "pair_count", "mae", "persistence_mae", "skill") == [
        (2, 1, 8, 0.875)
    ]


def test_template_check_assigns_status_to_every_id(spark, given):
    tables = {
        FORECASTS: [("A", "irradiance", at(0), 5), ("A", "irradiance", at(1), 0.09)],
        KEYS: [
            (row_id, "A", str(at(hour)))
            for row_id, hour in ((1, 0), (2, 1), (3, 2), (4, 0))
        ],
        TEMPLATE: [(row_id, 0) for row_id in (1, 2, 3, 5)],
    }
    result = submissions.submission_template_check(spark, given(tables))
    assert collect_sorted(result, *result.columns) == [
        (1, 5, "ok"),
        (2, 0, "ok"),
        (3, None, "null_prediction"),
        (4, 5, "unexpected"),
        (5, None, "missing"),
    ]
