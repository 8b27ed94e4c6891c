"""Column names and the schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SITE = "location"
TIME = "time"
SOURCE = "source"
ESTIMATED_FLAG = "estimated_flag"
TARGET = "pv_measurement"
ISSUE_TIME = "date_calc"
VALID_TIME = "date_forecast"
ID = "id"
MODEL = "model_name"
PREDICTION = "prediction"
FEATURE = "feature"
FOLD_COL = "fold"
ROW_INDEX_COL = "row_index"
SITE_ROW_COUNT_COL = "site_rows"
LEARNER_COL = "learner"
HELD_OUT_COL = "held_out"
HISTORY_ROW_COUNT_COL = "history_rows"

# A standard deviation below this is treated as floating-point error in a constant series.
CONSTANT_TOLERANCE = 1e-9

# Feature columns required in every weather table. Extra columns are allowed.
WEATHER_FEATURES = (
    "absolute_humidity_2m_gm3",
    "air_density_2m_kgm3",
    "ceiling_height_agl_m",
    "clear_sky_energy_1h_j",
    "clear_sky_rad_w",
    "cloud_base_agl_m",
    "dew_or_rime_idx",
    "diffuse_rad_w",
    "diffuse_rad_1h_j",
    "direct_rad_w",
    "direct_rad_1h_j",
    "elevation_m",
    "fresh_snow_1h_cm",
    "fresh_snow_3h_cm",
    "fresh_snow_6h_cm",
    "is_day_idx",
    "is_in_shadow_idx",
    "precip_5min_mm",
    "prob_rime_p",
    "rain_water_kgm2",
    "snow_density_kgm3",
    "snow_drift_idx",
    "snow_water_kgm2",
    "sun_azimuth_d",
    "sun_elevation_d",
    "t_1000hpa_k",
    "total_cloud_cover_p",
    "visibility_m",
    "wind_speed_10m_ms",
    "wind_speed_w_1000hpa_ms",
)

OBSERVED_WEATHER = "weather_observed"
ESTIMATED_WEATHER = "weather_estimated"
TEST_WEATHER = "weather_test"
TARGETS = "train_targets"
FORECASTS = "baseline_forecasts"
KEYS = "test_keys"
TEMPLATE = "submission_template"

WEATHER_SOURCES = {
    OBSERVED_WEATHER: "observed",
    ESTIMATED_WEATHER: "estimated",
    TEST_WEATHER: "test",
}
TRAINING_TABLES = (OBSERVED_WEATHER, ESTIMATED_WEATHER, TARGETS)
REQUEST_TABLES = (TEST_WEATHER, KEYS)


def _build_schema(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_TEXT = StringType()
_MOMENT = TimestampNTZType()
_NUMBER = DoubleType()
_WHOLE = LongType()
_WEATHER_FEATURE_TYPES = dict.fromkeys(WEATHER_FEATURES, _NUMBER)
_FORECAST_WEATHER_SCHEMA = _build_schema(
    {SITE: _TEXT, ISSUE_TIME: _MOMENT, VALID_TIME: _MOMENT, **_WEATHER_FEATURE_TYPES}
)

TABLE_SCHEMAS = {
    OBSERVED_WEATHER: _build_schema(
        {SITE: _TEXT, VALID_TIME: _MOMENT, **_WEATHER_FEATURE_TYPES}
    ),
    ESTIMATED_WEATHER: _FORECAST_WEATHER_SCHEMA,
    TEST_WEATHER: _FORECAST_WEATHER_SCHEMA,
    TARGETS: _build_schema({SITE: _TEXT, TIME: _MOMENT, TARGET: _NUMBER}),
    FORECASTS: _build_schema(
        {SITE: _TEXT, TIME: _MOMENT, MODEL: _TEXT, PREDICTION: _NUMBER}
    ),
    KEYS: _build_schema({ID: _WHOLE, TIME: _TEXT, SITE: _TEXT}),
    TEMPLATE: _build_schema({ID: _WHOLE}),
}
