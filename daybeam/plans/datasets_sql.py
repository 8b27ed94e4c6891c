"""DuckDB reference queries for the training set, test set and model matrix jobs."""

from daybeam.operators.datasets import UNINFORMATIVE_FEATURES
from daybeam.operators.resample import EXTREME_FEATURES
from daybeam.operators.series import ROLLING_FEATURES
from daybeam.plans.weather_sql import (
    ALL_WEATHER,
    EIGHT_INTERACTIONS,
    FEATURE_LIST,
    HOURLY_SLOTS,
    HOURLY_STATS,
    IS_NOT_NAN,
    MEAN_EXPRS,
    ROLLING_MEAN_EXPRS,
    SIX_INTERACTIONS,
    format_for_each,
)
from daybeam.schema import WEATHER_FEATURES

_EXTREME_COLUMNS = [
    f"{name}_{stat}" for name in EXTREME_FEATURES for stat in ("min", "max")
]
_ROLLING_COLUMNS = [f"{name}_rolling_avg_24" for name in ROLLING_FEATURES]
_DROPPED_COLUMNS = ", ".join(UNINFORMATIVE_FEATURES)
_FRACTIONAL_HOUR = "(hour(time) + minute(time) / 60 + second(time) / 3600)"
_ENGINEERED_FEATURES = f"""
    sin(2 * pi() * {_FRACTIONAL_HOUR} / 24) AS sine_encoded,
    cos(2 * pi() * {_FRACTIONAL_HOUR} / 24) AS cosine_encoded,
    0::DOUBLE AS sine_encoded_month, 1::DOUBLE AS cosine_encoded_month, {EIGHT_INTERACTIONS}"""
_FEATURE_COLUMNS = [
    *(name for name in WEATHER_FEATURES if name not in UNINFORMATIVE_FEATURES),
    *_ROLLING_COLUMNS,
    *"sine_encoded cosine_encoded sine_encoded_month cosine_encoded_month".split(),
    *"sun_rad_1 sun_rad_2 sun_wind_2 temp_sun rad_day_1 mult_coulds ratio_rad1 temp_rad_1".split(),
]
_INSTANT_WEATHER = (
    f"SELECT location, source, time, {MEAN_EXPRS} FROM ({ALL_WEATHER}) GROUP BY 1, 2, 3"
)

METER_READINGS = f"""
SELECT location, time, avg(pv_measurement) AS pv_measurement
FROM train_targets WHERE {IS_NOT_NAN.format("pv_measurement")} GROUP BY 1, 2"""

PARSED_KEYS = """
SELECT id, location, if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = raw_time, parsed, NULL) AS time,
       raw_time
FROM (SELECT id, location, time AS raw_time, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS parsed
      FROM test_keys)"""


def _join_targets(weather_query: str, join_type: str = "JOIN") -> str:
    return f"""
    SELECT location, time, (source = 'estimated')::INT AS estimated_flag, pv_measurement,
           w.* EXCLUDE (location, source, time)
    FROM ({weather_query}) w {join_type} ({METER_READINGS}) USING (location, time) WHERE source <> 'test'"""


def _join_request_keys(weather_query: str) -> str:
    return f"""
    SELECT id, location, time, 1 AS estimated_flag, w.* EXCLUDE (location, source, time)
    FROM (SELECT * FROM ({PARSED_KEYS}) WHERE location IS NOT NULL AND time IS NOT NULL)
    LEFT JOIN (SELECT * FROM ({weather_query}) WHERE source = 'test') w USING (location, time)"""


def _add_rolling_means_and_backfill(
    query: str, order_by: str, fill_cols: list[str]
) -> str:
    backfill_exprs = format_for_each(
        "first_value({0} IGNORE NULLS) OVER ahead AS {0}",
        [*fill_cols, *_ROLLING_COLUMNS],
    )
    return f"""
    SELECT * REPLACE ({backfill_exprs})
    FROM (SELECT *, {ROLLING_MEAN_EXPRS} FROM ({query})
          WINDOW last_24 AS (PARTITION BY location ORDER BY {order_by} ROWS 23 PRECEDING))
    WINDOW ahead AS (PARTITION BY location ORDER BY {order_by}
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def _flag_faulty_rows(query: str, fill_cols: list[str]) -> str:
    return f"""
    SELECT *, CASE
        WHEN stddev_samp(pv_measurement) OVER last_24 < 0.01 THEN 'static'
        WHEN location = 'B' AND (pv_measurement > 100 AND diffuse_rad_w < 30
                                 OR pv_measurement > 200 AND diffuse_rad_w < 40) THEN 'implausible'
        ELSE 'kept' END AS verdict
    FROM ({_add_rolling_means_and_backfill(query, "time, estimated_flag", fill_cols)})
    WINDOW last_24 AS (PARTITION BY location ORDER BY time, estimated_flag ROWS 23 PRECEDING)"""


def _drop_extreme_columns(query: str) -> str:
    return f"SELECT * EXCLUDE ({', '.join(_EXTREME_COLUMNS)}) FROM ({query})"


FLAGGED_HOURLY_ROWS = _flag_faulty_rows(
    _join_targets(HOURLY_STATS), [*WEATHER_FEATURES, *_EXTREME_COLUMNS]
)

TRAIN_SET_JOINED = _drop_extreme_columns(_join_targets(HOURLY_STATS))

TRAIN_SET_STATS = (
    f"SELECT * EXCLUDE (verdict) FROM ({FLAGGED_HOURLY_ROWS}) WHERE verdict = 'kept'"
)

TRAIN_SET_MEAN = _drop_extreme_columns(TRAIN_SET_STATS)

TRAIN_SET_SLOTS = _join_targets(HOURLY_SLOTS)

TRAIN_SET_FEATURED = f"SELECT * EXCLUDE ({_DROPPED_COLUMNS}), {_ENGINEERED_FEATURES} FROM ({TRAIN_SET_MEAN})"

TRAIN_SET_INTERPOLATED = f"""
WITH placed AS (
    SELECT *, date_trunc('hour', time) AS hour,
           row_number() OVER (PARTITION BY location, hour ORDER BY estimated_flag, time) AS x
    FROM ({_join_targets(_INSTANT_WEATHER, "LEFT JOIN")})),
neighbours AS (
    SELECT *,
           last_value(pv_measurement IGNORE NULLS) OVER behind AS y0,
           max(x) FILTER (pv_measurement IS NOT NULL) OVER behind AS x0,
           last_value(pv_measurement IGNORE NULLS) OVER ahead AS y1,
           min(x) FILTER (pv_measurement IS NOT NULL) OVER ahead AS x1
    FROM placed
    WINDOW behind AS (PARTITION BY location, hour ORDER BY x),
           ahead AS (PARTITION BY location, hour ORDER BY x DESC))
SELECT location, time, estimated_flag,
       coalesce(y0 + (y1 - y0) * (x - x0) / nullif(x1 - x0, 0), y0) AS pv_measurement, {FEATURE_LIST}
FROM neighbours"""

TRAIN_SET_INTERPOLATED_CLEAN = f"""
SELECT * EXCLUDE (verdict)
FROM ({_flag_faulty_rows(TRAIN_SET_INTERPOLATED, ["pv_measurement", *WEATHER_FEATURES])})
WHERE verdict = 'kept'"""

FOLD_ASSIGNMENT = f"""
SELECT location, time, estimated_flag, row_number() OVER history - 1 AS row_index,
       (ntile(5) OVER history - 1)::INT AS fold
FROM ({TRAIN_SET_MEAN}) WINDOW history AS (PARTITION BY location ORDER BY time, estimated_flag)"""

TEST_SET_STATS = _add_rolling_means_and_backfill(
    _join_request_keys(HOURLY_STATS), "time, id", [*WEATHER_FEATURES, *_EXTREME_COLUMNS]
)

TEST_SET_MEAN = _drop_extreme_columns(TEST_SET_STATS)

TEST_SET_SLOTS = _join_request_keys(HOURLY_SLOTS)

TEST_SET_INSTANT = _join_request_keys(_INSTANT_WEATHER)

TRAINING_VALUES = f"""
SELECT location, pv_measurement, feature, value
FROM (SELECT * REPLACE (estimated_flag::DOUBLE AS estimated_flag) FROM ({TRAIN_SET_FEATURED}))
UNPIVOT INCLUDE NULLS (value FOR feature IN (estimated_flag, {", ".join(_FEATURE_COLUMNS)}))"""

SCALING_STATISTICS = f"""
SELECT location, feature, count(value) AS value_count, count(*) - count(value) AS null_count,
       any_value(middle) AS median, avg(filled) AS mean,
       if(stddev_pop(filled) < 1e-9, 1, stddev_pop(filled)) AS scale
FROM (SELECT *, median(value) OVER (PARTITION BY location, feature) AS middle,
             coalesce(value, middle) AS filled
      FROM ({TRAINING_VALUES}))
GROUP BY 1, 2"""

_TRAIN_TEST_UNION = f"""
SELECT location, 'train' AS split, NULL::BIGINT AS id, * EXCLUDE (location) FROM ({TRAIN_SET_MEAN})
UNION ALL BY NAME
SELECT 'test' AS split, * FROM ({TEST_SET_MEAN})"""

_SCALING_TEMPLATE = (
    "(coalesce({0}, fit['{0}'].median) - fit['{0}'].mean) / fit['{0}'].scale AS {0}"
)

MODEL_MATRIX_SCALED = f"""
SELECT location, split, id, time, estimated_flag, pv_measurement,
       {_SCALING_TEMPLATE.format("estimated_flag")}_scaled, {format_for_each(_SCALING_TEMPLATE, _FEATURE_COLUMNS)}
FROM (SELECT *, {_ENGINEERED_FEATURES} FROM ({_TRAIN_TEST_UNION}))
LEFT JOIN (SELECT location, map(list(feature), list(struct_pack(median, mean, scale))) AS fit
           FROM ({SCALING_STATISTICS}) GROUP BY 1) USING (location)"""

_CALENDAR_FEATURE_COLUMNS = [
    name
    for name in _FEATURE_COLUMNS
    if "encoded" not in name and name not in ("ratio_rad1", "temp_rad_1")
]

MODEL_MATRIX_CALENDAR = f"""
SELECT * REPLACE ({format_for_each("coalesce({0}, 0) AS {0}", _CALENDAR_FEATURE_COLUMNS)})
FROM (SELECT * EXCLUDE ({_DROPPED_COLUMNS}), month(time)::INT AS month, hour(time)::INT AS hour,
             {SIX_INTERACTIONS}
      FROM ({_TRAIN_TEST_UNION}))"""
