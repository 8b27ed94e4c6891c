"""Reference DuckDB SQL for the weather jobs, run against views named after the input tables.

The queries favour clarity over scalability; tests compare job output against their results.
"""

from collections.abc import Iterable

from daybeam.operators.resample import EXTREME_FEATURES, QUARTER_HOURS
from daybeam.operators.series import ROLLING_FEATURES
from daybeam.schema import WEATHER_FEATURES


def format_for_each(
    template: str, names: Iterable = WEATHER_FEATURES, separator: str = ", "
) -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


FEATURE_LIST = format_for_each("{0}")
MEAN_EXPRS = format_for_each("avg({0}) AS {0}")
MIN_MAX_EXPRS = format_for_each(
    "min({0}) AS {0}_min, max({0}) AS {0}_max", EXTREME_FEATURES
)
ROLLING_MEAN_EXPRS = format_for_each(
    "CASE WHEN count({0}) OVER last_24 = 24 THEN avg({0}) OVER last_24 END AS {0}_rolling_avg_24",
    ROLLING_FEATURES,
)
SIX_INTERACTIONS = """
    sun_azimuth_d * direct_rad_w / 1e6 AS sun_rad_1,
    sun_elevation_d * direct_rad_w / 1e6 AS sun_rad_2,
    wind_speed_10m_ms * diffuse_rad_w / 1000 AS sun_wind_2,
    t_1000hpa_k * sun_azimuth_d / 1000 AS temp_sun,
    is_day_idx * diffuse_rad_w / 1000 AS rad_day_1,
    clear_sky_rad_w * cloud_base_agl_m / 1e5 AS mult_coulds"""
EIGHT_INTERACTIONS = f"""{SIX_INTERACTIONS},
    direct_rad_w / nullif(diffuse_rad_w, 0) AS ratio_rad1,
    t_1000hpa_k * direct_rad_w / 1000 AS temp_rad_1"""

# DuckDB can optimise isnan() away based on Parquet statistics, which exclude NaN.
IS_NOT_NAN = "{0}::VARCHAR NOT LIKE '%nan'"
_NAN_TO_NULL_EXPRS = format_for_each(f"CASE WHEN {IS_NOT_NAN} THEN {{0}} END AS {{0}}")

ALL_WEATHER = f"""
SELECT location, 'observed' AS source, 0 AS estimated_flag, date_forecast AS time,
       NULL::TIMESTAMP AS date_calc, {_NAN_TO_NULL_EXPRS}
FROM weather_observed
UNION ALL
SELECT location, 'estimated', 1, date_forecast, date_calc, {_NAN_TO_NULL_EXPRS} FROM weather_estimated
UNION ALL
SELECT location, 'test', 1, date_forecast, date_calc, {_NAN_TO_NULL_EXPRS} FROM weather_test"""

OBSERVED_WEATHER = f"""
SELECT location, time, {FEATURE_LIST} FROM ({ALL_WEATHER}) WHERE source = 'observed'"""

HOURLY_SUMMARY = f"""
SELECT location, source, date_trunc('hour', time) AS time, count(*) AS row_count,
       {MEAN_EXPRS}, {MIN_MAX_EXPRS}
FROM ({ALL_WEATHER}) GROUP BY 1, 2, 3"""

HOURLY_MEAN = (
    f"SELECT location, source, time, row_count, {FEATURE_LIST} FROM ({HOURLY_SUMMARY})"
)

HOURLY_STATS = f"SELECT * EXCLUDE (row_count) FROM ({HOURLY_SUMMARY})"

_SLOT_MEAN_EXPRS = ", ".join(
    format_for_each(
        f"avg(if(minute(w.time) = {minute}, {{0}}, NULL)) AS {{0}}_{minute}"
    )
    for minute in QUARTER_HOURS
)

HOURLY_SLOTS = f"""
SELECT location, source, date_trunc('hour', w.time) AS time, {_SLOT_MEAN_EXPRS}
FROM ({ALL_WEATHER}) w WHERE minute(w.time) IN {QUARTER_HOURS}
GROUP BY 1, 2, 3 HAVING count(DISTINCT minute(w.time)) = 4"""

DAY_AHEAD_WEATHER = f"""
SELECT location, source, date_trunc('hour', time) AS time, max(date_calc) AS date_calc,
       count(*) AS row_count, {MEAN_EXPRS}
FROM (SELECT * FROM ({ALL_WEATHER}) WHERE date_calc < date_trunc('day', time)
      QUALIFY date_calc = max(date_calc) OVER (PARTITION BY location, source, time))
GROUP BY 1, 2, 3"""

ROLLING_WEATHER_MEANS = f"""
SELECT location, time, {format_for_each("{0}", ROLLING_FEATURES)}, {ROLLING_MEAN_EXPRS}
FROM (SELECT location, time, {MEAN_EXPRS} FROM ({OBSERVED_WEATHER}) GROUP BY 1, 2)
WINDOW last_24 AS (PARTITION BY location ORDER BY time ROWS 23 PRECEDING)"""

BACKFILLED_WEATHER = f"""
WITH raw AS ({OBSERVED_WEATHER}),
upcoming AS (
    SELECT location, time, {format_for_each("first_value({0} IGNORE NULLS) OVER ahead AS {0}")}
    FROM (SELECT location, time, {MEAN_EXPRS} FROM raw GROUP BY 1, 2)
    WINDOW ahead AS (PARTITION BY location ORDER BY time
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT location, time, {format_for_each("coalesce(raw.{0}, upcoming.{0}) AS {0}")},
       {format_for_each("(raw.{0} IS NULL AND upcoming.{0} IS NOT NULL)::INT", separator=" + ")}
       AS filled_count
FROM raw JOIN upcoming USING (location, time)"""

HUMIDITY_SERIES = f"""
SELECT location, source, time, absolute_humidity_2m_gm3 AS value FROM ({ALL_WEATHER})"""

TIME_ENCODINGS = """
SELECT location, time, month(time)::INT AS month, hour(time)::INT AS hour,
       sin(2 * pi() * fraction) AS sine_encoded, cos(2 * pi() * fraction) AS cosine_encoded,
       0::DOUBLE AS sine_encoded_month, 1::DOUBLE AS cosine_encoded_month,
       sin(2 * pi() * month(time) / 12) AS sine_month_12,
       cos(2 * pi() * month(time) / 12) AS cosine_month_12
FROM (SELECT DISTINCT location, date_forecast AS time,
             (hour(time) + minute(time) / 60 + second(time) / 3600) / 24 AS fraction
      FROM weather_observed)"""

INTERACTION_FEATURES = (
    f"SELECT location, source, time, {EIGHT_INTERACTIONS} FROM ({ALL_WEATHER})"
)
