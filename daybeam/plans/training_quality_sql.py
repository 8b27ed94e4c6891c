"""DuckDB SQL reference queries for the training data quality reports."""

from daybeam.plans.datasets_sql import (
    FLAGGED_HOURLY_ROWS,
    METER_READINGS,
    PARSED_KEYS,
    TRAIN_SET_JOINED,
    TRAINING_VALUES,
)
from daybeam.plans.weather_sql import HOURLY_MEAN

INPUT_CHECK = """
SELECT location,
       count(*) FILTER (name = 'weather_observed') AS observed_rows,
       count(*) FILTER (name = 'weather_estimated') AS estimated_rows,
       count(*) FILTER (name = 'train_targets') AS target_rows,
       count(*) FILTER (name = 'weather_test') AS test_rows,
       count(*) FILTER (name = 'test_keys') AS key_rows,
       list_where(
           ['test_keys', 'train_targets', 'weather_estimated', 'weather_observed', 'weather_test'],
           [key_rows = 0, target_rows = 0, estimated_rows = 0, observed_rows = 0, test_rows = 0]
       ) AS missing,
       len(missing) = 0 AS ready
FROM (SELECT location, 'weather_observed' AS name FROM weather_observed
      UNION ALL SELECT location, 'weather_estimated' FROM weather_estimated
      UNION ALL SELECT location, 'train_targets' FROM train_targets
      UNION ALL SELECT location, 'weather_test' FROM weather_test
      UNION ALL SELECT location, 'test_keys' FROM test_keys)
WHERE location IS NOT NULL GROUP BY 1"""

KEY_STATUS = f"""
SELECT id, nullif(k.location, '') AS location, time, raw_time,
       CASE WHEN time IS NULL THEN 'bad_time' WHEN k.location <> '' THEN 'ok'
            ELSE 'no_location' END AS status
FROM ({PARSED_KEYS}) k"""

REJECTED_KEYS = f"""
SELECT id, location, raw_time, if(time IS NULL, 'bad_time', 'no_location') AS status
FROM ({PARSED_KEYS}) WHERE time IS NULL OR location IS NULL"""

READING_ROLLING_STATS = f"""
SELECT *, stddev_samp(pv_measurement) OVER last_24 AS rolling_std,
       min(time) OVER last_24 AS window_start, (count(*) OVER last_24)::INT AS window_rows
FROM ({METER_READINGS}) WINDOW last_24 AS (PARTITION BY location ORDER BY time ROWS 23 PRECEDING)"""

NON_STATIC_PRODUCTION = f"""
SELECT location, time, pv_measurement, rolling_std FROM ({READING_ROLLING_STATS})
WHERE rolling_std IS NULL OR rolling_std >= 0.01"""

STATIC_STRETCHES = f"""
SELECT location, min(time) AS start_time, max(time) AS end_time, count(*) AS reading_count,
       avg(pv_measurement) AS mean_value, bool_and(pv_measurement = 0) AS all_zero
FROM (SELECT *, count(*) FILTER (rolling_std >= 0.01) OVER history AS run FROM ({READING_ROLLING_STATS})
      WINDOW history AS (PARTITION BY location ORDER BY time))
WHERE rolling_std < 0.01 GROUP BY location, run"""

IMPLAUSIBLE_PRODUCTION = f"""
SELECT location, time, estimated_flag, pv_measurement, diffuse_rad_w,
       CASE WHEN pv_measurement > 100 AND diffuse_rad_w < 30 THEN 1
            WHEN pv_measurement > 200 AND diffuse_rad_w < 40 THEN 2 END AS rule,
       location = 'B' AS removed
FROM ({TRAIN_SET_JOINED}) WHERE rule IS NOT NULL"""

CLEANING_FUNNEL = f"""
SELECT location, count(source) AS weather_hours,
       count(source) - count(verdict) AS without_target,
       count(*) FILTER (verdict = 'static') AS static_rows,
       count(*) FILTER (verdict = 'implausible') AS implausible_rows,
       count(*) FILTER (verdict = 'kept') AS kept_rows
FROM (SELECT location, source, time, (source = 'estimated')::INT AS estimated_flag
      FROM ({HOURLY_MEAN}) WHERE source <> 'test')
LEFT JOIN ({FLAGGED_HOURLY_ROWS}) USING (location, time, estimated_flag)
FULL JOIN (SELECT DISTINCT location FROM train_targets) USING (location)
GROUP BY 1"""

FEATURE_TARGET_CORRELATION = f"""
SELECT location, feature, count(value) AS pair_count,
       CASE WHEN stddev_pop(value) >= 1e-9
             AND stddev_pop(pv_measurement) FILTER (value IS NOT NULL) >= 1e-9
            THEN corr(value, pv_measurement) END AS correlation
FROM ({TRAINING_VALUES}) GROUP BY 1, 2"""
