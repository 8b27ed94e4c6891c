"""DuckDB SQL reference queries for the weather data quality reports."""

from daybeam.plans.weather_sql import ALL_WEATHER, FEATURE_LIST, HOURLY_MEAN


def _unpivot_features(query: str) -> str:
    return f"SELECT * FROM ({query}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_LIST}))"


MINUTE_SLOTS = f"""
WITH times AS (
    SELECT location, source, date_trunc('hour', time) AS hour, minute(time)::INT AS minute
    FROM ({ALL_WEATHER}))
SELECT location, source, minute, count(*) AS row_count, count(DISTINCT hour) AS hour_count,
       hour_count / any_value(hours) AS hour_share
FROM times JOIN (SELECT location, source, count(DISTINCT hour) AS hours FROM times GROUP BY 1, 2)
USING (location, source)
GROUP BY 1, 2, 3"""

WEATHER_GAPS = f"""
SELECT location, source, seen + INTERVAL 15 MINUTE AS gap_start,
       slot - INTERVAL 15 MINUTE AS gap_end,
       date_diff('minute', seen, slot) // 15 - 1 AS missing_slots
FROM (SELECT *, lag(slot) OVER (PARTITION BY location, source ORDER BY slot) AS seen
      FROM (SELECT DISTINCT location, source, time_bucket(INTERVAL 15 MINUTE, time) AS slot
            FROM ({ALL_WEATHER})))
WHERE missing_slots > 0"""

FEATURE_PROFILE = f"""
SELECT location, source, feature, count(value) AS value_count,
       count(*) - count(value) AS null_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_pop(value) AS std_value,
       count(DISTINCT value) < 2 AS is_constant
FROM ({_unpivot_features(ALL_WEATHER)}) GROUP BY 1, 2, 3"""

TRAIN_TEST_DRIFT = f"""
WITH hourly AS ({_unpivot_features(HOURLY_MEAN)}),
train AS (
    SELECT location, feature, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS deviation,
           min(value) AS lowest, max(value) AS highest
    FROM hourly WHERE source <> 'test' GROUP BY 1, 2)
SELECT location, feature, n AS train_count, count(value) AS test_count, mean AS train_mean,
       avg(value) AS test_mean,
       if(deviation < 1e-9, NULL, (avg(value) - mean) / deviation) AS shift,
       avg((value < lowest OR value > highest)::INT) AS outside_share
FROM hourly JOIN train USING (location, feature) WHERE source = 'test'
GROUP BY location, feature, n, mean, deviation"""

WEATHER_FORECAST_ERROR = f"""
WITH means AS (
    SELECT location, source, date_calc, time, feature, avg(value) AS value
    FROM ({_unpivot_features(ALL_WEATHER)}) WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT location, feature, (time::DATE - f.date_calc::DATE)::INT AS lead_days,
       count(*) AS pair_count, avg(f.value - o.value) AS bias, avg(abs(f.value - o.value)) AS mae
FROM means f JOIN means o USING (location, time, feature)
WHERE f.source = 'estimated' AND o.source = 'observed' AND f.date_calc IS NOT NULL
GROUP BY 1, 2, 3"""
