"""DuckDB reference queries for the forecast evaluation jobs."""

from daybeam.plans.datasets_sql import METER_READINGS
from daybeam.plans.weather_sql import IS_NOT_NAN

FORECAST_VALUES = f"""
SELECT model_name, location, time, avg(prediction) AS prediction
FROM baseline_forecasts WHERE {IS_NOT_NAN.format("prediction")} GROUP BY 1, 2, 3"""

FORECAST_PAIRS = f"""
SELECT *, prediction - pv_measurement AS miss
FROM ({FORECAST_VALUES}) JOIN ({METER_READINGS}) USING (location, time)"""

FORECAST_ERRORS = f"""
SELECT model_name, if(grouping(location) = 1, 'all', 'site') AS scope, location,
       count(*) AS pair_count, avg(abs(miss)) AS mae, avg(miss * miss) AS mse, avg(miss) AS bias
FROM ({FORECAST_PAIRS}) GROUP BY GROUPING SETS ((model_name, location), (model_name))"""

COMMON_PAIRS = f"""
SELECT *, count(DISTINCT model_name) OVER (PARTITION BY location) AS candidates
FROM ({FORECAST_PAIRS})
QUALIFY count(*) OVER (PARTITION BY location, time) = candidates"""

BEST_MODEL_PER_SITE = f"""
SELECT *, lead(mse) OVER ranking AS runner_up_mse
FROM (SELECT location, model_name, candidates::INT AS candidate_count, count(*) AS time_count,
             avg(miss * miss) AS mse, avg(abs(miss)) AS mae
      FROM ({COMMON_PAIRS}) GROUP BY 1, 2, 3)
WINDOW ranking AS (PARTITION BY location ORDER BY mse, model_name)
QUALIFY row_number() OVER ranking = 1"""

ENSEMBLE_SELECTION = f"""
WITH RECURSIVE scored AS MATERIALIZED ({COMMON_PAIRS}),
members AS (
    SELECT location, model_name, count(*) AS time_count, avg(abs(miss)) AS member_mae
    FROM scored GROUP BY 1, 2),
rounds(location, model_name, size, picks, ensemble_mae) AS (
    SELECT location, model_name, 0, 0, NULL::DOUBLE FROM members
    UNION ALL
    SELECT location, model_name, size + 1, picks + (model_name = first(model_name) OVER best)::INT,
           first(mae) OVER best
    FROM (SELECT location, model_name, size, picks, avg(abs(missed + miss)) / (size + 1) AS mae,
                 min(mae) OVER (PARTITION BY location) AS lowest
          FROM (SELECT *, sum(picks * miss) OVER (PARTITION BY location, time) AS missed
                FROM rounds JOIN scored USING (location, model_name) WHERE size < 100)
          GROUP BY 1, 2, 3, 4)
    WINDOW best AS (PARTITION BY location ORDER BY mae - lowest > 1e-9 * (1 + lowest), model_name)),
kept AS (
    SELECT * FROM (SELECT *, min(ensemble_mae) OVER (PARTITION BY location) AS lowest FROM rounds)
    WHERE ensemble_mae - lowest <= 1e-9 * (1 + lowest)
    QUALIFY size = min(size) OVER (PARTITION BY location))
SELECT location, model_name, time_count, picks, picks / size AS weight, member_mae, ensemble_mae
FROM members JOIN kept USING (location, model_name)"""

ERROR_BY_MONTH_AND_HOUR = f"""
SELECT model_name, location, month(time)::INT AS month, hour(time)::INT AS hour,
       count(*) AS pair_count, avg(abs(miss)) AS mae, avg(miss) AS bias,
       avg(pv_measurement) AS mean_target,
       sum(abs(miss)) / nullif(sum(sum(abs(miss))) OVER (PARTITION BY model_name, location), 0)
       AS error_share
FROM ({FORECAST_PAIRS}) GROUP BY 1, 2, 3, 4"""

PERSISTENCE_SKILL = f"""
SELECT model_name, p.location, count(*) AS pair_count, avg(abs(miss)) AS mae,
       avg(abs(y.pv_measurement - p.pv_measurement)) AS persistence_mae,
       1 - mae / nullif(persistence_mae, 0) AS skill
FROM ({FORECAST_PAIRS}) p
JOIN ({METER_READINGS}) y ON y.location = p.location AND y.time = p.time - INTERVAL 1 DAY
GROUP BY 1, 2"""
