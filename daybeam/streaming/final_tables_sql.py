"""Reference DuckDB SQL for the streaming jobs' output tables once all rows have arrived."""

from daybeam.plans.accuracy_sql import FORECAST_PAIRS
from daybeam.plans.training_quality_sql import READING_ROLLING_STATS
from daybeam.plans.weather_sql import HOURLY_SUMMARY

HOURLY_OBSERVED_WEATHER = f"""
SELECT * EXCLUDE (source) FROM ({HOURLY_SUMMARY}) WHERE source = 'observed'"""

STATIC_ALERTS = f"SELECT * EXCLUDE (rolling_std) FROM ({READING_ROLLING_STATS}) WHERE rolling_std < 0.01"

DAILY_FORECAST_ERRORS = f"""
SELECT model_name, location, time::DATE AS day, count(*) AS pair_count, avg(abs(miss)) AS mae,
       avg(miss) AS bias
FROM ({FORECAST_PAIRS}) GROUP BY 1, 2, 3"""
