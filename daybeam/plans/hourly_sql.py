"""DuckDB reference query for the hourly store's row count reconciliation."""

from daybeam.plans.datasets_sql import PARSED_KEYS
from daybeam.plans.weather_sql import ALL_WEATHER, IS_NOT_NAN

ROW_RECONCILIATION = f"""
WITH inputs AS (
    SELECT 'weather_' || source AS input_table, location, date_trunc('hour', time) AS time,
           NULL::BIGINT AS id, true AS accepted
    FROM ({ALL_WEATHER})
    UNION ALL
    SELECT 'train_targets', location, time, NULL,
           ({IS_NOT_NAN.format("pv_measurement")} AND time = date_trunc('hour', time)) IS TRUE
    FROM train_targets
    UNION ALL
    SELECT 'test_keys', location, time, id, location IS NOT NULL AND time IS NOT NULL
    FROM ({PARSED_KEYS})),
stored AS (SELECT DISTINCT input_table, location, time, id FROM inputs WHERE accepted),
partners(own, other) AS (VALUES
    ('weather_observed', 'train_targets'), ('train_targets', 'weather_observed'),
    ('weather_estimated', 'train_targets'), ('train_targets', 'weather_estimated'),
    ('weather_test', 'test_keys'), ('test_keys', 'weather_test')),
counted AS (
    SELECT input_table, location, 1 AS is_read, (NOT accepted)::INT AS is_rejected, 0 AS is_stored,
           0 AS is_matched
    FROM inputs
    UNION ALL
    SELECT input_table, location, 0, 0, 1, (EXISTS (
        FROM stored p JOIN partners ON p.input_table = other
        WHERE own = s.input_table AND p.location = s.location AND p.time = s.time))::INT
    FROM stored s)
SELECT input_table, location, sum(is_read)::BIGINT AS read_rows,
       sum(is_rejected)::BIGINT AS rejected_rows, sum(is_stored)::BIGINT AS stored_rows,
       sum(is_matched)::BIGINT AS matched_rows
FROM counted GROUP BY 1, 2"""
