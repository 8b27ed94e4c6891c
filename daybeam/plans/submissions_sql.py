"""DuckDB SQL reference queries for the submission jobs."""

from daybeam.plans.accuracy_sql import FORECAST_VALUES
from daybeam.plans.datasets_sql import PARSED_KEYS

CLIPPED_SUBMISSION = f"""
SELECT id, if(prediction < 0.1, 0, prediction) AS prediction
FROM ({PARSED_KEYS})
LEFT JOIN (SELECT * FROM ({FORECAST_VALUES}) WHERE model_name = 'irradiance')
USING (location, time)"""

TEMPLATE_CHECK = f"""
SELECT id, s.prediction,
       CASE WHEN s.id IS NULL THEN 'missing' WHEN t.id IS NULL THEN 'unexpected'
            WHEN s.prediction IS NULL THEN 'null_prediction' ELSE 'ok' END AS status
FROM ({CLIPPED_SUBMISSION}) s FULL JOIN submission_template t USING (id)"""
