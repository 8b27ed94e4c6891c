"""Jobs that write and validate submissions without training a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybeam.functions.features import clip_predictions, uniform
from daybeam.functions.times import parse_time
from daybeam.operators.resample import average_by_time
from daybeam.operators.summaries import join_summary
from daybeam.runtime import resolve_output_dir
from daybeam.schema import FORECASTS, ID, KEYS, MODEL, PREDICTION, SITE, TEMPLATE, TIME
from daybeam.sources.delivery import KEYS_FILE, TEMPLATE_FILE
from daybeam.sources.keys import read_keys_csv, read_template_csv
from daybeam.sources.submission import (
    validate_against_template,
    fill_template,
    write_submission,
)
from daybeam.sources.tables import Tables, read_tables

DEFAULT_MODEL = "irradiance"


def submission_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str = "Delivered Forecast",
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Write one delivered model's clipped predictions for all requested ids as a submission."""
    submission = _get_requested_predictions(
        read_tables(spark, data_dir, FORECASTS, KEYS), model
    )
    return write_submission(submission, resolve_output_dir(spark, output_dir), run_name)


def submission_template_check(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Flag missing ids, unexpected ids and null predictions in a delivered model's submission."""
    tables = read_tables(spark, data_dir, FORECASTS, KEYS, TEMPLATE)
    return validate_against_template(
        _get_requested_predictions(tables, model), tables[TEMPLATE]
    )


def random_submission(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str | None = None,
    run_name: str = "Random Baseline",
    seed: int = 42,
) -> DataFrame:
    """Smoke-test submission by filling a delivery's template with uniform random predictions."""
    keys = read_keys_csv(spark, f"{delivery_dir}/{KEYS_FILE}")
    template = read_template_csv(spark, f"{delivery_dir}/{TEMPLATE_FILE}")
    submission = fill_template(
        template, keys.select(ID, uniform(seed, ID).alias(PREDICTION))
    )
    return write_submission(submission, resolve_output_dir(spark, output_dir), run_name)


def _get_requested_predictions(tables: Tables, model: str) -> DataFrame:
    forecasts = (
        tables[FORECASTS].filter(col(MODEL) == model).select(SITE, TIME, PREDICTION)
    )
    keys = tables[KEYS].select(ID, SITE, parse_time(col(TIME)).alias(TIME))
    return join_summary(keys, average_by_time(forecasts), [SITE, TIME], "left").select(
        ID, clip_predictions()
    )
