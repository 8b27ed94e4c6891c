"""Monitor meters and forecast accuracy from a stream of production readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybeam.operators.cleaning import DEFAULT_RULES, ROLLING_STD, CleaningRules
from daybeam.operators.errors import bias, deduplicate_forecasts, mae, pair_count
from daybeam.operators.series import transform_site_series
from daybeam.runtime import resolve_output_dir
from daybeam.schema import FORECASTS, MODEL, SITE, TARGET, TARGETS, TIME
from daybeam.sources.keyed import KeyedTable, FULL_SCOPE, filter_by_scope
from daybeam.sources.tables import read_table
from daybeam.streaming.feeds import AVAILABLE_NOW, StreamOptions
from daybeam.streaming.means import RunningMeans
from daybeam.streaming.scopes import plan_recompute, get_changed_days_scope


def stream_static_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamOptions = AVAILABLE_NOW,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain an alert for each reading where the meter was nearly constant over a full window.

    Late readings are ordered by event time and can raise or retract alerts for subsequent readings.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/static_alerts"
    readings = RunningMeans(spark, f"{job_dir}/readings")
    alerts = KeyedTable(spark, f"{job_dir}/alerts", [SITE, TIME])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        changed_df = readings.add(batch_df, batch_id)
        if alerts.exists():
            scope, input_df = plan_recompute(
                changed_df, readings.read, rules.window_rows
            )
        else:
            scope, input_df = FULL_SCOPE, readings.read()
        stats_df = transform_site_series(input_df, [TIME], rules.with_spread)
        alerts.rewrite(scope, stats_df.filter(rules.is_static()).drop(ROLLING_STD))

    feed.run(
        _get_non_null_targets(feed.read(spark, data_dir, TARGETS)),
        process_batch,
        job_dir,
    )
    return alerts.read()


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily errors of the input forecasts per model and site, recomputing only changed days."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/forecast_errors"
    readings = RunningMeans(spark, f"{job_dir}/readings")
    daily_errors = KeyedTable(
        spark, f"{job_dir}/daily", [MODEL, SITE, "day"], time="day"
    )
    forecasts_df = read_table(spark, data_dir, FORECASTS)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        scope = get_changed_days_scope(readings.add(batch_df, batch_id))
        pairs_df = deduplicate_forecasts(filter_by_scope(scope, forecasts_df)).join(
            readings.read(scope), [SITE, TIME]
        )
        by_day = pairs_df.groupBy(MODEL, SITE, col(TIME).cast("date").alias("day"))
        daily_errors.upsert(by_day.agg(pair_count(), mae(), bias()))

    feed.run(
        _get_non_null_targets(feed.read(spark, data_dir, TARGETS)),
        process_batch,
        job_dir,
    )
    return daily_errors.read()


def _get_non_null_targets(targets_df: DataFrame) -> DataFrame:
    return targets_df.select(SITE, TIME, TARGET).filter(col(TARGET).isNotNull())
