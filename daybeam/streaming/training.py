"""Incrementally update the training data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from daybeam.functions.times import hour_start
from daybeam.operators.datasets import MEAN, ROW_KEY, clean_training_rows
from daybeam.operators.long_sites import LargeSites, row_limit
from daybeam.runtime import checkpoint, resolve_output_dir
from daybeam.schema import (
    ESTIMATED_FLAG,
    SITE,
    SITE_ROW_COUNT_COL,
    TARGET,
    TARGETS,
    TIME,
    TRAINING_TABLES,
    WEATHER_FEATURES,
)
from daybeam.sources.keyed import KeyedTable, Scope, FULL_SCOPE
from daybeam.sources.tables import Tables, append, read_tables, union_training_weather
from daybeam.streaming.feeds import AVAILABLE_NOW, StreamOptions
from daybeam.streaming.means import RunningMeans
from daybeam.streaming.scopes import plan_recompute, get_changed_days_scope

_HAS_WEATHER_COL = "has_weather"


def stream_training_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Combine the weather and meter reading streams into labelled hourly rows."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/training_rows"
    hours = RunningMeans(spark, f"{job_dir}/hours", ROW_KEY)
    table = KeyedTable(spark, job_dir, ROW_KEY)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        changed_df = hours.add(batch_df, batch)
        table.upsert(
            _get_labelled_hours(hours, get_changed_days_scope(changed_df)).join(
                changed_df, list(ROW_KEY), "semi"
            )
        )

    events_df = _union_hourly_events(
        {name: feed.read(spark, data_dir, name) for name in TRAINING_TABLES}
    )
    feed.run(events_df, process_batch, job_dir)
    return table.read()


def refresh_training_set(
    spark: SparkSession, batch_dir: str, output_dir: str, batch: str
) -> DataFrame:
    """Merge one named batch of weather and production into the stored, cleaned training set."""
    table = IncrementalTrainingSet(spark, f"{output_dir}/training_set")
    table.merge(batch, read_tables(spark, batch_dir, *TRAINING_TABLES))
    return table.read()


def _union_hourly_events(tables: Tables) -> DataFrame:
    """Union weather and meter rows so an aggregation can match them regardless of arrival order.

    Unlike a stream-stream join, this is stateless and lets late rows update an hour.
    """
    labels_df, weather_df = _build_event_dfs(tables)
    return append([weather_df, labels_df]).select(
        *ROW_KEY, TARGET, *WEATHER_FEATURES, _HAS_WEATHER_COL
    )


def _build_event_dfs(tables: Tables) -> list[DataFrame]:
    """Return the meter and weather DataFrames, each keyed by hour with only its own value columns."""
    weather_df = union_training_weather(tables).withColumns(
        {TIME: hour_start(), _HAS_WEATHER_COL: lit(1)}
    )
    hourly_targets_df = tables[TARGETS].filter(
        col(TARGET).isNotNull() & (col(TIME) == hour_start())
    )
    labels_df = hourly_targets_df.select(
        SITE, TIME, TARGET, explode(lit([0, 1])).alias(ESTIMATED_FLAG)
    )
    return [labels_df, weather_df.select(*ROW_KEY, *WEATHER_FEATURES, _HAS_WEATHER_COL)]


def _clean_training_rows(labelled_df: DataFrame) -> DataFrame:
    """Smooth and clean the rows, partitioned so each task sorts half the row limit on average."""
    counts_df = checkpoint(
        labelled_df.groupBy(SITE).agg(count(lit(1)).alias(SITE_ROW_COUNT_COL))
    )
    num_rows = counts_df.agg(F.sum(SITE_ROW_COUNT_COL)).first()[0] or 0
    large_sites = LargeSites.among(counts_df)
    num_partitions = 1 + 2 * num_rows // row_limit(labelled_df.sparkSession)

    def clean_by_site(df: DataFrame) -> DataFrame:
        return clean_training_rows(
            df.repartition(num_partitions, SITE), long_sites=LargeSites()
        )

    return large_sites.route(
        labelled_df, clean_by_site, partial(clean_training_rows, long_sites=large_sites)
    )


def _get_labelled_hours(hours: RunningMeans, scope: Scope) -> DataFrame:
    """Return the hours that have both weather and production data."""
    is_matched = col(_HAS_WEATHER_COL).isNotNull() & col(TARGET).isNotNull()
    return hours.read(scope).filter(is_matched).drop(_HAS_WEATHER_COL)


class IncrementalTrainingSet:
    """The cleaned hourly training set, stored as a table and updated with new and late rows.

    Running sums and counts per hour are stored alongside the table. Each batch updates them, and
    only the tail of each affected site's history is then smoothed and cleaned again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.hours = RunningMeans(spark, f"{path}/totals", ROW_KEY)
        self.table = KeyedTable(spark, f"{path}/rows", ROW_KEY)

    def merge(self, batch: str, tables: Tables) -> None:
        """Merge a named batch of the three training tables. Idempotent per batch name.

        After an interruption, resubmit the unfinished batch: any completed step is skipped.
        """
        if not batch:
            raise ValueError("a batch needs a name")
        if self.table.has_batch(batch):
            return
        changed_df = self.hours.add_parts(_build_event_dfs(tables), batch)
        read_labelled = partial(_get_labelled_hours, self.hours)
        if self.table.exists():
            scope, input_df = plan_recompute(
                changed_df,
                read_labelled,
                MEAN.window_rows,
                WEATHER_FEATURES,
                MEAN.rolling,
            )
        else:
            scope = FULL_SCOPE
            input_df = read_labelled(FULL_SCOPE)
        self.table.rewrite(scope, _clean_training_rows(input_df), batch)

    def read(self) -> DataFrame:
        """Return the training set built from all merged batches."""
        return self.table.read()
