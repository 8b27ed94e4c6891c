"""Incrementally update the weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from daybeam.functions.columns import columns_except, quoted
from daybeam.functions.times import hour_start
from daybeam.operators.resample import EXTREME_FEATURES
from daybeam.runtime import resolve_output_dir
from daybeam.schema import (
    ESTIMATED_WEATHER,
    ISSUE_TIME,
    OBSERVED_WEATHER,
    SITE,
    SOURCE,
    TEST_WEATHER,
    TIME,
)
from daybeam.sources.keyed import KeyedTable
from daybeam.sources.tables import read_weather
from daybeam.streaming.feeds import AVAILABLE_NOW, StreamOptions
from daybeam.streaming.means import RunningMeans
from daybeam.streaming.scopes import get_changed_days_scope


def stream_hourly_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly means, minima and maxima from a stream of weather observations."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/hourly_weather"
    hourly_stats = RunningMeans(spark, job_dir, extremes=EXTREME_FEATURES)
    feed.run(
        feed.read(spark, data_dir, OBSERVED_WEATHER).withColumn(TIME, hour_start()),
        hourly_stats.add,
        job_dir,
    )
    return hourly_stats.read(counted=True)


def merge_forecasts(spark: SparkSession, batch_dir: str, output_dir: str) -> DataFrame:
    """Merge one batch of weather forecasts into the latest forecast table."""
    table = LatestForecastTable(spark, f"{output_dir}/newest_forecasts")
    table.merge(
        read_weather(spark, batch_dir, ESTIMATED_WEATHER, TEST_WEATHER).drop(SOURCE)
    )
    return table.read()


class LatestForecastTable:
    """A stored table of the latest weather forecast for each site and time.

    The entire row with the latest issue time is kept; ties are broken by comparing values column
    by column. The result is therefore independent of how batches are split, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, [SITE, TIME])

    def merge(self, forecasts_df: DataFrame) -> None:
        """Upsert a batch, inserting new keys and replacing the stored rows it supersedes."""
        keys = self.table.keys
        forecast_struct = struct(
            ISSUE_TIME, *map(quoted, columns_except(forecasts_df, [*keys, ISSUE_TIME]))
        )
        latest_df = forecasts_df.groupBy(*keys).agg(
            F.max(forecast_struct).alias("offered")
        )
        if self.table.exists():
            stored_df = self.table.read(get_changed_days_scope(forecasts_df)).select(
                *keys, forecast_struct.alias("stored")
            )
            latest_df = latest_df.join(stored_df, keys, "left").filter(
                "stored IS NULL OR offered > stored"
            )
        self.table.upsert(latest_df.select(*keys, "offered.*"))

    def read(self) -> DataFrame:
        """Return the table as of the last completed merge."""
        return self.table.read()
