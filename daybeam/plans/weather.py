"""Weather transformation jobs: resampling, rolling means, backfilling and feature engineering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, spark_partition_id

from daybeam.functions import features as engineered
from daybeam.functions.columns import numeric_columns, pick, quoted
from daybeam.operators import resample
from daybeam.operators.filling import backfill_readings
from daybeam.operators.long_sites import LargeSites
from daybeam.operators.series import (
    ROLLING_FEATURES,
    WINDOW_ROWS,
    transform_site_series,
    add_rolling_means,
)
from daybeam.schema import (
    ESTIMATED_WEATHER,
    OBSERVED_WEATHER,
    SITE,
    SOURCE,
    TEST_WEATHER,
    TIME,
)
from daybeam.sources.tables import read_table, read_weather


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly row counts and means of all numeric features, per site and source."""
    return resample.average_by_hour(
        read_weather(spark, data_dir), [SOURCE], counted=True
    )


def hourly_stats(
    spark: SparkSession,
    data_dir: str,
    extremes: Sequence[str] = resample.EXTREME_FEATURES,
) -> DataFrame:
    """Compute hourly means, plus the min and max of features that fluctuate within an hour."""
    return resample.average_by_hour(read_weather(spark, data_dir), [SOURCE], extremes)


def hourly_slots(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[int] | None = resample.QUARTER_HOURS,
) -> DataFrame:
    """Pivot weather to one row per complete hour, with a column per feature and 15-minute slot.

    With ``minutes=None``, the slots are inferred from the distinct minutes in the data.
    """
    weather = read_weather(spark, data_dir)
    return resample.pivot_hourly_slots(
        weather, [SOURCE], minutes or resample.get_distinct_minutes(weather)
    )


def day_ahead_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly weather forecasts as of the previous day, so same-day updates cannot leak."""
    forecasts = read_weather(spark, data_dir, ESTIMATED_WEATHER, TEST_WEATHER)
    return resample.compute_day_ahead_means(forecasts, [SOURCE])


def rolling_weather_means(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ROLLING_FEATURES,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Compute trailing means of observed weather, with one row per site and distinct timestamp."""
    observed_df = pick(
        read_table(spark, data_dir, OBSERVED_WEATHER), [SITE, TIME, *features]
    )
    means_df = resample.average_by_time(observed_df)
    large_sites = LargeSites.after_reducing(observed_df, means_df)
    return transform_site_series(
        means_df,
        [TIME],
        lambda s: add_rolling_means(s, features, window_rows),
        large_sites,
    )


def backfill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing values in observed weather with the site's next non-null value."""
    observed_df = read_table(spark, data_dir, OBSERVED_WEATHER)
    return backfill_readings(observed_df, numeric_columns(observed_df))


def feature_series(
    spark: SparkSession, data_dir: str, feature: str = "absolute_humidity_2m_gm3"
) -> DataFrame:
    """Return one feature's raw values sorted by site, source and time, for plotting."""
    value = col(quoted(feature)).alias("value")
    sort_keys = [SITE, SOURCE, TIME]
    # Sorting by partition id last lets a heavily duplicated timestamp span several range partitions.
    return (
        read_weather(spark, data_dir)
        .select(*sort_keys, value)
        .orderBy(*sort_keys, spark_partition_id())
    )


def time_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar and cyclic features per observed timestamp, with both month periods."""
    month_encodings = zip(
        ("sine_month_12", "cosine_month_12"), engineered.encode_cyclic(month(TIME), 12)
    )
    columns = (
        engineered.calendar_features()
        | engineered.cyclic_encodings()
        | dict(month_encodings)
    )
    return (
        read_table(spark, data_dir, OBSERVED_WEATHER)
        .select(SITE, TIME)
        .distinct()
        .withColumns(columns)
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight interaction features for every raw weather row."""
    columns = engineered.interactions()
    return (
        read_weather(spark, data_dir)
        .withColumns(columns)
        .select(SITE, SOURCE, TIME, *columns)
    )
