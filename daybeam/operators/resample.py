"""Resample weather and meter data to one row per site and timestamp, or per site and hour.

All resampling uses grouped aggregates, so duplicates and extra feeds are combined map-side before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
)

from daybeam.functions.columns import sql_per_column, numeric_columns, quoted
from daybeam.functions.times import hour_start
from daybeam.schema import ISSUE_TIME, SITE, TIME

ROW_COUNT = "row_count"
QUARTER_HOURS = (0, 15, 30, 45)
# Aggregating all slots in one pass saves a shuffle, but evaluates every slot's columns for each row.
_MAX_SLOTS_IN_ONE_PASS = 6
# Radiation, cloud and sun features whose hourly min and max are useful in addition to the mean.
EXTREME_FEATURES = (
    "clear_sky_energy_1h_j",
    "clear_sky_rad_w",
    "direct_rad_w",
    "direct_rad_1h_j",
    "diffuse_rad_w",
    "diffuse_rad_1h_j",
    "total_cloud_cover_p",
    "sun_elevation_d",
)
EXTREME_COLUMNS = tuple(
    f"{name}_{stat}" for name in EXTREME_FEATURES for stat in ("min", "max")
)


def average_by_time(
    df: DataFrame,
    by: Sequence[str] = (),
    min_max_features: Sequence[str] = (),
    counted: bool = False,
) -> DataFrame:
    """Average all numeric columns per site, ``by`` columns and exact timestamp.

    Features in ``min_max_features`` also get ``<feature>_min`` and ``<feature>_max``; ``counted``
    adds ``row_count``.
    """
    group_keys = [SITE, *by, TIME]
    agg_exprs = [count(lit(1)).alias(ROW_COUNT)] if counted else []
    agg_exprs += sql_per_column("avg({0})", numeric_columns(df, exclude=group_keys))
    for name in min_max_features:
        agg_exprs += sql_per_column("min({0})", [name], "_min") + sql_per_column(
            "max({0})", [name], "_max"
        )
    return df.groupBy(*group_keys).agg(*agg_exprs)


def average_by_hour(
    df: DataFrame,
    by: Sequence[str] = (),
    min_max_features: Sequence[str] = (),
    counted: bool = False,
) -> DataFrame:
    """Truncate timestamps to the hour, then apply :func:`average_by_time`."""
    return average_by_time(
        df.withColumn(TIME, hour_start()), by, min_max_features, counted
    )


def pivot_hourly_slots(
    df: DataFrame, by: Sequence[str] = (), minutes: Sequence[int] = QUARTER_HOURS
) -> DataFrame:
    """Pivot to ``<feature>_<minute>`` columns, with one row per hour that has all ``minutes``.

    Rows in the same minute are averaged; rows outside ``minutes`` are ignored.
    """
    group_keys, minutes = [SITE, *by, TIME], sorted(set(minutes))
    features = numeric_columns(df, exclude=group_keys)
    slots_df = df.withColumns({"_minute": F.minute(TIME), TIME: hour_start()})
    slots_df = slots_df.filter(col("_minute").isin(minutes))
    if len(minutes) <= _MAX_SLOTS_IN_ONE_PASS:
        mean_exprs = [
            expr
            for minute in minutes
            for expr in sql_per_column(
                f"avg(if(_minute = {minute:d}, {{0}}, NULL))", features, f"_{minute}"
            )
        ]
        slot_count = F.expr("bit_count(bit_or(shiftleft(1L, _minute))) AS _present")
        hourly_df = slots_df.groupBy(*group_keys).agg(slot_count, *mean_exprs)
        return hourly_df.filter(col("_present") == len(minutes)).drop("_present")

    slot_means_df = average_by_time(slots_df, [*by, "_minute"])
    feature_array = array(*map(quoted, features))
    hourly_df = slot_means_df.groupBy(*group_keys).agg(
        sort_array(collect_list(struct("_minute", feature_array.alias("means")))).alias(
            "_slots"
        )
    )
    pivot_exprs = [
        f"_slots[{slot}].means[{index}] AS {quoted(f'{name}_{minute}')}"
        for slot, minute in enumerate(minutes)
        for index, name in enumerate(features)
    ]
    return hourly_df.filter(size("_slots") == len(minutes)).selectExpr(
        *group_keys, *pivot_exprs
    )


def get_distinct_minutes(df: DataFrame) -> list[int]:
    """Return the sorted distinct minutes of the hour in ``df``. Collects at most 60 values."""
    return sorted(row[0] for row in df.select(F.minute(TIME)).distinct().collect())


def filter_day_ahead_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Keep forecasts issued before the start of the day they predict."""
    return forecasts_df.filter(col(ISSUE_TIME).cast("date") < col(TIME).cast("date"))


def compute_day_ahead_means(
    forecasts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute hourly means from the latest day-ahead forecast for each timestamp."""
    group_keys = [SITE, *by, TIME]
    day_ahead_df = filter_day_ahead_forecasts(forecasts_df)
    latest_issue_df = day_ahead_df.groupBy(*group_keys).agg(
        F.max(ISSUE_TIME).alias(ISSUE_TIME)
    )
    latest_df = day_ahead_df.join(
        latest_issue_df, [*group_keys, ISSUE_TIME], "semi"
    ).withColumn(TIME, hour_start())
    return latest_df.groupBy(*group_keys).agg(
        F.max(ISSUE_TIME).alias(ISSUE_TIME),
        count(lit(1)).alias(ROW_COUNT),
        *sql_per_column("avg({0})", numeric_columns(forecasts_df, exclude=group_keys)),
    )
