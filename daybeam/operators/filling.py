"""Fill missing values by interpolation or backfill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, row_number, struct, when

from daybeam.functions.columns import pick, quoted, with_sql_columns
from daybeam.functions.times import hour_start
from daybeam.operators.long_sites import LargeSites
from daybeam.operators.resample import average_by_time
from daybeam.operators.series import SiteSeries, transform_site_series
from daybeam.schema import ESTIMATED_FLAG, SITE, TARGET, TIME


def interpolate_within_hour(
    df: DataFrame,
    column: str = TARGET,
    order_cols: Sequence[str] = (ESTIMATED_FLAG, TIME),
) -> DataFrame:
    """Linearly interpolate a column by row position within each site and clock hour.

    Within an hour, leading nulls stay null and trailing nulls are forward-filled.
    """
    hour_window = Window.partitionBy(SITE, "_hour").orderBy(*order_cols)
    value = col(quoted(column))
    position = col("_position")
    known_point = when(
        value.isNotNull(), struct(position.alias("position"), value.alias("value"))
    )
    neighbours_df = (
        df.withColumn("_hour", hour_start())
        .withColumn("_position", row_number().over(hour_window))
        .withColumn("_known", known_point)
        .withColumns(
            {
                "_before": expr("lag(_known) IGNORE NULLS").over(hour_window),
                "_after": expr("lead(_known) IGNORE NULLS").over(hour_window),
            }
        )
    )
    prev_point = col("_before")
    next_point = col("_after")
    slope = (next_point["value"] - prev_point["value"]) / (
        next_point["position"] - prev_point["position"]
    )
    interpolated = prev_point["value"] + slope * (position - prev_point["position"])
    filled_df = neighbours_df.withColumn(
        column, coalesce(value, interpolated, prev_point["value"])
    )
    return pick(filled_df, df.columns)


def backfill_readings(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Backfill raw readings and record the number of filled values in ``filled_count``.

    Timestamps may repeat, so a null is replaced with the feature's mean at the site's earliest
    timestamp that has a value, at or after the row's own.
    """
    fill_cols = [f"_fill_{index}" for index in range(len(features))]
    source_cols = dict(zip(fill_cols, map(quoted, features)))

    def add_fills_with_window(sites_df: DataFrame) -> DataFrame:
        timestamp_window = (
            f"OVER (PARTITION BY {SITE} ORDER BY {TIME} DESC RANGE CURRENT ROW)"
        )
        means_df = with_sql_columns(
            sites_df,
            {
                fill: f"avg({source}) {timestamp_window}"
                for fill, source in source_cols.items()
            },
        )
        return SiteSeries(means_df, (TIME,)).backfill(fill_cols).rows

    def add_fills_with_join(sites_df: DataFrame) -> DataFrame:
        means_df = average_by_time(
            pick(with_sql_columns(sites_df, source_cols), [SITE, TIME, *fill_cols])
        )
        backfilled_df = transform_site_series(
            means_df, [TIME], lambda series: series.backfill(fill_cols)
        )
        return sites_df.join(backfilled_df, [SITE, TIME], "left")

    fill_exprs = {
        name: f"coalesce({source_cols[fill]}, {fill})"
        for name, fill in zip(features, source_cols)
    }
    count_expr = " + ".join(
        f"int(isnull({source_cols[fill]}) AND isnotnull({fill}))"
        for fill in source_cols
    )
    with_fills_df = LargeSites.find(df).route(
        df, short=add_fills_with_window, long=add_fills_with_join
    )
    return with_sql_columns(
        with_fills_df, {**fill_exprs, "filled_count": count_expr}
    ).drop(*fill_cols)
