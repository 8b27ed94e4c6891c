"""Data quality rules for detecting faulty production readings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, coalesce, col, count, lit, when

from daybeam.operators.long_sites import LargeSites
from daybeam.operators.resample import average_by_time
from daybeam.operators.series import WINDOW_ROWS, SiteSeries, transform_site_series
from daybeam.schema import SITE, TARGET, TIME

ROLLING_STD = "rolling_std"
DIFFUSE_RADIATION = "diffuse_rad_w"
_ROLLING_STATS_EXPRS = {
    ROLLING_STD: f"stddev_samp({TARGET}) OVER recent",
    "window_start": f"min({TIME}) OVER recent",
    "window_rows": f"int(count({TARGET}) OVER recent)",
}


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for detecting stuck meters and implausibly high production in low light.

    Each pair in ``dark_limits`` flags rows with production above its first value and diffuse
    radiation below its second. These rows are dropped only for ``dark_sites``.
    """

    window_rows: int = WINDOW_ROWS
    static_below: float = 0.01
    dark_limits: tuple[tuple[float, float], ...] = ((100, 30), (200, 40))
    dark_sites: tuple[str, ...] = ("B",)

    def with_spread(self, series: SiteSeries) -> SiteSeries:
        """Add the rolling sample standard deviation and its window's start time and row count."""
        return series.trailing(self.window_rows, [TIME, TARGET], _ROLLING_STATS_EXPRS)

    def is_static(self) -> Column:
        """Return whether the rolling standard deviation is below ``static_below``.

        Requires the columns from :meth:`with_spread`. False for windows with under two readings.
        """
        return coalesce(col(ROLLING_STD) < self.static_below, lit(False))

    def broken_limit(self) -> Column:
        """Return the 1-based index of the first low-light limit a row violates, or null if none."""
        violations = [
            when(
                (col(TARGET) > production) & (col(DIFFUSE_RADIATION) < radiation), index
            )
            for index, (production, radiation) in enumerate(self.dark_limits, start=1)
        ]
        return coalesce(*violations, lit(None).cast("int"))

    def at_dark_site(self) -> Column:
        """Return whether the low-light limits are enforced at a row's site."""
        return col(SITE).isin(list(self.dark_sites))

    def is_implausible(self) -> Column:
        """Return whether a row violates a low-light limit that is enforced at its site."""
        return self.at_dark_site() & self.broken_limit().isNotNull()

    def remove_faults(self, df: DataFrame) -> DataFrame:
        """Filter out static and implausible rows, then drop the rolling statistics columns.

        Requires the columns from :meth:`with_spread`.
        """
        return df.filter(~self.is_static() & ~self.is_implausible()).drop(
            *_ROLLING_STATS_EXPRS
        )


DEFAULT_RULES = CleaningRules()


def deduplicate_readings(targets_df: DataFrame) -> DataFrame:
    """Drop null readings and average duplicates, leaving one row per site and timestamp."""
    return average_by_time(
        targets_df.select(SITE, TIME, TARGET).filter(col(TARGET).isNotNull())
    )


def transform_readings(
    targets_df: DataFrame, func: Callable[[SiteSeries], SiteSeries]
) -> DataFrame:
    """Apply ``func`` to each site's deduplicated meter readings in time order."""
    readings_df = deduplicate_readings(targets_df)
    return transform_site_series(
        readings_df, [TIME], func, LargeSites.after_reducing(targets_df, readings_df)
    )


def find_static_runs(
    targets_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise each maximal run of static readings."""

    def label_runs(series: SiteSeries) -> SiteSeries:
        # The timestamp of the next non-static reading uniquely identifies each static run.
        non_static_time = when(~rules.is_static(), col(TIME))
        marked = rules.with_spread(series).transform(
            lambda df: df.withColumn("_run", non_static_time)
        )
        return marked.backfill(["_run"])

    static_df = transform_readings(targets_df, label_runs).filter(rules.is_static())
    runs_df = static_df.groupBy(SITE, "_run").agg(
        F.min(TIME).alias("start_time"),
        F.max(TIME).alias("end_time"),
        count(lit(1)).alias("reading_count"),
        avg(TARGET).alias("mean_value"),
        bool_and(col(TARGET) == 0).alias("all_zero"),
    )
    return runs_df.drop("_run")
