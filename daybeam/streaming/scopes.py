"""Determine which part of the stored history must be read and rewritten after a change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    posexplode,
    when,
)

from daybeam.functions.columns import sql_array
from daybeam.operators.long_sites import MAX_LISTED_SITES
from daybeam.runtime import broadcast_if_small, checkpoint
from daybeam.schema import SITE, TIME
from daybeam.sources.keyed import DAY, Scope

LOOKBACK_DAYS = 7
_MAX_LISTED_DAYS = 100
_FIRST_CHANGE_COL = "_first_change"


def get_changed_days_scope(changed_df: DataFrame) -> Scope:
    """Return a scope covering the (site, day) pairs that contain changed rows."""
    days_df = checkpoint(
        changed_df.select(SITE, col(TIME).cast("date").alias(DAY)).distinct()
    )
    dates, num_site_days = days_df.agg(collect_set(DAY), count(DAY)).first()
    use_in_list = len(dates) <= _MAX_LISTED_DAYS
    day = col(DAY)
    pushdown_filter = (
        day.isin(dates) if use_in_list else day.between(min(dates), max(dates))
    )
    days_df, months = broadcast_if_small(days_df, num_site_days), {
        d.replace(day=1) for d in dates
    }
    return Scope(
        pick=lambda df: df.filter(pushdown_filter).join(days_df, [SITE, DAY], "semi"),
        reaches=lambda month: month.isin(months),
    )


def plan_recompute(
    changed_df: DataFrame,
    read_series: Callable[[Scope], DataFrame],
    window_rows: int,
    backfill_cols: Sequence[str] = (),
    rolling_cols: Sequence[str] = (),
) -> tuple[Scope, DataFrame]:
    """Return the scope a change may affect and the rows from ``read_series`` needed to recompute it.

    For each changed site, the scope starts a week before its earliest change and the input rows
    start a week before that, provided this lookback is provably sufficient. Other sites are
    recomputed in full, e.g. when a site's first ever snow value backfills its entire history.
    """
    sites_df = checkpoint(
        changed_df.groupBy(SITE).agg(F.min(TIME).cast("date").alias(_FIRST_CHANGE_COL))
    )
    earliest_change, num_sites = sites_df.agg(
        F.min(_FIRST_CHANGE_COL), count(SITE)
    ).first()
    age_days = datediff(_FIRST_CHANGE_COL, DAY)
    start = (earliest_change or date.max) - timedelta(2 * LOOKBACK_DAYS)
    # The literal filters repeat part of the join conditions to enable Parquet predicate pushdown.
    is_recent = col(DAY) >= start

    def build_scope(
        scope_df: DataFrame,
        pushdown_filter: Column,
        exact_filter: Column,
        since: date | None,
    ) -> Scope:
        lookup_df = broadcast_if_small(
            scope_df.withColumnRenamed(SITE, "_site"), num_sites
        )
        join_condition = (col(SITE) == col("_site")) & exact_filter
        return Scope(
            pick=lambda df: df.filter(pushdown_filter).join(
                lookup_df, join_condition, "semi"
            ),
            reaches=lambda month: month >= since.replace(day=1) if since else lit(True),
        )

    input_df = checkpoint(
        read_series(
            build_scope(sites_df, is_recent, age_days <= 2 * LOOKBACK_DAYS, start)
        )
    )
    incremental_df = _find_sites_with_sufficient_lookback(
        input_df.join(sites_df, SITE), window_rows, backfill_cols, rolling_cols
    )
    sites_df = checkpoint(
        sites_df.join(incremental_df.withColumn("_settled", lit(True)), SITE, "left")
    )
    rebuild_df = sites_df.filter(isnull("_settled"))
    rebuild_sites = [row[SITE] for row in rebuild_df.take(MAX_LISTED_SITES + 1)]
    rebuild_filter = (
        col(SITE).isin(rebuild_sites)
        if len(rebuild_sites) <= MAX_LISTED_SITES
        else lit(True)
    )
    if rebuild_sites:
        history_scope = build_scope(
            rebuild_df, rebuild_filter, age_days > 2 * LOOKBACK_DAYS, None
        )
        input_df = input_df.unionByName(read_series(history_scope))
    is_affected = isnull("_settled") | (age_days <= LOOKBACK_DAYS)
    return (
        build_scope(
            sites_df,
            is_recent | rebuild_filter,
            is_affected,
            None if rebuild_sites else start,
        ),
        input_df,
    )


def _find_sites_with_sufficient_lookback(
    recent_df: DataFrame,
    window_rows: int,
    backfill_cols: Sequence[str],
    rolling_cols: Sequence[str],
) -> DataFrame:
    """Return the sites where the change cannot affect rows older than the lookback week.

    The days before that week must provide a window of context rows. Backfill must also not propagate
    past the week: each column must have a non-null value within it, or none from the change onwards.
    """
    age_days = datediff(_FIRST_CHANGE_COL, col(TIME).cast("date"))
    in_context = age_days > LOOKBACK_DAYS
    in_lookback = age_days.between(1, LOOKBACK_DAYS)
    is_new = age_days < 1
    columns = [*rolling_cols, *backfill_cols, TIME]
    flags_df = recent_df.select("*", posexplode(sql_array("{0} IS NOT NULL", columns)))
    num_values = count_if(in_lookback & col("col"))
    num_nulls = count_if(in_lookback & ~col("col"))
    # Nulls split the week into non-null runs. This many values guarantees one run fills a rolling window.
    min_values = when(
        col("pos") < len(rolling_cols), window_rows * (num_nulls + 1)
    ).otherwise(1)
    is_backfill_bounded = (num_values >= min_values) | (
        count_if(is_new & col("col")) == 0
    )
    has_context = count_if(in_context) >= window_rows - 1
    column_checks_df = flags_df.groupBy(SITE, "pos").agg(
        (is_backfill_bounded & has_context).alias("holds")
    )
    site_checks_df = column_checks_df.groupBy(SITE).agg(
        bool_and("holds").alias("holds")
    )
    return site_checks_df.filter("holds").select(SITE)
