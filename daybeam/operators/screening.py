"""Count invalid input rows in the same pass that detects large sites."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when, zeroifnull

from daybeam.operators.datasets import hourly_row_bound
from daybeam.operators.long_sites import LargeSites
from daybeam.runtime import map_concurrently
from daybeam.schema import KEYS, SITE, SITE_ROW_COUNT_COL, TARGET, TARGETS
from daybeam.sources.keys import STATUS_COL, parse_keys
from daybeam.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScreeningResult:
    """Large sites and data quality counts from one pass each over the targets and keys.

    training, requests: the large sites of the hourly training set and the test set, if known.
    counts: input row counts by table and status, where status is ``ok`` or the exclusion reason.
    """

    training: LargeSites | None = None
    requests: LargeSites | None = None
    counts: dict[tuple[str, str], int] = field(default_factory=dict)


def screen(tables: Tables) -> ScreeningResult:
    """Check the targets and keys tables, where present, for invalid rows and large sites."""
    screen_fns = {TARGETS: _screen_targets, KEYS: _screen_keys}
    table_names = [name for name in screen_fns if name in tables]
    spark = tables[table_names[0]].sparkSession
    large_sites = {}
    counts = {}
    results = map_concurrently(
        spark, lambda name: screen_fns[name](tables[name]), table_names
    )
    for name, (large_sites[name], status_counts) in zip(table_names, results):
        for status, count in status_counts.items():
            counts[name, status] = count
            if count and status != "ok":
                log.warning("%d rows of %s are left out: %s", count, name, status)
    return ScreeningResult(large_sites.get(TARGETS), large_sites.get(KEYS), counts)


def _screen_targets(targets: DataFrame) -> tuple[LargeSites, dict[str, int]]:
    status_df = targets.withColumn(
        STATUS_COL, when(isnull(TARGET), "null_target").otherwise("ok")
    )
    return _collect_screening_stats(status_df, hourly_row_bound(), "ok", "null_target")


def _screen_keys(keys: DataFrame) -> tuple[LargeSites, dict[str, int]]:
    valid_count = count_if(col(STATUS_COL) == "ok")
    return _collect_screening_stats(
        parse_keys(keys), valid_count, "ok", "bad_time", "no_location"
    )


def _collect_screening_stats(
    df: DataFrame, size_expr: Column, *statuses: str
) -> tuple[LargeSites, dict[str, int]]:
    """Return the large sites and the row count per status.

    Counts are observed after the shuffle so that a repeated scan cannot double-count rows.
    """
    count_exprs = (
        count_if(col(STATUS_COL) == status).alias(status) for status in statuses
    )
    sizes_df = df.groupBy(SITE).agg(size_expr.alias(SITE_ROW_COUNT_COL), *count_exprs)
    observation = Observation()
    total_exprs = (zeroifnull(F.sum(status)).alias(status) for status in statuses)
    return (
        LargeSites.among(sizes_df.observe(observation, *total_exprs)),
        observation.get,
    )
