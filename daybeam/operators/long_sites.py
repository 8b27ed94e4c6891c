"""Handle data skew by routing sites that are too large for one task to a distributed code path.

Ordered windows, exact medians and model fits are cheapest when a single task processes a whole
site, which is only allowed up to a row limit. Larger sites use a distributed implementation of the
same operation, without adding that overhead to the other sites.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from daybeam.runtime import broadcast_if_small, checkpoint
from daybeam.schema import SITE, SITE_ROW_COUNT_COL

log = logging.getLogger(__name__)

ROW_LIMIT_SETTING = "spark.daybeam.maxSiteRowsPerTask"
DEFAULT_ROW_LIMIT = 300_000
# Above this limit, a task's packed histogram sums could overflow.
MAX_ROW_LIMIT = 2_000_000
MAX_LISTED_SITES = 1000

Step = Callable[[DataFrame], DataFrame]


def row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per site that a single task may process."""
    return min(
        int(spark.conf.get(ROW_LIMIT_SETTING, str(DEFAULT_ROW_LIMIT))), MAX_ROW_LIMIT
    )


@dataclass(frozen=True)
class LargeSites:
    """The sites that exceed the row limit.

    sites: a DataFrame of the large sites, or ``None`` if there are none.
    rows: their total row count.
    names: their names, or empty if there are more than ``MAX_LISTED_SITES``.
    """

    sites: DataFrame | None = None
    rows: int = 0
    names: tuple[str, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, size_expr: Column | None = None) -> LargeSites:
        """Find large sites. ``size_expr`` is an aggregate bounding a site's rows (default: count)."""
        size_expr = count(lit(1)) if size_expr is None else size_expr
        return cls.among(df.groupBy(SITE).agg(size_expr.alias(SITE_ROW_COUNT_COL)))

    @classmethod
    def among(cls, sizes_df: DataFrame) -> LargeSites:
        """Find large sites from per-site ``site_rows``. The first Spark job scans all of ``sizes_df``."""
        large_df = sizes_df.filter(
            col(SITE_ROW_COUNT_COL) > row_limit(sizes_df.sparkSession)
        )
        num_sites, total_rows = large_df.agg(
            count(lit(1)), F.sum(SITE_ROW_COUNT_COL)
        ).first()
        if not num_sites:
            return cls()
        large_df = checkpoint(large_df)
        log.info(
            "%d sites with up to %d rows in all take the distributed route",
            num_sites,
            total_rows,
        )
        names = (
            tuple(row[SITE] for row in large_df.collect())
            if num_sites <= MAX_LISTED_SITES
            else ()
        )
        return cls(
            broadcast_if_small(large_df.select(SITE), num_sites), total_rows, names
        )

    @classmethod
    def after_reducing(cls, raw_df: DataFrame, aggregated_df: DataFrame) -> LargeSites:
        """Find large sites in ``aggregated_df``, evaluating it only for those large in ``raw_df``."""
        candidates = cls.find(raw_df)
        return (
            cls.find(candidates._split(aggregated_df)[1])
            if candidates.exist
            else candidates
        )

    @property
    def exist(self) -> bool:
        """Whether any site exceeds the row limit."""
        return self.sites is not None

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into small-site and large-site rows.

        A filter is preferred because, unlike a join, it is pushed down to every scan.
        """
        if self.names:
            is_large = col(SITE).isin(*self.names)
            return df.filter(~is_large), df.filter(is_large)
        return df.join(self.sites, SITE, "anti"), df.join(self.sites, SITE, "semi")

    def route(self, df: DataFrame, short: Step, long: Step) -> DataFrame:
        """Apply ``long`` to large sites and ``short`` to the rest, then union the results."""
        if not self.exist:
            return short(df)
        small_df, large_df = self._split(df)
        return short(small_df).unionByName(long(large_df))
