"""Per-site time series operations: trailing windows, backfill and row numbering."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    last,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from daybeam.functions.columns import sql_per_column, pick, quoted, with_sql_columns
from daybeam.operators.long_sites import LargeSites, row_limit
from daybeam.runtime import checkpoint, get_cpu_bound_partition_count
from daybeam.schema import ROW_INDEX_COL, SITE, SITE_ROW_COUNT_COL

WINDOW_ROWS = 24
# Weather features that change slowly or have a lasting effect on the panels.
ROLLING_FEATURES = (
    "precip_5min_mm",
    "rain_water_kgm2",
    "prob_rime_p",
    "t_1000hpa_k",
    "visibility_m",
)

_BLOCK = "_block"


@dataclass(frozen=True)
class SiteSeries:
    """Time series for sites that each fit in one task. Ties in ``order`` are broken arbitrarily."""

    rows: DataFrame
    order: tuple[str, ...]
    groups: ClassVar[tuple[str, ...]] = (SITE,)

    def transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> SiteSeries:
        """Apply a row-wise transformation, such as filtering or adding a column."""
        return replace(self, rows=transform_fn(self.rows))

    def trailing(
        self, window_size: int, input_cols: Sequence[str], exprs: Mapping[str, str]
    ) -> SiteSeries:
        """Add columns from SQL ``exprs`` that aggregate ``input_cols`` over a trailing window.

        In the SQL, ``OVER recent`` refers to the current row and ``window_size - 1`` preceding rows.
        """
        if window_size < 1:
            raise ValueError("a window needs at least one row")
        window = self._over("ASC", f"{window_size - 1} PRECEDING")
        window_exprs = {
            name: sql.replace("OVER recent", window) for name, sql in exprs.items()
        }
        return replace(self, rows=with_sql_columns(self.rows, window_exprs))

    def backfill(self, columns: Sequence[str]) -> SiteSeries:
        """Replace each null with the site's next non-null value in that column, with no gap limit."""
        # A growing frame in reverse order runs in linear time; a shrinking frame would be quadratic.
        window = self._over("DESC", "UNBOUNDED PRECEDING")
        fill_exprs = {
            name: f"last({quoted(name)}) IGNORE NULLS {window}" for name in columns
        }
        return replace(self, rows=with_sql_columns(self.rows, fill_exprs))

    def numbered(self) -> SiteSeries:
        """Add a zero-based ``row_index`` and the site's row count as ``site_rows``."""
        # Count in descending order to reuse the sort from backfill.
        running_window = self._over("DESC", "UNBOUNDED PRECEDING")
        full_window = self._over("DESC", "UNBOUNDED PRECEDING", "UNBOUNDED FOLLOWING")
        exprs = {
            ROW_INDEX_COL: f"count(1) {full_window} - count(1) {running_window}",
            SITE_ROW_COUNT_COL: f"count(1) {full_window}",
        }
        return replace(self, rows=with_sql_columns(self.rows, exprs))

    def _over(self, direction: str, start: str, end: str = "CURRENT ROW") -> str:
        partition_by = ", ".join(self.groups)
        order_by = ", ".join(f"{quoted(name)} {direction}" for name in self.order)
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN {start} AND {end})"


class BlockedSeries(SiteSeries):
    """Time series for large sites, split into contiguous blocks that are processed in parallel.

    State is shared across blocks through one small summary row per block, so the results exactly
    match those of a window over the whole site.
    """

    groups = (SITE, _BLOCK)

    @classmethod
    def cut(
        cls, df: DataFrame, order_cols: tuple[str, ...], num_blocks: int
    ) -> BlockedSeries:
        """Range-partition ``df`` into blocks that are balanced for any timestamp distribution."""
        partitioned_df = df.repartitionByRange(num_blocks, SITE, *order_cols)
        # Range boundaries are sampled, so checkpoint to keep them stable across retries.
        return cls(
            checkpoint(partitioned_df.withColumn(_BLOCK, spark_partition_id())),
            order_cols,
        )

    def trailing(
        self, window_size: int, input_cols: Sequence[str], exprs: Mapping[str, str]
    ) -> SiteSeries:
        """Pad each block with its preceding rows, apply the window, then drop the padding."""
        if window_size <= 1:
            return super().trailing(window_size, input_cols, exprs)
        original_df = self.rows.withColumn("_own", lit(True))
        padded_df = original_df.unionByName(
            self._rows_before(window_size - 1, input_cols), allowMissingColumns=True
        )
        windowed = SiteSeries.trailing(
            replace(self, rows=padded_df), window_size, input_cols, exprs
        )
        return windowed.transform(lambda df: checkpoint(df.filter("_own").drop("_own")))

    def backfill(self, columns: Sequence[str]) -> SiteSeries:
        """Backfill within each block, then fill trailing nulls from the first values of later blocks."""
        sort_key = f"struct({', '.join(map(quoted, self.order))})"
        first_non_null = f"min_by({{0}}, {sort_key}) FILTER (WHERE {{0}} IS NOT NULL)"
        first_values_df = self.rows.groupBy(SITE, _BLOCK).agg(
            *sql_per_column(first_non_null, columns)
        )
        reverse_window = Window.partitionBy(SITE).orderBy(desc(_BLOCK))
        lookahead_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
        next_values = [
            last(quoted(name), True).over(lookahead_window).alias(name)
            for name in columns
        ]
        next_values_df = first_values_df.select(
            SITE, _BLOCK, struct(*next_values).alias("_beyond")
        )
        fill_exprs = {
            name: coalesce(quoted(name), col("_beyond")[name]) for name in columns
        }
        joined_df = super().backfill(columns).rows.join(next_values_df, [SITE, _BLOCK])
        return replace(
            self,
            rows=checkpoint(pick(joined_df.withColumns(fill_exprs), self.rows.columns)),
        )

    def numbered(self) -> SiteSeries:
        """Number rows within each block, then offset them by the row count of preceding blocks."""
        site_window = Window.partitionBy(SITE)
        block_counts_df = self.rows.groupBy(SITE, _BLOCK).count()
        offsets_df = block_counts_df.select(
            SITE,
            _BLOCK,
            (F.sum("count").over(site_window.orderBy(_BLOCK)) - col("count")).alias(
                "_offset"
            ),
            F.sum("count").over(site_window).alias(SITE_ROW_COUNT_COL),
        )
        joined_df = (
            super()
            .numbered()
            .rows.drop(SITE_ROW_COUNT_COL)
            .join(offsets_df, [SITE, _BLOCK])
        )
        indexed_df = joined_df.withColumn(
            ROW_INDEX_COL, col(ROW_INDEX_COL) + col("_offset")
        )
        return replace(self, rows=indexed_df.drop("_offset"))

    def _rows_before(self, count: int, input_cols: Sequence[str]) -> DataFrame:
        """Return copies of the ``count`` rows preceding each block, which may span several blocks."""
        row_struct = struct(*map(quoted, dict.fromkeys([*self.order, *input_cols])))
        reverse_window = Window.partitionBy(*self.groups).orderBy(
            *map(desc, self.order)
        )
        reverse_rank = row_number().over(reverse_window)
        last_rows_df = self.rows.withColumn("_from_end", reverse_rank).filter(
            col("_from_end") <= count
        )
        tails_df = last_rows_df.groupBy(SITE, _BLOCK).agg(
            collect_list(row_struct).alias("_tail")
        )
        lookback_window = (
            Window.partitionBy(SITE).orderBy(_BLOCK).rowsBetween(-count, -1)
        )
        newest_first = sort_array(
            flatten(collect_list("_tail").over(lookback_window)), asc=False
        )
        preceding_df = tails_df.withColumn("_before", F.slice(newest_first, 1, count))
        return preceding_df.select(SITE, _BLOCK, inline("_before"))


def transform_site_series(
    df: DataFrame,
    order_cols: Sequence[str],
    transform_fn: Callable[[SiteSeries], SiteSeries],
    long_sites: LargeSites | None = None,
) -> DataFrame:
    """Apply ``transform_fn`` to each site's series, using blocks for sites too large for one task.

    Pass ``long_sites`` if they can be found more cheaply than by counting the rows of ``df``.
    """
    long_sites = long_sites or LargeSites.find(df)
    spark = df.sparkSession
    num_blocks = max(
        math.ceil(2 * long_sites.rows / row_limit(spark)),
        get_cpu_bound_partition_count(spark),
    )
    return long_sites.route(
        df,
        short=lambda small_df: transform_fn(
            SiteSeries(small_df, tuple(order_cols))
        ).rows,
        long=lambda large_df: transform_fn(
            BlockedSeries.cut(large_df, tuple(order_cols), num_blocks)
        ).rows.drop(_BLOCK),
    )


def get_rolling_column_name(feature: str, window_size: int = WINDOW_ROWS) -> str:
    """Return the name of a feature's rolling mean column."""
    return f"{feature}_rolling_avg_{window_size}"


def add_rolling_means(
    series: SiteSeries,
    features: Sequence[str] = ROLLING_FEATURES,
    window_size: int = WINDOW_ROWS,
) -> SiteSeries:
    """Add each feature's rolling mean, null unless the window has ``window_size`` non-null values."""
    # NaN propagates through the window sum, which detects missing values without a separate count.
    mean_template = (
        f"if(count(1) OVER recent = {window_size:d}, "
        f"nanvl(sum(coalesce({{0}}, double('NaN'))) OVER recent / {window_size:d}, NULL), NULL)"
    )
    mean_exprs = {
        get_rolling_column_name(name, window_size): mean_template.format(quoted(name))
        for name in features
    }
    return series.trailing(window_size, features, mean_exprs)
