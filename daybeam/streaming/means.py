"""Incremental means over new and late-arriving rows, backed by a table of running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from daybeam.functions.columns import sql_per_column, numeric_columns, quoted
from daybeam.operators.long_sites import row_limit
from daybeam.operators.resample import ROW_COUNT
from daybeam.schema import SITE, TIME
from daybeam.sources.keyed import Scope, RunningTotalsTable, FULL_SCOPE
from daybeam.sources.tables import append

_SUM, _COUNT = "_sum", "_n"


class RunningMeans:
    """Tracks the mean of every numeric column per key, plus the min and max of ``extremes``.

    Each batch's sums and counts are added to the stored totals, so the stream can be stateless.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (SITE, TIME),
        extremes: Sequence[str] = (),
    ):
        self.totals = RunningTotalsTable(spark, path, keys)
        self.keys = keys
        self.extremes = extremes

    def add(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Add a batch to the totals unless its ID was already processed, and return its keys."""
        if not self.totals.has_batch(batch_id):
            df = self.totals.upsert(self._sums(df), batch_id)
        return df.select(*self.keys)

    def add_parts(self, dfs: Sequence[DataFrame], batch_id: str) -> DataFrame:
        """Like :meth:`add`, for a batch of any size made up of DataFrames with different schemas.

        Each DataFrame is aggregated over its own columns. Spark would then size partitions by
        compressed bytes, which underestimates wide, mostly null rows, so the partition count is
        derived from the row count instead. Range partitioning by time limits each task's writes
        to a few months. Every DataFrame must contain the ``extremes`` columns.
        """
        df = append(dfs)
        if not self.totals.has_batch(batch_id):
            num_partitions = 1 + df.count() // row_limit(df.sparkSession)
            partition_cols = dict.fromkeys([TIME, *self.keys])
            sums_df = append(map(self._sums, dfs)).repartitionByRange(
                num_partitions, *partition_cols
            )
            count_cols = [
                quoted(name) for name in sums_df.columns if name.endswith(_COUNT)
            ]
            df = self.totals.upsert(
                self.totals.combined(sums_df).fillna(0, count_cols), batch_id
            )
        return df.select(*self.keys)

    def read(self, scope: Scope = FULL_SCOPE, counted: bool = False) -> DataFrame:
        """Return the means over all processed batches; ``counted`` adds a ``row_count`` column."""
        totals_df = self.totals.read(scope)
        value_cols = [
            name.removesuffix(_SUM) for name in totals_df.columns if name.endswith(_SUM)
        ]
        mean_exprs = [
            f"try_divide({quoted(name + _SUM)}, {quoted(name + _COUNT)}) AS {quoted(name)}"
            for name in value_cols
        ]
        min_max_cols = [
            quoted(name + suffix)
            for name in self.extremes
            for suffix in ("_min", "_max")
        ]
        return totals_df.selectExpr(
            *self.keys, *([ROW_COUNT] if counted else []), *mean_exprs, *min_max_cols
        )

    def _sums(self, df: DataFrame) -> DataFrame:
        value_cols = numeric_columns(df, exclude=self.keys)
        return df.groupBy(*self.keys).agg(
            count(lit(1)).alias(ROW_COUNT),
            *sql_per_column("sum(double({0}))", value_cols, _SUM),
            *sql_per_column("count({0})", value_cols, _COUNT),
            *sql_per_column("min({0})", self.extremes, "_min"),
            *sql_per_column("max({0})", self.extremes, "_max"),
        )
