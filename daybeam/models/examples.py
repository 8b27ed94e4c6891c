"""Feature rows assembled for training and scoring, computed once and shared by all fits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from daybeam.functions.columns import sql_array
from daybeam.operators.folds import NUM_FOLDS, HOLDOUT_FOLD
from daybeam.operators.long_sites import LargeSites, row_limit
from daybeam.runtime import checkpoint
from daybeam.schema import (
    ESTIMATED_FLAG,
    FOLD_COL,
    ROW_INDEX_COL,
    SITE,
    SITE_ROW_COUNT_COL,
    TARGET,
)

INPUTS = "inputs"
FIT_ROWS = "fit_rows"


@dataclass(frozen=True)
class Examples:
    """Training and scoring rows for all sites.

    rows: each row's inputs as one array, its ``fold`` (``HOLDOUT_FOLD`` if excluded from training),
        and its identifier columns, which fitting and scoring pass through.
    sites: per-site row counts: ``site_rows`` in total, and ``fit_rows`` in the training folds.
    """

    rows: DataFrame
    inputs: tuple[str, ...]
    sites: DataFrame
    site_count: int
    row_count: int
    long_sites: LargeSites

    @classmethod
    def pack(cls, rows: DataFrame, input_cols: Sequence[str]) -> Examples:
        """Build checkpointed examples from a training set with folds, a test set, or their union."""
        return cls.of_checkpoint(checkpoint(_pack_inputs(rows, input_cols)), input_cols)

    @classmethod
    def of_checkpoint(cls, rows: DataFrame, input_cols: Sequence[str]) -> Examples:
        """Build examples and per-site counts from packed rows, which should be cheap to re-read."""
        count_exprs = count(lit(1)).alias(SITE_ROW_COUNT_COL), count_if(
            col(FOLD_COL) >= 0
        ).alias(FIT_ROWS)
        sites = checkpoint(rows.groupBy(SITE).agg(*count_exprs))
        site_count, row_count, max_site_rows = sites.agg(
            count(SITE), F.sum(SITE_ROW_COUNT_COL), F.max(SITE_ROW_COUNT_COL)
        ).first()
        within_row_limit = (max_site_rows or 0) <= row_limit(rows.sparkSession)
        large_sites = (
            LargeSites()
            if within_row_limit
            else LargeSites.find(sites, F.max(SITE_ROW_COUNT_COL))
        )
        return cls(
            rows, tuple(input_cols), sites, site_count, row_count or 0, large_sites
        )

    def repack(self, rows: DataFrame, input_cols: Sequence[str]) -> Examples:
        """Pack a differently preprocessed version of the same rows, reusing the site counts."""
        return replace(
            self, rows=_pack_inputs(rows, input_cols), inputs=tuple(input_cols)
        )

    def with_rows(self, rows: DataFrame) -> Examples:
        """Return a copy with filtered or row-wise transformed rows. Counts are not recomputed."""
        return replace(self, rows=rows)

    def of_sites(self, sites: DataFrame) -> Examples:
        """Filter to the sites listed in ``sites``."""
        rows, site_sizes = (
            df.join(sites, SITE, "semi") for df in (self.rows, self.sites)
        )
        return replace(self, rows=rows, sites=site_sizes)

    def in_folds(self) -> Examples:
        """Filter to the training folds, excluding holdout rows."""
        return self.with_rows(self.rows.filter(col(FOLD_COL) != HOLDOUT_FOLD))

    def of_fold(self, fold: int) -> Examples:
        """Filter to a single fold, which may be ``HOLDOUT_FOLD``."""
        return self.with_rows(self.rows.filter(col(FOLD_COL) == fold))

    def trainable_sites(self) -> DataFrame:
        """Return the sites with at least as many training rows as there are folds."""
        return self.sites.filter(col(FIT_ROWS) >= NUM_FOLDS).select(SITE)

    def with_more_inputs(self, rows: DataFrame, extra_cols: Sequence[str]) -> Examples:
        """Append ``extra_cols`` of ``rows`` to the inputs. ``rows`` must hold these same examples."""
        augmented = rows.withColumn(INPUTS, concat(INPUTS, input_array(extra_cols)))
        return replace(
            self, rows=checkpoint(augmented), inputs=(*self.inputs, *extra_cols)
        )


def _pack_inputs(rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    types = {TARGET: "double", ROW_INDEX_COL: "long", FOLD_COL: "int"}
    missing_cols = {
        name: lit(None).cast(types[name]) for name in types if name not in rows.columns
    }
    packed = rows.withColumns({**missing_cols, INPUTS: input_array(input_cols)}).fillna(
        HOLDOUT_FOLD, FOLD_COL
    )
    return packed.drop(
        SITE_ROW_COUNT_COL, *(name for name in input_cols if name != ESTIMATED_FLAG)
    )


def input_array(input_cols: Sequence[str]) -> Column:
    """Build a float array of inputs. Single precision suffices for training and halves shuffle size."""
    return sql_array("float({0})", input_cols)


def input_matrix(rows: pa.Table) -> np.ndarray:
    """Convert the inputs of a task's rows to a feature matrix, with NaN for null."""
    values = rows[INPUTS].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(rows), -1)
