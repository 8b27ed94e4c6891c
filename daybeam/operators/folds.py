"""Assign contiguous, unshuffled cross-validation folds by row index to avoid re-sorting sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from daybeam.schema import FOLD_COL, ROW_INDEX_COL, SITE_ROW_COUNT_COL

NUM_FOLDS = 5
ALL_FOLDS = tuple(range(NUM_FOLDS))
LAST_FOLD = NUM_FOLDS - 1
# Fold id for holdout rows, which must never be used for training.
HOLDOUT_FOLD = -1


def with_folds(indexed_df: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Add a ``fold`` column of equal-sized folds; the first ``site_rows % folds`` get an extra row."""
    if folds < 1:
        raise ValueError("there must be at least one fold")
    fold_size = f"({SITE_ROW_COUNT_COL} div {folds:d})"
    remainder = f"({SITE_ROW_COUNT_COL} % {folds:d})"
    fold_expr = f"""
        CASE WHEN {ROW_INDEX_COL} >= {SITE_ROW_COUNT_COL} THEN {HOLDOUT_FOLD}
             WHEN {ROW_INDEX_COL} < {remainder} * ({fold_size} + 1) THEN {ROW_INDEX_COL} div ({fold_size} + 1)
             ELSE ({ROW_INDEX_COL} - {remainder}) div {fold_size} END"""
    return indexed_df.withColumn(FOLD_COL, expr(fold_expr).cast("int"))


def hold_out_last_fold(indexed_df: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Mark the last fold as the holdout set and re-split the remaining rows into ``folds`` folds."""
    train_row_count = expr(f"{SITE_ROW_COUNT_COL} - {SITE_ROW_COUNT_COL} div {folds:d}")
    return with_folds(indexed_df.withColumn(SITE_ROW_COUNT_COL, train_row_count), folds)
