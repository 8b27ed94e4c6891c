"""Jobs that evaluate models on held-out data before submission.

Median imputation and scaling are fitted on each model's own training rows, which prevents leakage
from the held-out rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, count, inline, lit, var_pop

from daybeam.functions.columns import pick, quoted
from daybeam.functions.features import clip_predictions
from daybeam.models import presets
from daybeam.models.ensembles import stack
from daybeam.models.examples import Examples
from daybeam.models.fitting import held_out_predictions, list_fits, pivot_predictions
from daybeam.models.settings import Learner
from daybeam.operators import datasets
from daybeam.operators.blending import INTERCEPT, WEIGHTS, least_squares
from daybeam.operators.datasets import ROW_KEY, get_feature_columns
from daybeam.operators.errors import mae, mse
from daybeam.operators.folds import ALL_FOLDS, NUM_FOLDS, LAST_FOLD, hold_out_last_fold
from daybeam.operators.summaries import compute_site_medians
from daybeam.plans.datasets import impute_and_standardise
from daybeam.plans.runs import load_rows_with_folds, load_training_examples
from daybeam.runtime import checkpoint
from daybeam.schema import (
    ESTIMATED_FLAG,
    FOLD_COL,
    HELD_OUT_COL,
    HISTORY_ROW_COUNT_COL,
    LEARNER_COL,
    MODEL,
    PREDICTION,
    SITE,
    SITE_ROW_COUNT_COL,
    TARGET,
    TIME,
)

# Minimum rows a site needs for nested folds, or to have training history before its second fold.
_MIN_NESTED_ROWS = 2 * NUM_FOLDS


def boosted_squared_holdout(
    spark: SparkSession, data_dir: str, learner: Learner = presets.SQUARED
) -> DataFrame:
    """Predict the latest 20% of each site's history with squared-loss boosted trees."""
    return _predict_holdout(load_training_examples(spark, data_dir), learner)


def boosted_absolute_holdout(
    spark: SparkSession, data_dir: str, learner: Learner = presets.DEEP_ABSOLUTE
) -> DataFrame:
    """Predict the latest 20% with absolute-loss boosted trees, which are robust to bad readings."""
    return _predict_holdout(load_training_examples(spark, data_dir), learner)


def _predict_holdout(examples: Examples, learner: Learner) -> DataFrame:
    predictions = held_out_predictions(
        examples, list_fits(examples, learner, [LAST_FOLD])
    )
    return predictions.select(*ROW_KEY, TARGET, clip_predictions())


def stack_holdout(
    spark: SparkSession,
    data_dir: str,
    bases: Sequence[Learner] = presets.THREE_BASE_LEARNERS,
) -> DataFrame:
    """Return stacked and base learner predictions for the latest 20% of each site's history."""
    df = hold_out_last_fold(_load_nested_cv_rows(spark, data_dir))
    predictions = stack(Examples.pack(df, get_feature_columns(df)), bases)
    return predictions.select(
        *ROW_KEY, TARGET, *(base.name for base in bases), PREDICTION
    )


def stack_weights(
    spark: SparkSession,
    data_dir: str,
    bases: Sequence[Learner] = presets.THREE_BASE_LEARNERS,
) -> DataFrame:
    """Report stacking weights per site, to show which base learners justify their training time.

    ``base_mse`` is the base learner's out-of-fold error; ``blend_mse`` is the ensemble's error.
    """
    examples = load_training_examples(spark, data_dir)
    base_names = [base.name for base in bases]
    predictions = held_out_predictions(examples, list_fits(examples, bases, ALL_FOLDS))
    pivoted_df = checkpoint(
        pick(pivot_predictions(predictions, base_names), [SITE, TARGET, *base_names])
    )
    errors = array(*(mse(quoted(name)) for name in base_names)).alias("errors")
    blends = least_squares(pivoted_df, base_names).join(
        pivoted_df.groupBy(SITE).agg(errors), SITE
    )
    exploded_metrics = inline(arrays_zip(lit(base_names), "errors", WEIGHTS))
    base_metrics = exploded_metrics.alias(MODEL, "base_mse", "weight")
    return blends.select(SITE, base_metrics, INTERCEPT, col("mse").alias("blend_mse"))


def out_of_fold_predictions(
    spark: SparkSession,
    data_dir: str,
    bases: Sequence[Learner] = presets.THREE_BASE_LEARNERS,
) -> DataFrame:
    """Return each base learner's out-of-fold predictions, the meta-learner's training data.

    As in the stacked forecasts, imputation and scaling are fitted up front, once per site.
    """
    train_df = impute_and_standardise(load_rows_with_folds(spark, data_dir))
    base_names = [base.name for base in bases]
    examples = Examples.pack(
        train_df, get_feature_columns(train_df.drop(ESTIMATED_FLAG))
    )
    predictions = held_out_predictions(examples, list_fits(examples, bases, ALL_FOLDS))
    return pivot_predictions(predictions, base_names).select(
        *ROW_KEY, TARGET, FOLD_COL, *base_names
    )


def cross_validation_scores(
    spark: SparkSession, data_dir: str, learner: Learner = presets.SQUARED
) -> DataFrame:
    """Score a learner per site and fold against a baseline that predicts the training mean."""
    examples = load_training_examples(
        spark, data_dir, replace(datasets.FEATURED, fill_value=0.0)
    )
    predictions = held_out_predictions(
        examples, list_fits(examples, learner, ALL_FOLDS)
    )
    fold_stats = predictions.groupBy(SITE, FOLD_COL).agg(
        count(TARGET).alias("test_rows"),
        F.sum(TARGET).alias("total"),
        var_pop(TARGET).alias("variance"),
        mse(),
        mae(),
    )
    train_count, train_sum = (
        F.sum(name).over(Window.partitionBy(SITE)) - col(name)
        for name in ("test_rows", "total")
    )
    bias = train_sum / train_count - col("total") / col("test_rows")
    baseline_mse = (col("variance") + bias * bias).alias("baseline_mse")
    count_columns = train_count.alias("train_rows"), "test_rows"
    return fold_stats.select(SITE, FOLD_COL, *count_columns, baseline_mse, "mse", "mae")


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, learner: Learner = presets.ABSOLUTE
) -> DataFrame:
    """Simulate live forecasting by predicting each fold from strictly earlier hours only.

    ``baseline`` is the median production over that training window.
    """
    df = _load_nested_cv_rows(spark, data_dir)
    examples = Examples.pack(df, get_feature_columns(df))
    labels = examples.rows.select(SITE, TIME, FOLD_COL, TARGET)
    fold_starts = (
        labels.filter(col(FOLD_COL) > 0)
        .groupBy(SITE, FOLD_COL)
        .agg(F.min(TIME).alias("start"))
    )
    history_df = (
        labels.drop(FOLD_COL).join(fold_starts, SITE).filter(col(TIME) < col("start"))
    )
    history_stats = checkpoint(
        history_df.groupBy(SITE, FOLD_COL)
        .agg(count(TARGET).alias(HISTORY_ROW_COUNT_COL))
        .join(
            compute_site_medians(
                history_df, TARGET, examples.long_sites, by=[FOLD_COL]
            ),
            [SITE, FOLD_COL],
        )
    )
    fits = history_stats.withColumns(
        {LEARNER_COL: learner.column(), HELD_OUT_COL: col(FOLD_COL)}
    )
    predictions = held_out_predictions(examples, fits).join(
        history_stats, [SITE, FOLD_COL]
    )
    baseline = col("median").alias("baseline")
    return predictions.select(
        *ROW_KEY, TARGET, FOLD_COL, HISTORY_ROW_COUNT_COL, baseline, clip_predictions()
    )


def _load_nested_cv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_rows_with_folds(spark, data_dir).filter(
        col(SITE_ROW_COUNT_COL) >= _MIN_NESTED_ROWS
    )
