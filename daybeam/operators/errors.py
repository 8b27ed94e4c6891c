"""Error metrics and joins for comparing forecasts with measured production."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    col,
    count,
    lit,
    row_number,
    when,
)

from daybeam.operators.cleaning import deduplicate_readings
from daybeam.operators.resample import average_by_time
from daybeam.schema import MODEL, PREDICTION, SITE, TARGET, TIME


def error(prediction: Column | str = PREDICTION) -> Column:
    """Return the signed error: prediction minus measured production."""
    return (col(prediction) if isinstance(prediction, str) else prediction) - col(
        TARGET
    )


def mae(prediction: Column | str = PREDICTION) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(error(prediction))).alias("mae")


def mse(prediction: Column | str = PREDICTION) -> Column:
    """Return an aggregate expression for the mean squared error."""
    return avg(error(prediction) * error(prediction)).alias("mse")


def bias(prediction: Column | str = PREDICTION) -> Column:
    """Return an aggregate expression for the mean signed error."""
    return avg(error(prediction)).alias("bias")


def pair_count() -> Column:
    """Return an aggregate expression for the number of prediction-target pairs."""
    return count(lit(1)).alias("pair_count")


def rank_within_site(*order_cols: Column | str) -> Column:
    """Return a 1-based rank per site. Intended for small summaries, e.g. one row per model or trial."""
    return row_number().over(Window.partitionBy(SITE).orderBy(*order_cols))


def deduplicate_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Deduplicate forecasts by averaging non-null predictions per site, model and timestamp."""
    non_null_df = forecasts_df.select(SITE, MODEL, TIME, PREDICTION).filter(
        col(PREDICTION).isNotNull()
    )
    return average_by_time(non_null_df, by=[MODEL])


def join_forecasts_with_targets(
    forecasts_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Inner-join deduplicated forecasts and targets, giving one row per model, site and timestamp."""
    return deduplicate_forecasts(forecasts_df).join(
        deduplicate_readings(targets_df), [SITE, TIME]
    )


def pivot_forecasts(
    forecasts_df: DataFrame, targets_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Pivot forecasts to one column per model and join the target, keeping only complete rows."""
    filtered_df = forecasts_df.filter(col(MODEL).isin(list(models)))
    mean_exprs = [avg(when(col(MODEL) == name, col(PREDICTION))) for name in models]
    means_df = filtered_df.groupBy(SITE, TIME).agg(array(*mean_exprs).alias("_means"))
    complete_df = means_df.filter(array_size(array_compact("_means")) == len(models))
    model_cols = [col("_means")[index].alias(name) for index, name in enumerate(models)]
    return complete_df.select(SITE, TIME, *model_cols).join(
        deduplicate_readings(targets_df), [SITE, TIME]
    )
