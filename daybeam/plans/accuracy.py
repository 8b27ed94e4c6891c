"""Jobs that evaluate the supplied production forecasts against measurements and blend them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    greatest,
    hour,
    lead,
    lit,
    month,
    percentile_approx,
    row_number,
    size,
    try_divide,
    when,
)

from daybeam.functions.columns import move_columns_first
from daybeam.operators import blending
from daybeam.operators.cleaning import deduplicate_readings
from daybeam.operators.errors import (
    bias,
    error,
    join_forecasts_with_targets,
    pivot_forecasts,
    mae,
    mse,
    pair_count,
)
from daybeam.operators.selection import DEFAULT_ROUNDS, select_ensembles
from daybeam.operators.summaries import QUANTILES, SKETCH_SIZE, unpack_quantiles
from daybeam.schema import FORECASTS, MODEL, SITE, TARGET, TARGETS, TIME
from daybeam.sources.tables import read_tables

BLENDED_MODELS = ("clearsky", "irradiance", "regional")
# Errors within this factor are ties: they differ only by floating-point summation order.
_TIE_FACTOR = 1 + 1e-13


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE, MSE and bias, per site and overall."""
    grouped = _load_forecast_pairs(spark, data_dir).groupingSets(
        [[MODEL, SITE], [MODEL]], MODEL, SITE
    )
    metrics = grouped.agg(pair_count(), mae(), mse(), bias())
    scope = when(col(SITE).isNull(), "all").otherwise("site").alias("scope")
    return metrics.select(MODEL, scope, SITE, "pair_count", "mae", "mse", "bias")


def best_model_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each site's lowest-MSE model over the timestamps common to all its models."""
    site_window = Window.partitionBy(SITE)
    candidate_count = count(MODEL).over(Window.partitionBy(SITE, TIME)).cast("int")
    # Group by the model count per timestamp, then keep groups covered by all of the site's models.
    metrics = (
        _load_forecast_pairs(spark, data_dir)
        .withColumn("candidate_count", candidate_count)
        .groupBy(SITE, MODEL, "candidate_count")
        .agg(count(lit(1)).alias("time_count"), mse(), mae())
        .withColumn("models", size(collect_set(MODEL).over(site_window)))
        .filter("candidate_count = models")
        .withColumn(
            "order", greatest("mse", F.min("mse").over(site_window) * _TIE_FACTOR)
        )
    )
    rank_window = site_window.orderBy("order", MODEL)
    ranked = metrics.withColumns(
        {
            "place": row_number().over(rank_window),
            "runner_up_mse": lead("mse").over(rank_window),
        }
    )
    return ranked.filter("place = 1").drop("models", "order", "place")


def error_by_month_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors by month and hour of day, with their share of each model's total per site."""
    grouped = _load_forecast_pairs(spark, data_dir).groupBy(
        MODEL, SITE, month(TIME).alias("month"), hour(TIME).alias("hour")
    )
    metrics = grouped.agg(pair_count(), mae(), bias(), avg(TARGET).alias("mean_target"))
    group_abs_error = col("mae") * col("pair_count")
    total_abs_error = F.sum(group_abs_error).over(Window.partitionBy(MODEL, SITE))
    return metrics.withColumn(
        "error_share", try_divide(group_abs_error, total_abs_error)
    )


def persistence_skill(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Compare each model with a persistence baseline: production measured ``days`` days earlier.

    ``skill`` is the relative reduction in MAE against the baseline, over the timestamps that both
    cover. Unlike the error itself, it is comparable across sites.
    """
    tables = read_tables(spark, data_dir, FORECASTS, TARGETS)
    lagged_targets = deduplicate_readings(tables[TARGETS]).select(
        SITE,
        expr(f"{TIME} + INTERVAL {days:d} DAY").alias(TIME),
        col(TARGET).alias("earlier"),
    )
    pairs = join_forecasts_with_targets(tables[FORECASTS], tables[TARGETS]).join(
        lagged_targets, [SITE, TIME]
    )
    persistence_mae = mae("earlier").alias("persistence_mae")
    metrics = pairs.groupBy(MODEL, SITE).agg(pair_count(), mae(), persistence_mae)
    return metrics.withColumn("skill", 1 - try_divide("mae", "persistence_mae"))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate error quantiles per model, site and hour of day, for prediction intervals."""
    errors = _load_forecast_pairs(spark, data_dir).withColumns(
        {"hour": hour(TIME), "error": error()}
    )
    quantiles = percentile_approx("error", list(QUANTILES.values()), SKETCH_SIZE)
    return errors.groupBy(MODEL, SITE, "hour").agg(
        pair_count(), *unpack_quantiles(quantiles)
    )


def blend_least_squares(
    spark: SparkSession, data_dir: str, models: Sequence[str] = BLENDED_MODELS
) -> DataFrame:
    """Fit a linear blend of the models for each site, minimising mean squared error."""
    blends = blending.least_squares(
        _load_pivoted_forecasts(spark, data_dir, models), models
    )
    return _with_named_weights(blends, models, "mse")


def blend_least_absolute(
    spark: SparkSession, data_dir: str, models: Sequence[str] = BLENDED_MODELS
) -> DataFrame:
    """Fit a linear blend of the models for each site, minimising mean absolute error."""
    blends = blending.fit_least_absolute(
        _load_pivoted_forecasts(spark, data_dir, models), models
    )
    return _with_named_weights(blends, models, "mae")


def ensemble_selection(
    spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Run greedy ensemble selection over each site's supplied models, minimising MAE.

    Returns one row per site and model with its selection count, weight, individual MAE and
    ensemble MAE, over the timestamps common to all of the site's models.
    """
    return move_columns_first(
        select_ensembles(_load_forecast_pairs(spark, data_dir), rounds=rounds),
        SITE,
        MODEL,
    )


def _load_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, FORECASTS, TARGETS)
    return join_forecasts_with_targets(tables[FORECASTS], tables[TARGETS])


def _load_pivoted_forecasts(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> DataFrame:
    tables = read_tables(spark, data_dir, FORECASTS, TARGETS)
    return pivot_forecasts(tables[FORECASTS], tables[TARGETS], models)


def _with_named_weights(
    blends: DataFrame, models: Sequence[str], metric_col: str
) -> DataFrame:
    weights = [
        col(blending.WEIGHTS)[i].alias(f"weight_{name}")
        for i, name in enumerate(models)
    ]
    return blends.select(SITE, blending.ROWS, blending.INTERCEPT, *weights, metric_col)
