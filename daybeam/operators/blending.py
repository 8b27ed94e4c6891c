"""Per-site linear blends of several forecasts, with an intercept.

Blends are fitted only on rows where the target and all forecasts are finite.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    first,
    greatest,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from daybeam.functions.columns import sql_array, quoted
from daybeam.operators.long_sites import LargeSites
from daybeam.operators.selection import (
    DEFAULT_ROUNDS,
    ROWS,
    VALUES,
    WEIGHTS,
    run_greedy_selection,
)
from daybeam.operators.summaries import join_summary
from daybeam.runtime import (
    ScratchTables,
    broadcast_if_small,
    checkpoint,
    get_cpu_bound_partition_count,
    materialise,
)
from daybeam.schema import CONSTANT_TOLERANCE, PREDICTION, SITE, TARGET

INTERCEPT = "intercept"
# Eigenvalues below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-13
_OPTIMALITY_GAP, _ROUNDING = 1e-3, 1e-10
_MAX_NEWTON_STEPS = 500
_STEP_SIZES = 0.5 ** np.arange(16)
# Once all dual weights are below this threshold in magnitude, the smoothed problem has nearly
# converged and the smoothing can be reduced.
_NEARLY_SOLVED, _SHARPENING = 1.2, 5
_LAD_BLEND_SCHEMA = f"{SITE} string, {ROWS} long, {INTERCEPT} double, {WEIGHTS} array<double>, mae double"
_INITIAL_STATE_SCHEMA = (
    f"{SITE} string, {ROWS} long, centre array<double>,"
    " basis array<array<double>>, terms array<double>, noise double"
)


def _filter_finite_rows(rows: DataFrame, forecast_cols: Sequence[str]) -> DataFrame:
    sum_expr = " + ".join(map(quoted, [*forecast_cols, TARGET]))
    return rows.where(f"abs({sum_expr}) < double('inf')")


def build_blend_column(forecast_cols: Sequence[str]) -> Column:
    """Build the blended prediction for rows joined to their site's intercept and weights."""
    terms = (
        f"{WEIGHTS}[{index}] * {quoted(name)}"
        for index, name in enumerate(forecast_cols)
    )
    return expr(" + ".join([INTERCEPT, *terms]))


def apply_blend(
    rows: DataFrame,
    blends_df: DataFrame,
    forecast_cols: Sequence[str],
    column: str = PREDICTION,
) -> DataFrame:
    """Add the blended prediction column, which is null for sites without a blend."""
    joined_df = join_summary(
        rows, blends_df.select(SITE, INTERCEPT, WEIGHTS), how="left"
    )
    return joined_df.withColumn(column, build_blend_column(forecast_cols)).drop(
        INTERCEPT, WEIGHTS
    )


def least_squares(rows: DataFrame, forecast_cols: Sequence[str]) -> DataFrame:
    """Fit an ordinary least squares blend per site and return it with its ``mse``.

    If the solution is not unique, the minimum-norm weights are used. Rows are aggregated to one
    covariance matrix per site before the shuffle, and only these small matrices reach Python.
    """
    solve_udf = pandas_udf(
        _solve_normal_equations,
        f"{INTERCEPT} double, {WEIGHTS} array<double>, mse double",
    )
    moments_df = _compute_moments(
        _filter_finite_rows(rows, forecast_cols), forecast_cols
    )
    return moments_df.withColumn("blend", solve_udf("centre", "covariances")).select(
        SITE, ROWS, "blend.*"
    )


def _compute_moments(rows: DataFrame, forecast_cols: Sequence[str]) -> DataFrame:
    """Compute per-site means (``centre``) and upper-triangle ``covariances``, with the target last."""
    size = len(forecast_cols) + 1
    row_indices, col_indices = (
        expr(f"array{tuple(idx.tolist())}") for idx in np.triu_indices(size)
    )
    rows = rows.withColumn("values", sql_array("{0}", [*forecast_cols, TARGET]))
    cells_df = rows.select("*", posexplode(row_indices).alias("cell", "first"))
    a = col("values")[col("first")]
    b = col("values")[col_indices[col("cell")]]
    moments_df = cells_df.groupBy(SITE, "cell").agg(
        count(lit(1)).alias(ROWS),
        avg(b).alias("mean"),
        covar_pop(a, b).alias("covariance"),
    )
    matrices_df = moments_df.groupBy(SITE, ROWS).agg(
        sort_array(collect_list(struct("cell", "mean", "covariance"))).alias("cells")
    )
    centre = F.slice("cells.mean", 1, size).alias("centre")
    return matrices_df.select(
        SITE, ROWS, centre, col("cells.covariance").alias("covariances")
    )


def _solve_normal_equations(means: pd.Series, covariances: pd.Series) -> pd.DataFrame:
    """Solve the normal equations by eigendecomposition, ignoring near-zero eigenvalues."""
    centre = np.stack(means.to_numpy())
    row, column = np.triu_indices(centre.shape[1])
    matrix = np.empty((*centre.shape, centre.shape[1]))
    matrix[:, row, column] = matrix[:, column, row] = np.stack(covariances.to_numpy())
    matrix[~np.isfinite(matrix)] = 0
    eigenvalues, eigenvectors = np.linalg.eigh(matrix[:, :-1, :-1])
    cutoff = np.maximum(_RANK_TOLERANCE * eigenvalues[:, -1:], CONSTANT_TOLERANCE**2)
    projections = np.einsum("sij,si->sj", eigenvectors, matrix[:, :-1, -1])
    projections /= np.where(eigenvalues > cutoff, eigenvalues, np.inf)
    weights = np.einsum("sij,sj->si", eigenvectors, projections)
    return pd.DataFrame(
        {
            INTERCEPT: centre[:, -1] - (weights * centre[:, :-1]).sum(axis=1),
            WEIGHTS: list(weights),
            "mse": np.maximum(
                matrix[:, -1, -1] - (weights * matrix[:, :-1, -1]).sum(axis=1), 0
            ),
        }
    )


def fit_least_absolute(rows: DataFrame, forecast_cols: Sequence[str]) -> DataFrame:
    """Fit an unpenalised least absolute deviations blend per site and return it with its ``mae``.

    Newton's method minimises a smoothed absolute error while the smoothing is gradually reduced.
    Each step also yields dual weights on the rows that are orthogonal to every blend, so by linear
    programming duality the weighted residuals give a lower bound on any blend's error. A blend is
    returned only once this bound shows it is within 0.1% of the optimum. Large sites run the same
    steps using Spark aggregations.
    """

    def fit_site(table: pa.Table) -> pa.Table:
        values = np.column_stack(
            [table[name].to_numpy() for name in (*forecast_cols, TARGET)]
        )
        blend = _minimise_in_task(values[np.lexsort(values.T)])
        return pa.Table.from_pylist(
            [{SITE: table[SITE][0].as_py(), ROWS: len(table), **blend}]
        )

    def fit_small_sites(df: DataFrame) -> DataFrame:
        repartitioned_df = df.repartition(
            get_cpu_bound_partition_count(df.sparkSession), SITE
        )
        return repartitioned_df.groupBy(SITE).applyInArrow(fit_site, _LAD_BLEND_SCHEMA)

    rows = checkpoint(
        _filter_finite_rows(rows, forecast_cols).select(
            SITE, *map(quoted, forecast_cols), TARGET
        )
    )
    return LargeSites.find(rows).route(
        rows,
        short=fit_small_sites,
        long=lambda df: _minimise_distributed(df, forecast_cols),
    )


def _start(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute the solver's initial state from a covariance matrix.

    Return a whitening basis for the centred forecasts (with zero rows for degenerate directions),
    the least-squares coefficients of the intercept and whitened features, and a rounding tolerance.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(cov[:-1, :-1], "U")
    is_nonzero = eigenvalues > max(
        _RANK_TOLERANCE * eigenvalues[-1], CONSTANT_TOLERANCE**2
    )
    basis = (eigenvectors / np.sqrt(np.where(is_nonzero, eigenvalues, np.inf))).T
    return (
        basis,
        np.append(0, basis @ cov[:-1, -1]),
        _ROUNDING * (1 + cov[-1, -1] ** 0.5),
    )


def _compute_smoothed_loss(backend: ModuleType, errors, smoothing) -> tuple:
    """Return the log-barrier absolute loss and its first two derivatives, using NumPy or Spark."""
    root = backend.hypot(errors, smoothing)
    denom = root + smoothing
    return (
        root - smoothing * backend.log(denom),
        errors / denom,
        smoothing / (root * denom),
    )


def _solve_newton_step(system: np.ndarray) -> np.ndarray:
    """Solve the augmented system [Hessian | gradient]. Degenerate features get a zero step."""
    hessian = system[:, :-1]
    return np.linalg.solve(hessian + np.diag(hessian.diagonal() == 0), system[:, -1])


def _has_converged(error, bound, noise):
    return error <= (1 + _OPTIMALITY_GAP) * bound + noise


def _minimise_in_task(values: np.ndarray) -> dict:
    centre = values.mean(axis=0)
    values = values - centre
    basis, coefs, tolerance = _start(values.T @ values / len(values))
    x = np.insert(values[:, :-1] @ basis.T, 0, 1, axis=1)
    y = values[:, -1]
    mae = smoothing = np.abs(y - x @ coefs).mean()
    lower_bound = 0.0
    for _ in range(_MAX_NEWTON_STEPS):
        if _has_converged(mae, lower_bound, tolerance):
            weights = coefs[1:] @ basis
            intercept = centre[-1] + coefs[0] - weights @ centre[:-1]
            return {INTERCEPT: intercept, WEIGHTS: weights, "mae": mae}
        errors = y - x @ coefs
        _, slope, curvature = _compute_smoothed_loss(np, errors, smoothing)
        step = _solve_newton_step(
            x.T @ np.column_stack([x * curvature[:, None], slope])
        )
        dual = slope - curvature * (x @ step)
        trial_errors = errors - np.outer(_STEP_SIZES, x @ step)
        best = (
            _compute_smoothed_loss(np, trial_errors, smoothing)[0].sum(axis=1).argmin()
        )
        max_dual = np.abs(dual).max()
        coefs = coefs + _STEP_SIZES[best] * step
        mae = np.abs(trial_errors[best]).mean()
        lower_bound = max(lower_bound, (dual * errors).mean() / max_dual)
        if max_dual < _NEARLY_SOLVED:
            smoothing = max(smoothing / _SHARPENING, mae * _OPTIMALITY_GAP / 4)
    raise ArithmeticError(f"no blend was proven best within {_MAX_NEWTON_STEPS} steps")


def _minimise_distributed(rows: DataFrame, forecast_cols: Sequence[str]) -> DataFrame:
    """Run the steps of :func:`_minimise_in_task` for all sites at once, keeping state in a table."""
    size = len(forecast_cols)
    scratch = ScratchTables()
    initial_df = materialise(
        _compute_moments(rows, forecast_cols).mapInArrow(
            _initialise_states, _INITIAL_STATE_SCHEMA
        )
    )
    num_sites = initial_df.count()
    values = zip_with(
        sql_array("{0}", [*forecast_cols, TARGET]), "centre", lambda a, b: a - b
    )
    centred_df = rows.join(broadcast_if_small(initial_df, num_sites), SITE).withColumn(
        "values", values
    )
    x = array(lit(1.0), *(_dot(f"basis[{i}]", "values", size) for i in range(size)))
    rows = checkpoint(
        centred_df.select(SITE, x.alias("x"), col("values")[size].alias("y"))
    )

    mae = avg(F.abs(col("y") - _dot("x", "terms", size + 1)))
    by_site = rows.join(broadcast_if_small(initial_df, num_sites), SITE).groupBy(
        SITE, "terms", "noise"
    )
    state_df = by_site.agg(
        mae.alias("mae"), mae.alias("smoothing"), lit(0.0).alias("bound")
    )
    is_converged = _has_converged(col("mae"), col("bound"), col("noise"))
    for _ in range(_MAX_NEWTON_STEPS):
        state_df = scratch.advance(state_df)
        if state_df.where(~is_converged).isEmpty():
            break
        updated_df = _apply_newton_step(
            rows, state_df.where(~is_converged), num_sites, size + 1
        )
        state_df = state_df.where(is_converged).unionByName(updated_df)
    else:
        raise ArithmeticError(
            f"no blend was proven best within {_MAX_NEWTON_STEPS} steps"
        )

    slopes = f"slice(terms, 2, {size})"
    weights = (
        _dot(slopes, f"transform(basis, row -> row[{i}])", size) for i in range(size)
    )
    blends_df = (
        initial_df.drop("terms")
        .join(state_df, SITE)
        .withColumn(WEIGHTS, array(*weights))
    )
    intercept = col("centre")[size] + col("terms")[0] - _dot(WEIGHTS, "centre", size)
    return blends_df.select(SITE, ROWS, intercept.alias(INTERCEPT), WEIGHTS, "mae")


def _initialise_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for site in (site for batch in batches for site in batch.to_pylist()):
        cov = np.zeros((len(site["centre"]),) * 2)
        cov[np.triu_indices_from(cov)] = site.pop("covariances")
        basis, coefs, tolerance = _start(cov)
        initial_state = {"basis": basis.tolist(), "terms": coefs, "noise": tolerance}
        yield pa.RecordBatch.from_pylist([site | initial_state])


def _apply_newton_step(
    rows: DataFrame, state_df: DataFrame, sites: int, size: int
) -> DataFrame:
    """Return the state after one Newton step.

    One aggregation computes the direction, and another runs a line search for the step size.
    """

    @pandas_udf("array<double>")
    def solve(systems: pd.Series) -> pd.Series:
        return systems.map(lambda sums: _solve_newton_step(sums.reshape(size, -1)))

    x, smoothing = col("x"), col("smoothing")
    rows = rows.join(broadcast_if_small(state_df, sites), SITE)
    rows = rows.withColumn("error", col("y") - _dot("x", "terms", size))
    _, slope, curvature = _compute_smoothed_loss(F, col("error"), smoothing)
    factors = [*(x[column] * curvature for column in range(size)), slope]
    system = array(
        *(F.sum(x[row] * factor) for row in range(size) for factor in factors)
    )
    steps_df = (
        rows.groupBy(SITE).agg(system.alias("step")).withColumn("step", solve("step"))
    )

    step_sizes = explode(lit(_STEP_SIZES.tolist()))
    rows = rows.join(broadcast_if_small(steps_df, sites), SITE).withColumn(
        "length", step_sizes
    )
    delta = _dot("x", "step", size)
    dual = slope - curvature * delta
    trial_error = col("error") - col("length") * delta
    trial_metrics = struct(
        F.sum(_compute_smoothed_loss(F, trial_error, smoothing)[0]).alias("loss"),
        (-col("length")).alias("shortness"),
        first("step").alias("step"),
        avg(F.abs(trial_error)).alias("error"),
        avg(dual * col("error")).alias("weighted"),
        F.max(F.abs(dual)).alias("largest"),
    )
    trials_df = rows.groupBy(SITE, "length").agg(trial_metrics.alias("outcome"))
    best_df = (
        trials_df.groupBy(SITE)
        .agg(F.min("outcome").alias("best"))
        .select(SITE, "best.*")
    )
    reduced_smoothing = greatest(
        smoothing / _SHARPENING, col("error") * _OPTIMALITY_GAP / 4
    )
    updates = {
        "terms": zip_with(
            "terms", "step", lambda coef, step: coef - col("shortness") * step
        ),
        "mae": col("error"),
        "bound": greatest("bound", try_divide("weighted", "largest")),
        "smoothing": when(col("largest") < _NEARLY_SOLVED, reduced_smoothing).otherwise(
            smoothing
        ),
    }
    return state_df.join(best_df, SITE).withColumns(updates).select(state_df.columns)


def _dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two arrays' first ``size`` elements, unrolled for Spark codegen."""
    return expr(
        " + ".join(f"{left}[{index}] * {right}[{index}]" for index in range(size))
    )


def fit_weighted_ensemble(
    rows: DataFrame, forecast_cols: Sequence[str], rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Choose a forecast or weighted mean of forecasts per site by greedy ensemble selection."""
    weights_df = run_greedy_selection(
        rows.withColumn(VALUES, sql_array("{0}", forecast_cols)), rounds
    )
    return weights_df.select(SITE, lit(0.0).alias(INTERCEPT), WEIGHTS)
