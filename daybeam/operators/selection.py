"""Per-site ensemble selection (Caruana et al., 2004): greedy forward selection with replacement.

Each round adds the member that minimises the MAE of the unweighted mean of all selections, even if
the error increases. Selections are truncated at the best round, so the ensemble is never worse than
its best member on the selection data. A member's weight is its share of the retained selections.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from daybeam.functions.columns import array_sum
from daybeam.operators.long_sites import LargeSites
from daybeam.operators.summaries import join_summary
from daybeam.runtime import (
    ScratchTables,
    broadcast_if_small,
    checkpoint,
    get_cpu_bound_partition_count,
)
from daybeam.schema import MODEL, PREDICTION, SITE, TARGET, TIME

DEFAULT_ROUNDS = 100
VALUES = "values"
PICKS = "picks"
WEIGHTS = "weights"
ROWS = "time_count"
# Errors within this tolerance of the minimum are ties, so summation order cannot affect the result.
_TIE_TOLERANCE = 1e-9
# Number of predictions that count as one weather row when estimating task size.
_VALUES_PER_ROW = 32
_TRACE_SCHEMA = (
    f"{SITE} string, {ROWS} long, member_mae array<double>,"
    " chosen array<long>, errors array<double>"
)


def select_ensembles(
    predictions_df: DataFrame, by: Sequence[str] = (TIME,), rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Return ``time_count``, ``picks``, ``weight`` and member and ensemble MAE per site and model.

    ``predictions_df`` has one row per site, ``by`` columns and model, and includes the target.
    Models may differ between sites. Only rows predicted by all of a site's models are scored, and
    ties go to the first model by name.
    """
    non_null_df = predictions_df.dropna(subset=[PREDICTION, TARGET])
    forecasts_expr = sort_array(collect_list(struct(MODEL, PREDICTION))).alias(
        "forecasts"
    )
    grouped_df = checkpoint(
        non_null_df.groupBy(SITE, *by).agg(forecasts_expr, F.max(TARGET).alias(TARGET))
    )
    models_df = grouped_df.select(SITE, explode(f"forecasts.{MODEL}").alias(MODEL))
    members_df = checkpoint(
        models_df.groupBy(SITE).agg(sort_array(collect_set(MODEL)).alias(MODEL))
    )
    complete_df = join_summary(grouped_df, members_df).filter(
        size("forecasts") == size(MODEL)
    )
    selection_df = run_greedy_selection(
        complete_df.withColumn(VALUES, col(f"forecasts.{PREDICTION}")), rounds
    )
    member_cols = inline(
        arrays_zip(MODEL, PICKS, col(WEIGHTS).alias("weight"), "member_mae")
    )
    return selection_df.join(members_df, SITE).select(
        SITE, ROWS, member_cols, "ensemble_mae"
    )


def run_greedy_selection(rows: DataFrame, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Run greedy selection on rows with a target and a ``values`` array of per-member predictions.

    Returns each site's ``picks``, ``weights`` and ``member_mae`` in the order of ``values``, plus
    its ``time_count`` and ``ensemble_mae``. Rows with missing or infinite values are not scored.
    """
    if rounds < 1:
        raise ValueError("selection needs at least one round")
    is_finite = F.abs(array_sum(col(VALUES)) + col(TARGET)) < np.inf
    rows = checkpoint(rows.filter(is_finite).select(SITE, VALUES, TARGET))
    size_expr = F.sum(ceil(size(VALUES) / _VALUES_PER_ROW))
    single_task_fn, distributed_fn = (
        partial(fn, rounds=rounds) for fn in (_select_in_tasks, _select_distributed)
    )
    traces_df = LargeSites.find(rows, size_expr).route(
        rows, short=single_task_fn, long=distributed_fn
    )

    def count_picks(_: Column, member_index: Column) -> Column:
        return col("kept") - size(
            array_remove(F.slice("chosen", 1, "kept"), member_index)
        )

    best_round_df = traces_df.withColumn(
        "kept", _argmin_with_tolerance(col("errors")).cast("int") + 1
    )
    best_round_df = best_round_df.withColumn(
        PICKS, transform("member_mae", count_picks)
    )
    weights = transform(PICKS, lambda picks: picks / col("kept")).alias(WEIGHTS)
    ensemble_mae = element_at("errors", col("kept")).alias("ensemble_mae")
    return best_round_df.select(SITE, ROWS, PICKS, weights, "member_mae", ensemble_mae)


def _argmin_with_tolerance(errors: Column) -> Column:
    threshold = array_min(errors) * (1 + _TIE_TOLERANCE) + _TIE_TOLERANCE
    return array_position(transform(errors, lambda error: error <= threshold), True) - 1


def _select_in_tasks(rows: DataFrame, rounds: int) -> DataFrame:
    """Run all selection rounds in memory for sites that fit in a single task."""

    def compute_trace(site_table: pa.Table) -> pa.Table:
        predictions = (
            site_table[VALUES]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(site_table), -1)
        )
        residuals = np.ascontiguousarray(predictions.T - site_table[TARGET].to_numpy())
        residual_sum = np.zeros(len(site_table))
        selected = []
        errors = []
        for ensemble_size in range(1, rounds + 1):
            candidate_maes = (
                np.abs(residual_sum + residuals).mean(axis=1) / ensemble_size
            )
            selected.append(
                np.argmax(
                    candidate_maes
                    <= candidate_maes.min() * (1 + _TIE_TOLERANCE) + _TIE_TOLERANCE
                )
            )
            errors.append(candidate_maes[selected[-1]])
            residual_sum += residuals[selected[-1]]
        trace = {
            "member_mae": np.abs(residuals).mean(axis=1),
            "chosen": selected,
            "errors": errors,
        }
        return pa.Table.from_pylist(
            [{SITE: site_table[SITE][0].as_py(), ROWS: len(site_table), **trace}]
        )

    partitioned_df = rows.repartition(
        get_cpu_bound_partition_count(rows.sparkSession), SITE
    )
    return partitioned_df.groupBy(SITE).applyInArrow(compute_trace, _TRACE_SCHEMA)


def _select_distributed(rows: DataFrame, rounds: int) -> DataFrame:
    """Run each selection round as one aggregation that scores every member of every site."""
    residuals = transform(VALUES, lambda prediction: prediction - col(TARGET))
    rows = rows.select(SITE, residuals.alias("misses"))
    scratch = ScratchTables()
    empty_array = array().cast("array<double>")
    traces_df = scratch.write(
        rows.groupBy(SITE).agg(
            count("misses").alias(ROWS),
            array_repeat(lit(0), F.max(size("misses"))).alias(PICKS),
            empty_array.cast("array<long>").alias("chosen"),
            empty_array.alias("errors"),
        )
    )
    num_sites = traces_df.count()
    for ensemble_size in range(1, rounds + 1):
        residual_sum = array_sum(
            zip_with(PICKS, "misses", lambda picks, residual: picks * residual)
        )
        joined_df = rows.join(
            broadcast_if_small(traces_df.select(SITE, PICKS), num_sites), SITE
        )
        candidates_df = joined_df.withColumn("missed", residual_sum).select(
            SITE, "missed", posexplode("misses")
        )
        errors_df = candidates_df.groupBy(SITE, "pos").agg(
            expr(f"avg(abs(missed + col)) / {ensemble_size} AS mae")
        )
        candidate_maes = sort_array(collect_list(struct("pos", "mae")))["mae"].alias(
            "tried"
        )
        scored_df = join_summary(traces_df, errors_df.groupBy(SITE).agg(candidate_maes))
        best_index = _argmin_with_tolerance(col("tried"))
        updates = {
            PICKS: transform(
                PICKS, lambda picks, index: picks + (index == best_index).cast("int")
            ),
            "chosen": array_append("chosen", best_index),
            "errors": array_append("errors", col("tried")[best_index]),
            "member_mae": col("tried" if ensemble_size == 1 else "member_mae"),
        }
        traces_df = scratch.advance(scored_df.withColumns(updates).drop("tried"))
    return traces_df.drop(PICKS)
