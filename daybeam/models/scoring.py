"""Build model tables and score each site's rows with its models.

A model is a struct of arrays whose trees are traversed with higher-order functions, so scoring
needs no Python workers. Rows are batched before being joined to their site's models: a join copies
the models into every output row, so batching lets thousands of rows share one copy.

Spark interprets these functions node by node. Training jobs already run Python workers and can opt
into ``vectorised`` scoring, where NumPy traverses a tree for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from daybeam.functions.columns import quoted, array_sum
from daybeam.models.examples import INPUTS, Examples, input_matrix
from daybeam.models.regressor import PARAMETER_TYPE, Regressor
from daybeam.operators.long_sites import row_limit
from daybeam.runtime import broadcast_if_small, get_cpu_bound_partition_count
from daybeam.schema import (
    FEATURE,
    FOLD_COL,
    HELD_OUT_COL,
    LEARNER_COL,
    MODEL,
    PREDICTION,
    SITE,
    SITE_ROW_COUNT_COL,
    TARGET,
)

PARAMETERS, GAINS = "parameters", "gains"
_MODEL_ARROW_SCHEMA = pa.schema(
    {
        SITE: pa.string(),
        MODEL: pa.string(),
        HELD_OUT_COL: pa.int32(),
        PARAMETERS: PARAMETER_TYPE,
        GAINS: pa.list_(pa.float64()),
    }
)
MODEL_SCHEMA = from_arrow_schema(_MODEL_ARROW_SCHEMA)
_SQUARED_ERROR_SCHEMA = pa.schema(
    {
        SITE: pa.string(),
        "held": pa.bool_(),
        "n": pa.int32(),
        "totals": pa.list_(pa.float64()),
    }
)
BATCH_ROWS, VECTORISED_BATCH_ROWS = 2048, 32768
_SCORES, _BATCH = "_scores", "_batch"


def build_model_table(fitted_models: Iterable[tuple[dict, Regressor]]) -> pa.Table:
    """Build an Arrow model table from (fit, model) pairs."""
    rows = [
        (
            fit[SITE],
            fit[LEARNER_COL]["name"],
            fit[HELD_OUT_COL],
            model.parameters(),
            model.gains(),
        )
        for fit, model in fitted_models
    ]
    return pa.table(list(zip(*rows)), schema=_MODEL_ARROW_SCHEMA)


def model_output(model: Column, inputs: Column) -> Column:
    """Return the prediction of a model parameter struct for a feature array."""

    def predict_standardised(x: Column) -> Column:
        linear_prediction = _predict_linear(model, x)
        return aggregate(
            model["roots"],
            linear_prediction,
            lambda acc, root: acc + _predict_tree(model, root, x),
        )

    # Bind the preprocessed features to a lambda variable to evaluate them once, not at every node.
    return transform(array(_preprocess_inputs(model, inputs)), predict_standardised)[0]


def _preprocess_inputs(model: Column, inputs: Column) -> Column:
    def impute_and_standardise(value: Column, index: Column) -> Column:
        imputed = when(F.abs(value) < np.inf, value).otherwise(model["median"][index])
        return (imputed - model["mean"][index]) / model["scale"][index]

    return transform(inputs, impute_and_standardise)


def _predict_linear(model: Column, x: Column) -> Column:
    terms = zip_with(x, model["weights"], lambda value, weight: value * weight)
    return model["intercept"] + array_sum(terms)


def _predict_tree(model: Column, root: Column, x: Column) -> Column:
    def select_child(node: Column, _: Column) -> Column:
        goes_right = x[model["feature"][node]] > model["threshold"][node]
        return model["left"][node] + goes_right.cast("int")

    return model["value"][
        aggregate(array_repeat(root, model["depth"]), root, select_child)
    ]


def predict(
    examples: Examples,
    models: DataFrame,
    names: Sequence[str],
    vectorised: bool = False,
) -> DataFrame:
    """Add one prediction column per named learner, null for sites without that learner's model.

    Each row gets its out-of-fold prediction if a model held out its fold, and otherwise the mean
    prediction of all the learner's models.
    """
    if vectorised:
        placeholder_cols = dict.fromkeys(names, lit(None).cast("double"))
        examples = examples.with_rows(examples.rows.withColumns(placeholder_cols))
        return _score_in_batches(
            examples, models, partial(_predict_batch, names), examples.rows.schema
        )
    scored_df = _add_predictions(examples, models, lit(list(names)))
    prediction_cols = {
        name: col(_SCORES)[index][PREDICTION] for index, name in enumerate(names)
    }
    return scored_df.withColumns(prediction_cols).drop(_SCORES)


def predict_per_learner(examples: Examples, models: DataFrame) -> DataFrame:
    """Like :func:`predict`, but in long format: one row per input row and learner at its site."""
    scored_df = _add_predictions(examples, models, array_distinct(f"models.{MODEL}"))
    return scored_df.select("*", inline(_SCORES)).drop(_SCORES, INPUTS)


def compute_errors_by_round(
    examples: Examples, models: DataFrame, vectorised: bool = False
) -> DataFrame:
    """Compute train and holdout MSE after each boosting round. Expects one model per site."""
    if vectorised:
        sse_df = _score_in_batches(
            examples,
            models,
            _sum_batch_squared_errors,
            from_arrow_schema(_SQUARED_ERROR_SCHEMA),
        )
    else:
        sse_df = _sum_squared_errors_by_round(examples, models)
    sse_df = sse_df.select(SITE, "held", "n", posexplode("totals"))
    mse_template = "try_divide(sum(col) FILTER (WHERE {0}), sum(n) FILTER (WHERE {0}))"
    return sse_df.groupBy(SITE, col("pos").alias("boosting_round")).agg(
        expr(mse_template.format("NOT held")).alias("train_mse"),
        expr(mse_template.format("held")).alias("holdout_mse"),
    )


def _sum_squared_errors_by_round(examples: Examples, models: DataFrame) -> DataFrame:
    """Count rows and sum squared errors after each tree, per batch and train/holdout split."""
    model, holdout_fold = (
        col("models")[0][name] for name in (PARAMETERS, HELD_OUT_COL)
    )

    def build_accumulator(errors: Column, totals: Column) -> Column:
        """Return a struct of per-row errors and the sum of squared errors for each round so far."""

        def append_sse(row_errors: Column) -> Column:
            sse = array_sum(transform(row_errors, lambda error: error * error))
            return struct(
                row_errors.alias("misses"), array_append(totals, sse).alias("totals")
            )

        return transform(array(errors), append_sse)[0]

    def add_tree(acc: Column, root: Column) -> Column:
        errors = zip_with(
            acc["misses"], "x", lambda error, x: error + _predict_tree(model, root, x)
        )
        return build_accumulator(errors, acc["totals"])

    def build_split(is_holdout: Column) -> Column:
        rows = F.filter(
            "rows", lambda row: (row[FOLD_COL] == holdout_fold) == is_holdout
        )
        x = transform(rows, lambda row: _preprocess_inputs(model, row[INPUTS]))
        return struct(is_holdout.alias("held"), x.alias("x"), rows[TARGET].alias("y"))

    batches_df = _batches(examples, models).dropna(subset="models")
    splits_df = batches_df.select(
        SITE, "models", inline(transform(lit([False, True]), build_split))
    )
    initial_errors = zip_with("x", "y", lambda x, y: _predict_linear(model, x) - y)
    final_acc = aggregate(
        model["roots"],
        build_accumulator(initial_errors, array().cast("array<double>")),
        add_tree,
    )
    return splits_df.select(
        SITE, "held", F.size("y").alias("n"), final_acc["totals"].alias("totals")
    )


def _sum_batch_squared_errors(rows: pa.Table, fits: pa.Table) -> pa.Table:
    """Compute :func:`_sum_squared_errors_by_round` for a single batch using NumPy."""
    split_stats = []
    if len(rows) and len(fits):
        _, holdout_fold, model = next(_load_models(fits))
        holdout_mask = rows[FOLD_COL].to_numpy() == holdout_fold
        for is_holdout in np.unique(holdout_mask).tolist():
            split_rows = rows.filter(holdout_mask == is_holdout)
            y, stages = split_rows[TARGET].to_numpy(), model.staged(
                input_matrix(split_rows)
            )
            totals = np.concatenate(
                [np.square(chunk - y).sum(axis=1) for chunk in stages]
            )
            split_stats.append(
                {
                    SITE: split_rows[SITE][0].as_py(),
                    "held": is_holdout,
                    "n": len(y),
                    "totals": totals,
                }
            )
    return pa.Table.from_pylist(split_stats, _SQUARED_ERROR_SCHEMA)


def compute_feature_importances(models: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Compute each feature's share of total gain (0 without splits). Expects one model per site."""
    total_gain = array_sum(col(GAINS)).alias("total")
    gains_df = models.select(SITE, total_gain, posexplode(GAINS).alias("input", "gain"))
    return gains_df.select(
        SITE,
        lit(list(inputs))[col("input")].alias(FEATURE),
        coalesce(try_divide("gain", "total"), lit(0.0)).alias("importance"),
    )


def _count_batches(examples: Examples, size: int) -> DataFrame:
    """Return each site's batch count (`_batches`) for batches of roughly `size` rows."""
    size = min(size, row_limit(examples.rows.sparkSession))
    batch_count = ceil(col(SITE_ROW_COUNT_COL) / size).alias("_batches")
    return broadcast_if_small(
        examples.sites.select(SITE, batch_count), examples.site_count
    )


def _assign_batch_id(rows: DataFrame) -> Column:
    row_hash = xxhash64(*map(quoted, rows.drop(INPUTS).columns))
    return pmod(row_hash, col("_batches")).alias(_BATCH)


def _explode_batch_ids() -> Column:
    return explode(sequence(lit(0), col("_batches") - 1)).alias(_BATCH)


def _batches(examples: Examples, models: DataFrame) -> DataFrame:
    """Group each site's `rows` into bounded batches, joined to all its `models` (null if none)."""
    rows = examples.rows
    batch_counts_df = _count_batches(examples, BATCH_ROWS)
    row = struct(*map(quoted, rows.columns))
    salted_df = rows.join(batch_counts_df, SITE).select(
        SITE, _assign_batch_id(rows), row.alias("row")
    )
    salted_df = salted_df.repartition(
        get_cpu_bound_partition_count(rows.sparkSession), SITE, _BATCH
    )
    batches_df = salted_df.groupBy(SITE, _BATCH).agg(collect_list("row").alias("rows"))

    fits = sort_array(collect_list(struct(MODEL, HELD_OUT_COL, PARAMETERS))).alias(
        "models"
    )
    site_models_df = models.groupBy(SITE).agg(fits).join(batch_counts_df, SITE)
    replicated_models_df = site_models_df.select(SITE, _explode_batch_ids(), "models")
    # Force a sort-merge join instead of a broadcast: models are far larger in memory than on disk.
    return batches_df.join(replicated_models_df.hint("merge"), [SITE, _BATCH], "left")


def _score_in_batches(
    examples: Examples,
    models: DataFrame,
    score_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `score_fn` to each bounded batch of rows and its site's models. Either may be empty."""
    rows = examples.rows
    batch_counts_df = _count_batches(examples, VECTORISED_BATCH_ROWS)
    salted_df = rows.join(batch_counts_df, SITE).select(
        *map(quoted, rows.columns), _assign_batch_id(rows)
    )
    replicated_models_df = models.join(batch_counts_df, SITE).select(
        SITE, MODEL, HELD_OUT_COL, PARAMETERS, _explode_batch_ids()
    )
    grouped_rows, grouped_models = (
        df.repartition(
            get_cpu_bound_partition_count(rows.sparkSession), SITE, _BATCH
        ).groupBy(SITE, _BATCH)
        for df in (salted_df, replicated_models_df.toDF(*replicated_models_df.columns))
    )
    return grouped_rows.cogroup(grouped_models).applyInArrow(
        lambda batch, fits: score_fn(batch.drop(_BATCH), fits), schema
    )


def _load_models(fits: pa.Table) -> Iterator[tuple[str, int, Regressor]]:
    """Yield (learner name, holdout fold, model) for each fit, sorted by name and fold."""
    sort_keys = zip(
        fits[MODEL].to_pylist(), fits[HELD_OUT_COL].to_pylist(), range(len(fits))
    )
    for name, holdout_fold, index in sorted(sort_keys):
        yield name, holdout_fold, Regressor.from_parameters(fits[PARAMETERS][index])


def _predict_batch(names: Sequence[str], rows: pa.Table, fits: pa.Table) -> pa.Table:
    if not len(rows):
        return rows
    x = input_matrix(rows)
    folds = rows[FOLD_COL].to_numpy()
    models = list(_load_models(fits))
    for name in names:
        learner_models = [
            (holdout_fold, model)
            for learner, holdout_fold, model in models
            if learner == name
        ]
        use_all_models = ~np.isin(
            folds, [holdout_fold for holdout_fold, _ in learner_models]
        )
        prediction_sum, model_count = np.zeros((2, len(rows)))
        for holdout_fold, model in learner_models:
            row_mask = use_all_models | (folds == holdout_fold)
            prediction_sum[row_mask] += model.predict(x[row_mask])
            model_count += row_mask
        mean = pa.array(
            prediction_sum / np.maximum(model_count, 1), mask=model_count == 0
        )
        rows = rows.set_column(rows.column_names.index(name), name, mean)
    return rows


def _add_predictions(examples: Examples, models: DataFrame, names: Column) -> DataFrame:
    def score_row(row: Column, name: Column) -> Column:
        def is_out_of_fold(fit: Column) -> Column:
            return (fit[MODEL] == name) & (fit[HELD_OUT_COL] == row[FOLD_COL])

        def predict_if_eligible(fit: Column) -> Column:
            is_eligible = is_out_of_fold(fit) | (fit[MODEL] == name) & ~exists(
                "models", is_out_of_fold
            )
            return when(is_eligible, model_output(fit[PARAMETERS], row[INPUTS]))

        predictions = array(array_compact(transform("models", predict_if_eligible)))
        mean = transform(
            predictions, lambda values: try_divide(array_sum(values), F.size(values))
        )[0]
        return struct(name.alias(MODEL), mean.alias(PREDICTION))

    def with_scores(row: Column) -> Column:
        return row.withField(
            _SCORES, transform(names, lambda name: score_row(row, name))
        )

    return _batches(examples, models).select(inline(transform("rows", with_scores)))
